"""Parameters the command-line runners use when none are given.

The date range is one month of lot openings; the lot code is the first blanket lot,
which holds many shipments and so exercises the multiplied detail rows.
"""

from datetime import date, datetime, timezone

AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)
LOT_CODE = "LOT-20240102-001"
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 1, 31)
QUARTER_END = date(2025, 3, 31)
LAST_MEETING = datetime(2025, 12, 8, tzinfo=timezone.utc)
THIS_MEETING = datetime(2025, 12, 15, tzinfo=timezone.utc)
