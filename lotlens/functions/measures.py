"""Shared column expressions: exact percentages, completeness scores, label ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, ShortType

from lotlens.functions.labels import STATUSES

PCT_TYPE = DecimalType(26, 1)
_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """100 x numerator / denominator, rounded half away from zero to one decimal.

    Computed in exact integer arithmetic: the number of tenths is
    floor((2000|n| + |d|) / 2|d|) with the sign of n/d, so neither a double nor a
    truncated decimal quotient can round a value such as 28.75 the wrong way. NULL when
    the denominator is 0 or either side is NULL.
    """
    n = _col(numerator)
    d = _col(denominator)
    a = F.abs(n.cast(_WIDE)) * 2000 + F.abs(d.cast(_WIDE))
    b = F.abs(d.cast(_WIDE)) * 2
    # a - (a mod b) is a multiple of b, so this decimal quotient is an exact integer.
    tenths = ((a - F.pmod(a, b)) / b).cast(DecimalType(25, 0)) * F.signum(n).cast("int") * F.signum(d).cast("int")
    value = (tenths.cast(DecimalType(25, 0)) * F.lit(0.1).cast(DecimalType(1, 1))).cast(PCT_TYPE)
    return F.when(d != 0, value)


def flag_count(*flags: Column | str) -> Column:
    total = F.lit(0)
    for f in flags:
        total = total + F.coalesce(_col(f), F.lit(False)).cast("int")
    return total


def completeness_score(production: Column | str, inspection: Column | str, shipping: Column | str) -> Column:
    """round(100 x true flags / 3): 0, 33, 67 or 100."""
    n = flag_count(production, inspection, shipping)
    return (
        F.when(n == 0, 0).when(n == 1, 33).when(n == 2, 67).otherwise(100).cast(ShortType())
    )


def status_rank(status: Column | str) -> Column:
    """1-based position of a shipment status in declaration order; 0 for other labels."""
    return F.array_position(F.array(*[F.lit(s) for s in STATUSES]), _col(status)).cast("int")


def as_text(c: Column | str) -> Column:
    """Plain text of a stored value: dates as YYYY-MM-DD, numbers in plain decimal."""
    return _col(c).cast("string")
