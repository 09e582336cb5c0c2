"""Small hand-built table sets for semantic tests.

Every lot, record and timestamp built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from lotlens.sources import schemas
from lotlens.sources.tables import Tables

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
D0 = dt.date(2025, 1, 6)

DEFAULTS = {
    "lots": dict(lot_code=None, start_date=D0, end_date=None, created_at=T0, updated_at=T0),
    "production_records": dict(
        production_date=D0, production_line="Line 1", quantity_produced=100, shift="Day", part_number="PN-1",
        units_planned=100, downtime_min=0, line_issue=False, primary_issue=None, supervisor_notes=None,
        created_at=T0, updated_at=T0,
    ),
    "inspection_records": dict(
        inspection_date=D0, inspection_result="Pass", issue_flag=False, inspector_notes=None, created_at=T0, updated_at=T0,
    ),
    "shipping_records": dict(
        ship_date=D0, shipment_status="Shipped", destination="IA", sales_order=None, customer="Acme Rail",
        carrier=None, bol_number=None, tracking_pro=None, qty_shipped=10, hold_reason=None, shipping_notes=None,
        created_at=T0, updated_at=T0,
    ),
    "data_completeness": dict(
        has_production_data=False, has_inspection_data=False, has_shipping_data=False, overall_completeness=0,
        last_evaluated_at=T0,
    ),
}


def frame(spark, name: str, rows: list[dict]):
    schema = schemas.SCHEMAS[name]
    full = []
    for r in rows:
        values = {**DEFAULTS.get(name, {}), **r}
        if name == "lots" and values.get("lot_code") is None:
            values["lot_code"] = f"LOT-20250106-{values['lot_id']:03d}"
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schemas.SCHEMAS[name].__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields]))


def tables(spark, lots=(), production=(), inspection=(), shipping=(), completeness=()) -> Tables:
    return Tables(
        lots=frame(spark, "lots", list(lots)),
        production=frame(spark, "production_records", list(production)),
        inspection=frame(spark, "inspection_records", list(inspection)),
        shipping=frame(spark, "shipping_records", list(shipping)),
        completeness=frame(spark, "data_completeness", list(completeness)),
    )
