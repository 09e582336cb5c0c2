"""Explicit schemas of the stored tables, the raw exports and the change inputs.

Every reader passes one of these; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, typ, nullable) for name, typ, nullable in fields])


AUDIT_COLUMNS = [
    ("created_at", TimestampType(), False),
    ("updated_at", TimestampType(), False),
]

LOTS = _struct(
    ("lot_id", LongType(), False),
    ("lot_code", StringType(), False),
    ("start_date", DateType(), False),
    ("end_date", DateType(), True),
    *AUDIT_COLUMNS,
)

PRODUCTION = _struct(
    ("production_id", LongType(), False),
    ("lot_id", LongType(), False),
    ("production_date", DateType(), False),
    ("production_line", StringType(), False),
    ("quantity_produced", IntegerType(), False),
    ("shift", StringType(), False),
    ("part_number", StringType(), False),
    ("units_planned", IntegerType(), False),
    ("downtime_min", ShortType(), False),
    ("line_issue", BooleanType(), False),
    ("primary_issue", StringType(), True),
    ("supervisor_notes", StringType(), True),
    *AUDIT_COLUMNS,
)

INSPECTION = _struct(
    ("inspection_id", LongType(), False),
    ("lot_id", LongType(), False),
    ("inspection_date", DateType(), False),
    ("inspection_result", StringType(), False),
    ("issue_flag", BooleanType(), False),
    ("inspector_notes", StringType(), True),
    *AUDIT_COLUMNS,
)

SHIPPING = _struct(
    ("shipping_id", LongType(), False),
    ("lot_id", LongType(), False),
    ("ship_date", DateType(), False),
    ("shipment_status", StringType(), False),
    ("destination", StringType(), False),
    ("sales_order", StringType(), True),
    ("customer", StringType(), False),
    ("carrier", StringType(), True),
    ("bol_number", StringType(), True),
    ("tracking_pro", StringType(), True),
    ("qty_shipped", IntegerType(), False),
    ("hold_reason", StringType(), True),
    ("shipping_notes", StringType(), True),
    *AUDIT_COLUMNS,
)

COMPLETENESS = _struct(
    ("lot_id", LongType(), False),
    ("has_production_data", BooleanType(), False),
    ("has_inspection_data", BooleanType(), False),
    ("has_shipping_data", BooleanType(), False),
    ("overall_completeness", ShortType(), False),
    ("last_evaluated_at", TimestampType(), False),
)

PRODUCTION_LOG = _struct(
    ("source_file", StringType(), True),
    ("source_row", IntegerType(), True),
    *[
        (name, StringType(), True)
        for name in [
            "lot_id", "date", "production_line", "shift", "part_number", "units_planned",
            "units_actual", "downtime_min", "line_issue", "primary_issue", "supervisor_notes",
        ]
    ],
)

SHIPPING_LOG = _struct(
    ("source_file", StringType(), True),
    ("source_row", IntegerType(), True),
    *[
        (name, StringType(), True)
        for name in [
            "lot_id", "ship_date", "sales_order", "customer", "destination", "carrier",
            "bol_number", "tracking_pro", "qty_shipped", "shipment_status", "hold_reason",
            "shipping_notes",
        ]
    ],
)

PRODUCTION_CHANGES = StructType(
    [StructField(f.name, f.dataType, True) for f in PRODUCTION.fields]
    + [StructField("op", StringType(), False), StructField("seq", LongType(), False)]
)

LOT_REKEYS = _struct(("old_id", LongType(), False), ("new_id", LongType(), False))

VIOLATIONS = _struct(
    ("table_name", StringType(), False),
    ("rule", StringType(), False),
    ("row_key", StringType(), True),
    ("value", StringType(), True),
)

STRING_ARRAY = ArrayType(StringType())

SCHEMAS = {
    "lots": LOTS,
    "production_records": PRODUCTION,
    "inspection_records": INSPECTION,
    "shipping_records": SHIPPING,
    "data_completeness": COMPLETENESS,
    "production_log": PRODUCTION_LOG,
    "shipping_log": SHIPPING_LOG,
    "production_changes": PRODUCTION_CHANGES,
    "lot_rekeys": LOT_REKEYS,
}

# Record tables and the column that identifies one record in each.
RECORD_IDS = {
    "production_records": "production_id",
    "inspection_records": "inspection_id",
    "shipping_records": "shipping_id",
}
