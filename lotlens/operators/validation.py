"""Schema rules of the stored tables, audited as set-based jobs.

Parquet tables do not enforce CHECK, NOT NULL, key or reference constraints, and the
record tables are staged extracts, so the rules run as audits. Every check returns
violations as ``(table_name, rule, row_key, value)``: ``row_key`` identifies the record
(its id in plain decimal, or the repeated key), ``value`` shows the offending value.
Row-level rules of one table are evaluated together in a single scan: each row yields
an array of the rules it breaks, which is exploded. A rule fails only when its
predicate is false, so NULL passes every rule except "required".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions import labels as L
from lotlens.sources.tables import Tables, customer_labels

OUTPUT = ["table_name", "rule", "row_key", "value"]


@dataclass(frozen=True)
class RowRule:
    """A rule that one row breaks on its own."""

    table: str
    rule: str
    fails: Column
    value: Column


# Record key of each table, as the audit reports it.
ROW_KEYS = {
    "lots": "lot_id",
    "production_records": "production_id",
    "inspection_records": "inspection_id",
    "shipping_records": "shipping_id",
    "data_completeness": "lot_id",
}

# Columns that may not be NULL.
REQUIRED = {
    "lots": ["lot_id", "lot_code", "start_date", "created_at", "updated_at"],
    "production_records": [
        "production_id", "lot_id", "production_date", "production_line", "quantity_produced", "shift",
        "part_number", "units_planned", "downtime_min", "line_issue", "created_at", "updated_at",
    ],
    "inspection_records": [
        "inspection_id", "lot_id", "inspection_date", "inspection_result", "issue_flag", "created_at", "updated_at",
    ],
    "shipping_records": [
        "shipping_id", "lot_id", "ship_date", "shipment_status", "destination", "customer", "qty_shipped",
        "created_at", "updated_at",
    ],
    "data_completeness": [
        "lot_id", "has_production_data", "has_inspection_data", "has_shipping_data",
        "overall_completeness", "last_evaluated_at",
    ],
}

# (table, column, known labels), compared case-sensitively.
DOMAINS = [
    ("production_records", "shift", L.SHIFTS),
    ("production_records", "production_line", L.LINES),
    ("production_records", "primary_issue", L.ISSUES),
    ("inspection_records", "inspection_result", L.RESULTS),
    ("shipping_records", "shipment_status", L.STATUSES),
    ("shipping_records", "carrier", L.CARRIERS),
    ("shipping_records", "destination", L.STATES),
]

# (table, column, maximum length in characters).
WIDTHS = [
    ("lots", "lot_code", 50),
    ("production_records", "part_number", 20),
    ("shipping_records", "sales_order", 20),
    ("shipping_records", "bol_number", 20),
    ("shipping_records", "tracking_pro", 50),
    ("shipping_records", "hold_reason", 100),
]

# (table, column): values must be at least 0.
NON_NEGATIVE = [
    ("production_records", "quantity_produced"),
    ("production_records", "units_planned"),
    ("production_records", "downtime_min"),
    ("shipping_records", "qty_shipped"),
]


def required_rules() -> list[RowRule]:
    return [
        RowRule(table, f"required:{c}", F.col(c).isNull(), F.lit(None).cast("string"))
        for table, cols in REQUIRED.items()
        for c in cols
    ]


def domain_rules(t: Tables) -> list[RowRule]:
    """Rules for labelled columns; the known customers follow from the stored shipments."""
    return [
        RowRule(table, f"domain:{c}", F.col(c).isNotNull() & ~F.col(c).isin(labels), F.col(c))
        for table, c, labels in [*DOMAINS, ("shipping_records", "customer", customer_labels(t.shipping))]
    ]


def width_rules() -> list[RowRule]:
    return [RowRule(table, f"width:{c}", F.length(c) > limit, F.col(c)) for table, c, limit in WIDTHS]


def range_rules() -> list[RowRule]:
    rules = [RowRule(table, f"range:{c}", F.col(c) < 0, F.col(c).cast("string")) for table, c in NON_NEGATIVE]
    score = F.col("overall_completeness")
    rules.append(
        RowRule("data_completeness", "range:overall_completeness", ~score.between(0, 100), score.cast("string"))
    )
    return rules


def lot_date_rules() -> list[RowRule]:
    return [RowRule("lots", "lot_dates", F.col("end_date") < F.col("start_date"), F.col("end_date").cast("string"))]


def issue_consistency_rules() -> list[RowRule]:
    fails = F.col("primary_issue").isNotNull() & (F.col("line_issue") == F.lit(False))
    return [RowRule("production_records", "issue_consistency", fails, F.col("primary_issue"))]


def hold_reason_rules() -> list[RowRule]:
    fails = (F.col("shipment_status") == "On Hold") & F.col("hold_reason").isNull()
    return [RowRule("shipping_records", "hold_reason", fails, F.lit(None).cast("string"))]


def row_rules(t: Tables) -> list[RowRule]:
    """Every rule that a row can break on its own."""
    return (
        required_rules() + domain_rules(t) + width_rules() + range_rules()
        + lot_date_rules() + issue_consistency_rules() + hold_reason_rules()
    )


def broken_rules(table: str, rules: list[RowRule]) -> Column:
    """Names of the ``rules`` that a row of ``table`` breaks, as an array."""
    names = [F.when(r.fails, F.lit(r.rule)) for r in rules if r.table == table]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def apply_row_rules(t: Tables, rules: list[RowRule]) -> DataFrame:
    """Evaluate row rules with one scan per table; one row per (table, rule, record)."""
    tables = t.by_name()
    parts = []
    for table in ROW_KEYS:
        mine = [r for r in rules if r.table == table]
        if not mine:
            continue
        broken = F.array(
            *[F.when(r.fails, F.struct(F.lit(r.rule).alias("rule"), r.value.alias("value"))) for r in mine]
        )
        # Most rows break nothing: a plain predicate drops them before any array is built.
        any_broken = F.lit(False)
        for r in mine:
            any_broken = any_broken | F.coalesce(r.fails, F.lit(False))
        parts.append(
            tables[table]
            .where(any_broken)
            .select(
                F.lit(table).alias("table_name"),
                F.col(ROW_KEYS[table]).cast("string").alias("row_key"),
                F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("v"),
            )
            .select("table_name", "v.rule", "row_key", "v.value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_required(t: Tables) -> DataFrame:
    return apply_row_rules(t, required_rules())


def check_domains(t: Tables) -> DataFrame:
    return apply_row_rules(t, domain_rules(t))


def check_widths(t: Tables) -> DataFrame:
    return apply_row_rules(t, width_rules())


def check_ranges(t: Tables) -> DataFrame:
    return apply_row_rules(t, range_rules())


def check_lot_dates(t: Tables) -> DataFrame:
    return apply_row_rules(t, lot_date_rules())


def check_issue_consistency(t: Tables) -> DataFrame:
    return apply_row_rules(t, issue_consistency_rules())


def check_hold_reason(t: Tables) -> DataFrame:
    return apply_row_rules(t, hold_reason_rules())


def _violation(table: str, rule: str, row_key: Column, value: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), row_key.alias("row_key"), value.alias("value")]


UNIQUE_KEYS = [
    ("lots", "lot_id"),
    ("lots", "lot_code"),
    ("production_records", "production_id"),
    ("inspection_records", "inspection_id"),
    ("shipping_records", "shipping_id"),
    ("data_completeness", "lot_id"),
]


# Keys that two records may not share; records without a value in one of the columns may.
SHARED_KEYS = {
    "lots": ("unique:lot_code", ["lot_code"]),
    "production_records": ("unique_run", ["lot_id", "production_date", "shift", "production_line"]),
    "shipping_records": ("unique_bol", ["bol_number"]),
}


def shared_keys(table: str, records: DataFrame) -> DataFrame:
    """Values of the table's shared key that two or more distinct records hold."""
    _, key = SHARED_KEYS[table]
    held = records.select(*key, ROW_KEYS[table]).dropna(subset=key).distinct()
    return held.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def check_unique_keys(t: Tables) -> DataFrame:
    """Key values held by more than one row, exact copies included.

    All six keys are stacked and counted in a single aggregation, combined map-side. It
    holds every key, so ids stay numbers and a number stands for the table and rule.
    """
    tables = t.by_name()
    keys = None
    for kind, (table, key) in enumerate(UNIQUE_KEYS):
        text = dict(tables[table].dtypes)[key] == "string"
        number, code = (F.lit(None), F.col(key)) if text else (F.col(key), F.lit(None))
        part = tables[table].where(F.col(key).isNotNull()).select(
            F.lit(kind).alias("kind"), number.cast("long").alias("number"), code.cast("string").alias("code"))
        keys = part if keys is None else keys.unionByName(part)
    named = lambda names: F.element_at(F.array(*[F.lit(n) for n in names]), F.col("kind") + 1)
    return (
        keys.groupBy("kind", "number", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            named([table for table, _ in UNIQUE_KEYS]).alias("table_name"),
            named([f"unique:{key}" for _, key in UNIQUE_KEYS]).alias("rule"),
            F.coalesce(F.col("number").cast("string"), "code").alias("row_key"), F.col("n").cast("string").alias("value"))
    )


def check_unique_runs(t: Tables) -> DataFrame:
    """Run keys (lot, date, shift, line) held by two or more distinct runs."""
    key = ["lot_id", "production_date", "shift", "production_line"]
    runs = t.production.select(*key, "production_id").where(
        F.col("lot_id").isNotNull() & F.col("production_date").isNotNull()
        & F.col("shift").isNotNull() & F.col("production_line").isNotNull()
    ).distinct()
    return (
        runs.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            *_violation(
                "production_records", "unique_run",
                F.concat_ws("|", F.col("lot_id").cast("string"), F.col("production_date").cast("string"), "shift", "production_line"),
                F.col("n").cast("string"),
            )
        )
    )


def check_unique_bol(t: Tables) -> DataFrame:
    """Bills of lading used by two or more distinct shipments; NULL never violates."""
    bols = t.shipping.select("bol_number", "shipping_id").where(F.col("bol_number").isNotNull()).distinct()
    return (
        bols.groupBy("bol_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(*_violation("shipping_records", "unique_bol", F.col("bol_number"), F.col("n").cast("string")))
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child records whose non-NULL lot id is not a registered lot.

    The four child tables are stacked; unknown ids are found from their distinct lot
    ids (combined map-side) with one anti join against ``lots``, and only then are the
    child rows carrying them selected, so no child table is shuffled against ``lots``.
    """
    tables = t.by_name()
    children = None
    for table in ("production_records", "inspection_records", "shipping_records", "data_completeness"):
        part = tables[table].select(
            F.lit(table).alias("table_name"), F.col(ROW_KEYS[table]).cast("string").alias("row_key"), "lot_id"
        )
        children = part if children is None else children.unionByName(part)
    children = children.where(F.col("lot_id").isNotNull())
    unknown = children.select("lot_id").distinct().join(t.lots.select("lot_id"), "lot_id", "left_anti")
    return (
        children.join(unknown, "lot_id", "left_semi")
        .select(
            "table_name", F.lit("foreign_key:lot_id").alias("rule"), "row_key",
            F.col("lot_id").cast("string").alias("value"),
        )
        .distinct()
    )


def audit(t: Tables) -> DataFrame:
    """Every rule over the five tables; row rules share one scan per table."""
    return (
        apply_row_rules(t, row_rules(t)).unionByName(check_unique_keys(t))
        .unionByName(check_unique_runs(t))
        .unionByName(check_unique_bol(t))
        .unionByName(check_foreign_keys(t))
    )


def violation_counts(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
