"""Appending typed lots and records: all of a batch or nothing.

This is the bulk insert for callers that already hold typed rows (for example from
another system). Omitted columns get their defaults, new rows get fresh ids, lot codes
become lot ids, and the rows are checked against every schema rule, alone and together
with the stored ones. One bad row refuses the batch, as a database transaction would.
Otherwise new lots, records and the completeness of every lot concerned appear together.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators import validation
from lotlens.operators.changes import RefusedChange
from lotlens.operators.completeness import COLUMNS as COMPLETENESS_COLUMNS
from lotlens.operators.completeness import refresh_completeness
from lotlens.operators.ids import assign_ids, next_id
from lotlens.sources import logs, schemas
from lotlens.sources.store import Attempt, apply_batch, write_once
from lotlens.sources.tables import Tables

# Defaults of omitted columns; any other omitted column is NULL.
DEFAULTS = {
    "downtime_min": 0,
    "line_issue": False,
    "issue_flag": False,
    "qty_shipped": 0,
    "has_production_data": False,
    "has_inspection_data": False,
    "has_shipping_data": False,
    "overall_completeness": 0,
}
STAMPS = ("created_at", "updated_at", "last_evaluated_at")
FIELDS = {"production_records": "production", "inspection_records": "inspection", "shipping_records": "shipping"}
#: Bad rows that the error message quotes; the folder it names holds all of them.
QUOTED = 1000


def apply_defaults(batch: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """The batch in the table's schema, with defaults for omitted columns only.

    An explicit NULL in a supplied column stays NULL (and fails the required-column
    rule); only columns the batch does not have get their default, the batch time for
    audit stamps, or NULL.
    """
    schema = schemas.SCHEMAS[name]
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in STAMPS:
            cols.append(F.lit(as_of).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(DEFAULTS.get(f.name)).cast(f.dataType).alias(f.name))
    extra = [c for c in batch.columns if c == "lot_code" and name != "lots"]
    return batch.select(*cols, *extra)


def prepare_rows(t: Tables, name: str, batch: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of a batch for table ``name`` with fresh ids, lot ids, ``lot_code`` and the ``rules`` they break.

    ``t.lots`` holds the new lots of the same batch too. Records name their lot by code;
    ids that a batch brings along are not used.
    """
    key = validation.ROW_KEYS[name]
    stored = t.by_name()[name]
    rows = apply_defaults(batch.drop(key, "lot_id"), name, as_of)
    broken = [validation.broken_rules(name, validation.row_rules(t))]
    if name != "lots":
        owners = logs.code_owners(t.lots.join(rows.select("lot_code").distinct(), "lot_code", "left_semi"))
        rows = rows.drop("lot_id").join(owners, "lot_code", "left")
        broken.append(F.when(F.col("lot_count").isNull(), F.array(F.lit("lot code not registered")))
                      .when(F.col("lot_count") > 1, F.array(F.lit("lot code held by several lots"))))
    order = [c for c in rows.columns if c not in (key, "lot_count")]
    rows = assign_ids(rows.drop(key), order, key, next_id(stored, key))
    if name in validation.SHARED_KEYS:
        rule, shared = validation.SHARED_KEYS[name]
        together = stored.select(*shared, key).join(rows.select(*shared).distinct(), shared, "left_semi").unionByName(rows.select(*shared, key))
        rows = rows.join(validation.shared_keys(name, together).withColumn("_shared", F.lit(True)), shared, "left")
        broken.append(F.when(F.col("_shared"), F.array(F.lit(rule))))
    rules = F.array_sort(F.array_distinct(F.concat(*[F.coalesce(b, F.array().cast("array<string>")) for b in broken])))
    columns = [f.name for f in schemas.SCHEMAS[name].fields]
    return rows.select(*columns, *(["lot_code"] if name != "lots" else []), rules.alias("rules"))


def _refuse_bad(prepared: dict[str, DataFrame], folder: str) -> None:
    bad = None
    for name, rows in prepared.items():
        content = F.to_json(F.struct(*[c for c in rows.columns if c not in ("rules", validation.ROW_KEYS[name], "lot_id", *STAMPS)]))
        found = rows.where(F.size("rules") > 0).select(F.lit(name).alias("table_name"), "rules", content.alias("row"))
        bad = found if bad is None else bad.unionByName(found)
    first = bad.limit(QUOTED).collect()
    if first:
        bad.write.parquet(f"{folder}/refused")
        quoted = "; ".join(f"{r.table_name} {r.row} breaks {', '.join(r.rules)}" for r in first)
        raise RefusedChange(f"nothing was appended; all bad rows are listed in {folder}/refused: {quoted}")


def append_records(spark: SparkSession, root: str, source: str, batches: Mapping[str, DataFrame], as_of: datetime, batch: str) -> DataFrame:
    """Append typed rows to the tables under ``root``; return the lots concerned and their completeness.

    ``batches`` has rows for any of lots and the three record tables. ``source`` holds the
    tables to start from where ``root`` has none yet. Raises :class:`RefusedChange`, naming
    the rows, if any row breaks a rule or names no lot or several; then nothing changes.
    """

    def append(work: Attempt) -> None:
        t = work.tables
        prepared = {}
        for name in sorted(batches, key=list(schemas.SCHEMAS).index):
            prepared[name] = write_once(prepare_rows(t, name, batches[name], as_of), f"{work.staging}/{name}")
            if name == "lots":
                t = t.with_(lots=t.lots.unionByName(prepared[name].drop("rules")))
        _refuse_bad(prepared, work.folder)
        new = prepared["lots"].select("lot_id") if "lots" in prepared else t.lots.select("lot_id").limit(0)
        touched = new
        for name, rows in prepared.items():
            added = work.add(name, rows.select(*[f.name for f in schemas.SCHEMAS[name].fields]))
            if name != "lots":
                touched = touched.unionByName(added.select("lot_id"))
                t = t.with_(**{FIELDS[name]: getattr(t, FIELDS[name]).unionByName(added)})
        touched = touched.distinct()
        scores = work.replace("data_completeness", refresh_completeness(t, touched, as_of).select(*COMPLETENESS_COLUMNS))
        codes = t.lots.join(touched, "lot_id", "left_semi").join(new.withColumn("_new", F.lit(True)), "lot_id", "left")
        codes = codes.select("lot_code", "lot_id", F.coalesce("_new", F.lit(False)).alias("registered"))
        work.add("appended_lots", codes.join(scores, "lot_id").select("lot_code", "lot_id", "registered", *COMPLETENESS_COLUMNS[1:]))

    return apply_batch(spark, root, source, batch, append, "appended_lots")
