"""Loading raw exports into the record tables.

A load conforms the export, loads each pasted row once, rejects rows that would break
the tables' rules into a quarantine with a reason, registers lots first seen in a
production export, appends the accepted records with fresh ids and rescores the
completeness of every touched lot.

Restarts: a load is applied as one batch, named after the export files by the runners.
Its lots, records, quarantine and completeness become visible together. A stopped load
leaves nothing visible and starts anew on the tables as they then are, and running a
finished one again finds its batch and appends nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.operators.completeness import COLUMNS as COMPLETENESS_COLUMNS
from lotlens.operators.completeness import init_completeness, refresh_completeness
from lotlens.operators.ids import assign_ids, next_id
from lotlens.sources import logs, schemas
from lotlens.sources.store import Attempt, apply_batch, batch_key, write_batch, write_once
from lotlens.sources.tables import Tables, customer_labels, table_path

LOCATION = logs.LOCATION
RUN_FIELDS = [
    "production_date", "production_line", "quantity_produced", "shift", "part_number",
    "units_planned", "downtime_min", "line_issue", "primary_issue", "supervisor_notes",
]
SHIPMENT_FIELDS = [
    "ship_date", "shipment_status", "destination", "sales_order", "customer", "carrier",
    "bol_number", "tracking_pro", "qty_shipped", "hold_reason", "shipping_notes",
]


@dataclass(frozen=True)
class LoadResult:
    appended: DataFrame
    new_lots: DataFrame
    quarantine: DataFrame
    tables: Tables
    as_of: datetime

    def completeness(self) -> DataFrame:
        """The completeness table after this load."""
        return _rescored(self.tables, self.new_lots, self.appended, self.as_of)


def _staged(df: DataFrame, staging: str | None, name: str) -> DataFrame:
    """Write a frame that several branches read to ``staging`` and read it back.

    Cuts the lineage, so the conformed export and the per-row decisions are computed
    once instead of once per output table. Without a staging folder the plan stays
    lazy.
    """
    if staging is None:
        return df
    return write_once(df, f"{staging.rstrip('/')}/{name}")


def _reject(df: DataFrame, reason: Column) -> DataFrame:
    return df.select(*LOCATION, reason.alias("reason"))


def _split_repeats(readable: DataFrame, content: list[str]) -> tuple[DataFrame, DataFrame]:
    """(first row of each content, the other copies); first = lowest location."""
    firsts = readable.groupBy(*content).agg(F.min(F.struct(*LOCATION)).alias("_first")).select(
        F.col("_first.source_file").alias("source_file"), F.col("_first.source_row").alias("source_row")
    )
    kept = readable.join(firsts, LOCATION, "left_semi")
    copies = readable.join(firsts, LOCATION, "left_anti")
    return kept, copies


def appended_schema(kind: str):
    """Schema of the rows a load appends: the export location and the record columns."""
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    record = schemas.PRODUCTION if kind == "production" else schemas.SHIPPING
    return StructType(
        [StructField("source_file", StringType()), StructField("source_row", IntegerType())]
        + [StructField(f.name, f.dataType, True) for f in record.fields]
    )


def _owned(rows: DataFrame, lots: DataFrame) -> DataFrame:
    """Rows with ``lot_count`` and ``lot_id`` of their code; only the export's codes are looked up."""
    codes = rows.select("lot_code").distinct()
    owners = logs.code_owners(lots.join(codes, "lot_code", "left_semi"))
    return rows.join(owners, "lot_code", "left").withColumn("lot_count", F.coalesce("lot_count", F.lit(0)))


def _stamp(df: DataFrame, as_of: datetime) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp")
    return df.withColumn("created_at", ts).withColumn("updated_at", ts)


def plan_production_load(
    log: DataFrame | None, t: Tables, as_of: datetime, staging: str | None = None, conformed: DataFrame | None = None
) -> LoadResult:
    """What loading a production export appends, registers and rejects.

    ``staging`` (optional) is a folder for intermediate tables read by several outputs.
    ``conformed`` may be given instead of ``log`` when the rows are already conformed.
    """
    if conformed is None:
        conformed = _staged(logs.conform_production_log(log), staging, "conformed")
    unreadable = _reject(
        conformed.where(~F.col("readable")),
        F.concat(F.lit("unreadable: "), F.array_join("problems", ", ")),
    )
    content = ["lot_code", *RUN_FIELDS]
    kept, copies = _split_repeats(conformed.where(F.col("readable")), content)
    repeats = _reject(copies, F.lit("repeated row"))

    owned = _owned(kept, t.lots)
    run_key = ["lot_code", "production_date", "shift", "production_line"]
    in_batch = owned.groupBy(*run_key).agg(F.count(F.lit(1)).alias("_same_key"))
    # Only stored runs of the lots this export names can collide with it.
    batch_lots = owned.select("lot_id").where(F.col("lot_id").isNotNull()).distinct()
    stored_keys = (
        t.production.select("lot_id", "production_date", "shift", "production_line")
        .join(batch_lots, "lot_id", "left_semi")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    judged = (
        owned.join(in_batch, run_key, "left")
        .join(stored_keys, ["lot_id", "production_date", "shift", "production_line"], "left")
        .withColumn(
            "reason",
            F.when(F.col("lot_count") > 1, F.lit("lot code held by several lots"))
            .when(F.col("_same_key") > 1, F.lit("run key repeated in the export"))
            .when(F.col("_stored"), F.lit("run key already stored")),
        )
    )
    judged = _staged(judged, staging, "judged")
    rejected = _reject(judged.where(F.col("reason").isNotNull()), F.col("reason"))
    accepted = judged.where(F.col("reason").isNull())

    new_codes = (
        accepted.where(F.col("lot_count") == 0)
        .groupBy("lot_code")
        .agg(F.min("production_date").alias("start_date"))
    )
    new_lots = _stamp(
        assign_ids(new_codes, ["lot_code"], "lot_id", next_id(t.lots, "lot_id")).select(
            "lot_id", "lot_code", "start_date", F.lit(None).cast("date").alias("end_date")
        ),
        as_of,
    )
    new_lots = _staged(new_lots, staging, "new_lots")
    resolved = accepted.join(
        new_lots.select(F.col("lot_code"), F.col("lot_id").alias("_new_lot_id")), "lot_code", "left"
    ).withColumn("lot_id", F.coalesce("lot_id", "_new_lot_id"))
    appended = _stamp(
        assign_ids(resolved, LOCATION, "production_id", next_id(t.production, "production_id")),
        as_of,
    ).select(*LOCATION, *[f.name for f in schemas.PRODUCTION.fields])

    quarantine = unreadable.unionByName(repeats).unionByName(rejected)
    return LoadResult(appended, new_lots, quarantine, t, as_of)


def plan_shipping_load(
    log: DataFrame | None, t: Tables, as_of: datetime, staging: str | None = None, conformed: DataFrame | None = None
) -> LoadResult:
    """What loading a shipping export appends and rejects; it never registers lots.

    ``conformed`` may be given instead of ``log`` when the rows are already conformed.
    """
    if conformed is None:
        conformed = _staged(logs.conform_shipping_log(log, customer_labels(t.shipping)), staging, "conformed")
    unreadable = _reject(
        conformed.where(~F.col("readable")),
        F.concat(F.lit("unreadable: "), F.array_join("problems", ", ")),
    )
    content = ["lot_code", *SHIPMENT_FIELDS]
    kept, copies = _split_repeats(conformed.where(F.col("readable")), content)
    repeats = _reject(copies, F.lit("repeated row"))

    owned = _owned(kept, t.lots)
    in_batch = (
        owned.where(F.col("bol_number").isNotNull()).groupBy("bol_number").agg(F.count(F.lit(1)).alias("_same_bol"))
    )
    # Only stored shipments carrying one of this export's bills of lading can collide.
    stored_bols = (
        t.shipping.select("bol_number")
        .join(in_batch.select("bol_number"), "bol_number", "left_semi")
        .distinct()
        .withColumn("_stored", F.lit(True))
    )
    judged = (
        owned.join(in_batch, "bol_number", "left")
        .join(stored_bols, "bol_number", "left")
        .withColumn(
            "reason",
            F.when(F.col("lot_count") == 0, F.lit("lot code not registered"))
            .when(F.col("lot_count") > 1, F.lit("lot code held by several lots"))
            .when(F.col("_same_bol") > 1, F.lit("bill of lading repeated in the export"))
            .when(F.col("_stored"), F.lit("bill of lading already stored")),
        )
    )
    judged = _staged(judged, staging, "judged")
    rejected = _reject(judged.where(F.col("reason").isNotNull()), F.col("reason"))
    accepted = judged.where(F.col("reason").isNull())
    appended = _stamp(
        assign_ids(accepted, LOCATION, "shipping_id", next_id(t.shipping, "shipping_id")),
        as_of,
    ).select(*LOCATION, *[f.name for f in schemas.SHIPPING.fields])
    quarantine = unreadable.unionByName(repeats).unionByName(rejected)
    return LoadResult(appended, t.lots.limit(0), quarantine, t, as_of)


def _rescored(t: Tables, new_lots: DataFrame, appended: DataFrame, as_of: datetime) -> DataFrame:
    """Completeness with all-false rows for new lots, then the touched lots rescored."""
    seeded = init_completeness(t.with_(lots=new_lots), as_of)
    added = appended.select("lot_id")
    after = t.with_(
        lots=t.lots.select("lot_id").unionByName(new_lots.select("lot_id")),
        production=t.production.select("lot_id"),
        inspection=t.inspection.select("lot_id"),
        shipping=t.shipping.select("lot_id"),
        completeness=seeded,
    )
    if "production_id" in appended.columns:
        after = after.with_(production=after.production.unionByName(added))
    else:
        after = after.with_(shipping=after.shipping.unionByName(added))
    return refresh_completeness(after, added, as_of).select(*COMPLETENESS_COLUMNS)


def load_export(root: str, source: str, log: DataFrame, kind: str, as_of: datetime, batch: str) -> DataFrame:
    """Load an export (``kind`` production or shipping) into the tables under ``root``.

    Returns the appended records with the place they have in the export. ``source`` holds
    the tables to start from where ``root`` has none yet.
    """
    records = f"{kind}_records"
    plan = plan_production_load if kind == "production" else plan_shipping_load

    def load(work: Attempt) -> None:
        planned = plan(log, work.tables, as_of, work.staging)
        new_lots = work.add("lots", planned.new_lots) if kind == "production" else planned.new_lots
        appended = work.add(records, planned.appended)
        work.add(f"{records}_quarantine", planned.quarantine)
        work.replace("data_completeness", _rescored(work.tables, new_lots, appended, as_of))

    return apply_batch(log.sparkSession, root, source, batch, load, records)


def write_load(result: LoadResult, out: str, records: str, batch: str, run: str | None = None) -> DataFrame:
    """Write one load as batch ``batch`` under ``out``; a rerun of the batch adds nothing.

    New lots (production exports only) are written first, then the appended records
    and the quarantine, each once per batch name. The rescored completeness table is a
    new version written to ``run`` (by default next to the batch, under
    ``out/completeness/batch=<batch>``), computed from what was written; it is written
    last, so its commit marks the whole batch as loaded.
    """
    new_lots = result.new_lots
    if records == "production_records":
        new_lots = write_batch(result.new_lots, out, "lots", batch)
    appended = write_batch(result.appended, out, records, batch)
    write_batch(result.quarantine, out, f"{records}_quarantine", batch)
    written = LoadResult(appended, new_lots, result.quarantine, result.tables, result.as_of)
    version = run or f"{out}/completeness/batch={batch_key(batch)}"
    write_once(written.completeness(), table_path(version, "data_completeness"))
    return appended
