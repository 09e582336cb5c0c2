"""Export files loaded as they land, judging again only the rows a new file can affect.

A pasted copy, a lot's earliest run or a repeated bill of lading may arrive in a later file
than the rows it affects, so no decision is final. But rows affect one another only if they
share a lot code (runs) or a bill of lading (shipments; those without one only meet their own
copies). Each micro-batch therefore plans the load anew for the groups its rows belong to,
and writes the decisions that came out differently. All other rows keep theirs, and a row
that stays accepted keeps its record id.

Results are kept as changes by key (see ``upserts``), so every batch lands exactly once:

* ``decisions``: every export row with its record, or with the reason for its rejection;
* ``lots``: lots first seen in the exports, without a start date if no run of theirs is left;
* ``data_completeness``: the score of every lot concerned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.operators.completeness import refresh_completeness
from lotlens.operators.ids import next_id
from lotlens.plans import loading
from lotlens.sources import logs, schemas
from lotlens.sources.store import write_once
from lotlens.sources.tables import Tables, customer_labels
from lotlens.streaming import upserts
from lotlens.streaming.sources import landing_stream

LOCATION = logs.LOCATION


def _group(kind: str) -> Column:
    """What rows have in common that can affect one another; NULL for unreadable ones."""
    by_lot = F.concat(F.lit("lot "), "lot_code")
    shared = by_lot if kind == "production" else F.coalesce(F.concat(F.lit("bill "), "bol_number"), by_lot)
    return F.when(F.col("readable"), shared)


class ExportTables:
    """What the export files of one kind have led to so far, under the folder ``out``."""

    def __init__(self, spark: SparkSession, kind: str, out: str):
        self.spark, self.kind, self.out = spark, kind, out
        self.record = loading.appended_schema(kind)
        self.tables = {
            "decisions": (LOCATION, loading.appended_schema(kind).add("reason", "string")),
            "lots": (["lot_code"], schemas.LOTS),
            "data_completeness": (["lot_id"], schemas.COMPLETENESS),
        }

    def read(self, name: str, before: float = float("inf")) -> DataFrame:
        return upserts.current(self.spark, f"{self.out}/{name}", *self.tables[name], before)

    def write(self, name: str, changes: DataFrame, batch_id: int) -> None:
        columns = self.tables[name][1].fieldNames()
        upserts.write_changes(changes.select(columns), f"{self.out}/{name}", batch_id)

    def lots(self, before: float = float("inf")) -> DataFrame:
        return self.read("lots", before).where(F.col("start_date").isNotNull())

    def appended(self) -> DataFrame:
        """The accepted rows as records, with their place in the export."""
        return self.read("decisions").where(F.col("reason").isNull()).select(self.record.fieldNames())

    def compact(self) -> None:
        for name, (keys, schema) in self.tables.items():
            upserts.compact(self.spark, f"{self.out}/{name}", keys, schema)


def _apply(found: ExportTables, t: Tables, as_of: datetime, rows: DataFrame, batch_id: int) -> None:
    """Plan the load of ``rows`` (whole groups) and write what it changes."""
    production = found.kind == "production"
    stored, record_id = (t.production, "production_id") if production else (t.shipping, "shipping_id")
    plan_load = loading.plan_production_load if production else loading.plan_shipping_load
    lots_before = found.lots(batch_id)
    known = t.with_(lots=t.lots.unionByName(lots_before.select(t.lots.columns))) if production else t
    plan = plan_load(None, known, as_of, f"{found.out}/_staging/batch={batch_id:012d}", conformed=rows)

    decided = found.read("decisions", batch_id)
    earlier = decided.join(rows.select(LOCATION), LOCATION, "left_semi")
    # The plan numbers records from the stored ones on; those of earlier batches come between.
    taken = max(next_id(decided, record_id) - next_id(stored, record_id), 0)
    appended = plan.appended.join(earlier.select(*LOCATION, F.col(record_id).alias("_id")), LOCATION, "left")
    appended = appended.withColumn(record_id, F.coalesce("_id", F.col(record_id) + taken)).drop("_id")
    decisions = appended.unionByName(plan.quarantine, allowMissingColumns=True).select(decided.columns)
    found.write("decisions", decisions.subtract(earlier), batch_id)

    if production:
        opened = plan.appended.groupBy("lot_id").agg(F.min("production_date").alias("start_date"))
        concerned = lots_before.join(rows.where("readable").select("lot_code"), "lot_code", "left_semi").unionByName(plan.new_lots, allowMissingColumns=True)
        found.write("lots", concerned.drop("start_date").join(opened, "lot_id", "left"), batch_id)

    touched = plan.appended.select("lot_id").unionByName(earlier.select("lot_id")).distinct()
    records = stored.select("lot_id").unionByName(found.appended().select("lot_id"))
    now = t.with_(
        lots=t.lots.select("lot_id").unionByName(found.lots().select("lot_id")), completeness=t.completeness.limit(0),
        **{found.kind: records})
    found.write("data_completeness", refresh_completeness(now, touched, as_of), batch_id)


def run_log_ingest(
    spark: SparkSession,
    kind: str,
    source: str,
    t: Tables,
    as_of: datetime,
    out: str,
    file_glob: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest the export files that have landed; return all records appended so far.

    After every file has been processed these are the rows of a single batch load with the
    same ``as_of``. A stop at any point loses nothing, and a replayed batch appends nothing
    twice. Landing files carry the export columns including ``source_file`` and
    ``source_row``, which identify a row.
    """
    schema = schemas.PRODUCTION_LOG if kind == "production" else schemas.SHIPPING_LOG
    staged = f"{out}/_conformed_{kind}_log"
    known = customer_labels(t.shipping) if kind == "shipping" else []
    conform = logs.conform_production_log if kind == "production" else lambda batch: logs.conform_shipping_log(batch, known)
    found = ExportTables(spark, kind, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each row is parsed once, when it lands; judging it again reads the conformed row.
        new = write_once(conform(batch).withColumn("_group", _group(kind)), f"{staged}/batch={batch_id:012d}")
        received = spark.read.schema(new.schema).parquet(staged).select(new.columns)
        rows = received.join(new.select("_group"), "_group", "left_semi").unionByName(new.where(F.col("_group").isNull()))
        _apply(found, t, as_of, rows.drop("_group"), batch_id)

    rows = landing_stream(spark, source, schema, file_glob, file_format)
    query = rows.writeStream.foreachBatch(publish).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    found.compact()
    return found.appended()
