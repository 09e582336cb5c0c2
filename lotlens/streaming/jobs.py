"""Streaming jobs: the lot reports kept current while records arrive.

Record files land in a folder in any order, with repeated copies of a record and
records that arrive months after their business date. Every job therefore
de-duplicates by record id with state that never expires (a watermark would drop
late copies or late records), and aggregates with per-key state, so a result is
exact after all rows have arrived however they were split into micro-batches.
Progress and state live under the job's checkpoint folder: a restarted job resumes
from the last committed batch without losing or double counting a record.

Each ``run_*`` function starts the query, processes everything that has landed
(``availableNow``) and returns the current result table; a scheduler may instead
keep the query running with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, LongType, StringType, StructField, StructType,
)

from lotlens.functions.labels import BLOCKED_STATUSES, CAUSE_COLUMNS
from lotlens.functions.measures import completeness_score, percent
from lotlens.operators.completeness import FLAGS
from lotlens.sources import schemas
from lotlens.sources.store import committed, subfolders, write_once
from lotlens.streaming import upserts
from lotlens.streaming.sources import landing_stream, use_rocksdb_state


def _run(query_builder, checkpoint: str, process_all: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    if process_all:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if process_all:
        q.awaitTermination()
    return q


# Per-line issue report -------------------------------------------------------------

ISSUE_STATE = StructType(
    [StructField("production_line", StringType()), StructField("total_runs", LongType()),
     StructField("issue_runs", LongType())]
    + [StructField(name, LongType()) for _, name in CAUSE_COLUMNS]
)


def issues_by_line_stream(runs: DataFrame) -> DataFrame:
    """Streaming per-line counts over distinct runs (ids de-duplicated forever)."""
    distinct_runs = runs.select("production_id", "production_line", "line_issue", "primary_issue").dropDuplicates(
        ["production_id"]
    )
    return distinct_runs.groupBy("production_line").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("line_issue")).alias("issue_runs"),
        *[F.count_if(F.col("primary_issue") == cause).alias(name) for cause, name in CAUSE_COLUMNS],
    )


def run_issues_by_line(spark: SparkSession, source: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Keep the per-line issue report current as production records land in ``source``.

    The report has one row per line, so after each micro-batch the whole current
    report is written as that batch's version (written once); the latest committed
    version is the answer.
    """
    use_rocksdb_state(spark)
    runs = landing_stream(spark, source, schemas.PRODUCTION, file_glob)
    versions = f"{out}/issues_by_line"

    def report(counts: DataFrame) -> DataFrame:
        return counts.select(
            "production_line", "total_runs", "issue_runs",
            percent("issue_runs", "total_runs").alias("issue_rate_pct"),
            *[name for _, name in CAUSE_COLUMNS],
        )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_once(report(batch), f"{versions}/v={batch_id:012d}")

    agg = issues_by_line_stream(runs)
    _run(agg.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")
    done = [v for v in subfolders(spark, versions) if committed(spark, f"{versions}/{v}")]
    empty = report(spark.createDataFrame([], ISSUE_STATE))
    current = spark.read.schema(empty.schema).parquet(f"{versions}/{done[-1]}") if done else empty
    return current.orderBy(F.desc("issue_runs"), F.asc("production_line"))


# Completeness ----------------------------------------------------------------------

PRESENCE_STATE = StructType(
    [StructField("lot_id", LongType())] + [StructField(f, BooleanType()) for f in FLAGS]
)


def presence_stream(production: DataFrame, inspection: DataFrame, shipping: DataFrame) -> DataFrame:
    """Streaming presence flags per lot id from the three record streams."""
    tagged = (
        production.select("lot_id", F.lit(1).alias("p"), F.lit(0).alias("i"), F.lit(0).alias("s"))
        .unionByName(inspection.select("lot_id", F.lit(0).alias("p"), F.lit(1).alias("i"), F.lit(0).alias("s")))
        .unionByName(shipping.select("lot_id", F.lit(0).alias("p"), F.lit(0).alias("i"), F.lit(1).alias("s")))
        .where(F.col("lot_id").isNotNull())
    )
    return tagged.groupBy("lot_id").agg(
        (F.max("p") == 1).alias("has_production_data"),
        (F.max("i") == 1).alias("has_inspection_data"),
        (F.max("s") == 1).alias("has_shipping_data"),
    )


def _record_streams(spark: SparkSession, sources: dict[str, str], globs: dict[str, str] | None):
    globs = globs or {}
    return (
        landing_stream(spark, sources["production_records"], schemas.PRODUCTION, globs.get("production_records")),
        landing_stream(spark, sources["inspection_records"], schemas.INSPECTION, globs.get("inspection_records")),
        landing_stream(spark, sources["shipping_records"], schemas.SHIPPING, globs.get("shipping_records")),
    )


def run_completeness(
    spark: SparkSession, lots: DataFrame, sources: dict[str, str], out: str, globs: dict[str, str] | None = None
) -> DataFrame:
    """Keep every lot's presence flags and score current as records land.

    Changed lots are upserted into the flags table after each micro-batch; the result
    joins them onto ``lots`` as it stands (lots without records score 0).
    """
    use_rocksdb_state(spark)
    table = f"{out}/presence"

    def publish(batch: DataFrame, batch_id: int) -> None:
        upserts.write_changes(batch, table, batch_id)

    flags = presence_stream(*_record_streams(spark, sources, globs))
    _run(flags.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    upserts.compact(spark, table, ["lot_id"], PRESENCE_STATE)
    present = upserts.current(spark, table, ["lot_id"], PRESENCE_STATE)
    j = lots.select("lot_id").join(present, "lot_id", "left").select(
        "lot_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS]
    )
    return j.withColumn("overall_completeness", completeness_score(*FLAGS))


# Lot shipping status ---------------------------------------------------------------

SHIPPING_STATE = StructType(
    [
        StructField("lot_id", LongType()), StructField("shipments", LongType()),
        StructField("qty_shipped", LongType()), StructField("latest_ship_date", DateType()),
        StructField("latest_status", StringType()), StructField("any_blocked", BooleanType()),
    ]
)


def shipping_status_stream(shipping: DataFrame) -> DataFrame:
    """Streaming per-lot shipment count, units, latest date and status, any blocked."""
    distinct = shipping.where(F.col("lot_id").isNotNull()).dropDuplicates(["shipping_id"])
    return distinct.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("qty_shipped").alias("qty_shipped"),
        F.max("ship_date").alias("latest_ship_date"),
        F.max_by("shipment_status", F.struct("ship_date", "shipping_id")).alias("latest_status"),
        F.bool_or(F.col("shipment_status").isin(BLOCKED_STATUSES)).alias("any_blocked"),
    )


def run_lot_shipping_status(spark: SparkSession, source: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Keep each lot's latest shipment status, count and units current as shipments land.

    The latest status is chosen by ship date (ties to the highest id) inside the
    aggregation state, so a late row with an older date never overrides it.
    """
    use_rocksdb_state(spark)
    table = f"{out}/lot_shipping_status"

    def publish(batch: DataFrame, batch_id: int) -> None:
        upserts.write_changes(batch, table, batch_id)

    status = shipping_status_stream(landing_stream(spark, source, schemas.SHIPPING, file_glob))
    _run(status.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    upserts.compact(spark, table, ["lot_id"], SHIPPING_STATE)
    return upserts.current(spark, table, ["lot_id"], SHIPPING_STATE)


# Lot summary with true totals -------------------------------------------------------

SUMMARY_STATE = StructType(
    [
        StructField("lot_id", LongType()),
        StructField("production_run_count", LongType()), StructField("total_units_produced", LongType()),
        StructField("total_units_planned", LongType()), StructField("total_downtime_min", LongType()),
        StructField("any_line_issue", BooleanType()), StructField("production_issue_count", LongType()),
        StructField("inspection_count", LongType()), StructField("any_inspection_issue", BooleanType()),
        StructField("inspection_issue_count", LongType()), StructField("shipment_count", LongType()),
        StructField("total_qty_shipped", LongType()), StructField("shipment_statuses", ArrayType(StringType())),
        StructField("any_shipment_blocked", BooleanType()),
    ]
)


def lot_summary_stream(production: DataFrame, inspection: DataFrame, shipping: DataFrame) -> DataFrame:
    """One streaming aggregation per lot over the three record streams.

    The streams are brought to one shape (a function tag, the record id and the
    measures), de-duplicated by (tag, id), and aggregated with conditional aggregates,
    because Structured Streaming cannot join three aggregated streams.
    """
    def shape(df: DataFrame, kind: str, id_col: str, **cols: Column) -> DataFrame:
        names = [
            "produced", "planned", "downtime", "line_issue", "issue_flag", "status", "qty",
        ]
        types = {"produced": "int", "planned": "int", "downtime": "int", "line_issue": "boolean",
                 "issue_flag": "boolean", "status": "string", "qty": "int"}
        return df.select(
            F.lit(kind).alias("kind"), F.col(id_col).alias("record_id"), "lot_id",
            *[(cols[n] if n in cols else F.lit(None)).cast(types[n]).alias(n) for n in names],
        )

    records = (
        shape(production, "p", "production_id", produced=F.col("quantity_produced"), planned=F.col("units_planned"),
              downtime=F.col("downtime_min"), line_issue=F.col("line_issue"))
        .unionByName(shape(inspection, "i", "inspection_id", issue_flag=F.col("issue_flag")))
        .unionByName(shape(shipping, "s", "shipping_id", status=F.col("shipment_status"), qty=F.col("qty_shipped")))
        .where(F.col("lot_id").isNotNull())
        .dropDuplicates(["kind", "record_id"])
    )
    p, i, s = (F.col("kind") == k for k in ("p", "i", "s"))
    return records.groupBy("lot_id").agg(
        F.count_if(p).alias("production_run_count"),
        F.sum(F.when(p, F.col("produced"))).alias("total_units_produced"),
        F.sum(F.when(p, F.col("planned"))).alias("total_units_planned"),
        F.sum(F.when(p, F.col("downtime"))).alias("total_downtime_min"),
        F.bool_or(F.when(p, F.col("line_issue"))).alias("any_line_issue"),
        F.count_if(p & F.col("line_issue")).alias("production_issue_count"),
        F.count_if(i).alias("inspection_count"),
        F.bool_or(F.when(i, F.col("issue_flag"))).alias("any_inspection_issue"),
        F.count_if(i & F.col("issue_flag")).alias("inspection_issue_count"),
        F.count_if(s).alias("shipment_count"),
        F.sum(F.when(s, F.col("qty"))).alias("total_qty_shipped"),
        F.collect_set(F.when(s, F.col("status"))).alias("shipment_statuses"),
        F.bool_or(F.when(s, F.col("status").isin(BLOCKED_STATUSES))).alias("any_shipment_blocked"),
    )


def run_lot_summary(
    spark: SparkSession, lots: DataFrame, sources: dict[str, str], out: str, globs: dict[str, str] | None = None
) -> DataFrame:
    """Keep every lot's true totals current as the three record tables stream in."""
    use_rocksdb_state(spark)
    table = f"{out}/lot_totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        upserts.write_changes(batch, table, batch_id)

    totals = lot_summary_stream(*_record_streams(spark, sources, globs))
    _run(totals.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    upserts.compact(spark, table, ["lot_id"], SUMMARY_STATE)
    cur = upserts.current(spark, table, ["lot_id"], SUMMARY_STATE)
    j = lots.select("lot_id").join(cur, "lot_id", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).alias(c)

    return j.select(
        "lot_id",
        zero("production_run_count"),
        "total_units_produced", "total_units_planned",
        percent("total_units_produced", "total_units_planned").alias("attainment_pct"),
        "total_downtime_min", "any_line_issue", zero("production_issue_count"),
        zero("inspection_count"), "any_inspection_issue", zero("inspection_issue_count"),
        zero("shipment_count"), "total_qty_shipped",
        F.when(F.size("shipment_statuses") > 0, F.sort_array("shipment_statuses")).alias("shipment_statuses"),
        "any_shipment_blocked",
    )
