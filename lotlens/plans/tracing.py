"""Where suspect parts went, and how complete the lots' data was over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.labels import OUT_STATUSES
from lotlens.functions.measures import percent
from lotlens.sources.tables import Tables, distinct_records, shipments


def suspect_runs(t: Tables, part_number: str, start: date | None = None, end: date | None = None, line: str | None = None) -> DataFrame:
    """Runs of a part, optionally of one line or an inclusive range of dates."""
    found = t.production.where(F.col("part_number") == part_number)
    for wanted, test in ((start, F.col("production_date") >= start), (end, F.col("production_date") <= end), (line, F.col("production_line") == line)):
        found = found.where(test) if wanted is not None else found
    return distinct_records(found, "production_id")


def recall_trace(t: Tables, runs: DataFrame) -> DataFrame:
    """Every lot the ``runs`` went into, with each customer who received or awaits its goods.

    A lot that has no shipment yet has one row without customer. Runs without a lot can't
    be traced; callers report them.
    """
    lots = runs.where(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(F.sum("quantity_produced").alias("suspect_units"))
    out = F.col("shipment_status").isin(OUT_STATUSES)
    sent = (
        shipments(t.with_(shipping=t.shipping.join(lots, "lot_id", "left_semi")), "lot_id", "customer", "shipment_status", "ship_date", "qty_shipped")
        .groupBy("lot_id", "customer")
        .agg(F.sum(F.when(out, F.col("qty_shipped"))).alias("qty_out"), F.min(F.when(out, F.col("ship_date"))).alias("first_out"),
             F.max(F.when(out, F.col("ship_date"))).alias("last_out"), F.sum(F.when(out, 0).otherwise(F.col("qty_shipped"))).alias("qty_waiting"))
    )
    issues = t.inspection.where("issue_flag").select("lot_id").distinct().withColumn("any_inspection_issue", F.lit(True))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (
        lots.join(sent, "lot_id", "left").join(issues, "lot_id", "left").join(t.lots.select("lot_id", "lot_code").distinct(), "lot_id", "left")
        .select("lot_id", "customer", "lot_code", "suspect_units", zero("qty_out"), "first_out", "last_out", zero("qty_waiting"),
                F.coalesce("any_inspection_issue", F.lit(False)).alias("any_inspection_issue"))
    )


def _week(time: str) -> Column:
    """Monday of the week, in UTC whatever the session's time zone."""
    day = F.floor(F.unix_seconds(time) / 86400).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def completeness_trend(t: Tables) -> DataFrame:
    """Lots registered by the end of each week, by the score their data then had.

    A lot's score only rises with the first record of each kind, so each lot adds to four
    weeks at most: when it was registered and when it reached one, two and three kinds.
    """
    kinds = {"production": t.production, "inspection": t.inspection, "shipping": t.shipping}
    lots = t.lots.groupBy("lot_id").agg(F.min(_week("created_at")).alias("registered"))
    records = None
    for kind, df in kinds.items():
        rows = df.select("lot_id", F.lit(kind).alias("kind"), _week("created_at").alias("week"))
        records = rows if records is None else records.unionByName(rows)
    firsts = records.groupBy("lot_id").agg(*[F.min(F.when(F.col("kind") == k, F.col("week"))).alias(k) for k in kinds])
    reached = F.array_sort(F.array_compact(F.array(*[F.when(F.col(k).isNotNull(), F.greatest("registered", k)) for k in kinds])))
    steps = lots.join(firsts, "lot_id", "left").select(F.posexplode(F.concat(F.array("registered"), reached)).alias("kinds", "week_start"))
    per_week = steps.groupBy("week_start").agg(*[F.count_if(F.col("kinds") == k).alias(f"n{k}") for k in range(4)])
    seen = records.select("week").unionByName(lots.select(F.col("registered").alias("week"), "registered"), allowMissingColumns=True)
    span = seen.agg(F.min("registered").alias("first"), F.max("week").alias("last")).where("first IS NOT NULL")
    weeks = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    # One row per week of the calendar: few, however many lots there are.
    total = lambda k: F.expr(f"CAST(coalesce(sum(n{k}) OVER (ORDER BY week_start), 0) AS BIGINT)").alias(f"n{k}")
    return weeks.join(per_week, "week_start", "left").select("week_start", *map(total, range(4))).select(
        "week_start", F.col("n0").alias("lots"), (F.col("n0") - F.col("n1")).alias("lots_0"), (F.col("n1") - F.col("n2")).alias("lots_33"),
        (F.col("n2") - F.col("n3")).alias("lots_67"), F.col("n3").alias("lots_100"), percent("n3", "n0").alias("complete_pct"))
