"""Per-lot aggregates of each record table.

Each function returns one row per non-NULL ``lot_id`` that has records, computed from
distinct records. Aggregating each table on its own before joining is what keeps the
lot summaries linear in the data: joining the three record tables first would build a
runs x inspections x shipments product for every lot. The partial (map-side) aggregation
also absorbs lots that hold a large share of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.labels import BLOCKED_STATUSES, STATUSES
from lotlens.functions.measures import status_rank
from lotlens.sources.tables import Tables, inspections, runs, shipments


def production_by_lot(t: Tables) -> DataFrame:
    return (
        runs(t, "lot_id", "quantity_produced", "units_planned", "downtime_min", "line_issue", "production_line")
        .where(F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(
            F.count(F.lit(1)).alias("production_run_count"),
            F.sum("quantity_produced").alias("produced_sum"),
            F.sum("units_planned").alias("planned_sum"),
            F.sum("downtime_min").alias("downtime_sum"),
            F.bool_or("line_issue").alias("any_line_issue"),
            F.count_if(F.col("line_issue")).alias("production_issue_count"),
            F.array_join(F.sort_array(F.collect_set("production_line")), ", ").alias("lines_used"),
        )
    )


def inspection_by_lot(t: Tables) -> DataFrame:
    return (
        inspections(t, "lot_id", "issue_flag")
        .where(F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(
            F.count(F.lit(1)).alias("inspection_count"),
            F.bool_or("issue_flag").alias("any_inspection_issue"),
            F.count_if(F.col("issue_flag")).alias("inspection_issue_count"),
        )
    )


def shipping_by_lot(t: Tables) -> DataFrame:
    rank = status_rank("shipment_status")
    return (
        shipments(t, "lot_id", "qty_shipped", "shipment_status", "ship_date")
        .where(F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.sum("qty_shipped").alias("qty_sum"),
            F.sort_array(F.collect_set("shipment_status")).alias("shipment_statuses"),
            F.bool_or(F.col("shipment_status").isin(BLOCKED_STATUSES)).alias("any_shipment_blocked"),
            F.max(F.when(rank > 0, rank)).alias("top_status_rank"),
            F.max_by("shipment_status", F.struct("ship_date", "shipping_id")).alias("last_shipped_status"),
        )
        .withColumn(
            "top_status",
            F.element_at(F.array(*[F.lit(s) for s in STATUSES]), F.col("top_status_rank")),
        )
        .drop("top_status_rank")
    )


def presence_by_lot(t: Tables) -> DataFrame:
    """Which functions have at least one record per lot id, from one shuffle of ids.

    Any record counts, whatever its values; duplicates do not matter. The three id
    columns are unioned with a function tag and combined map-side, so each executor
    sends at most one row per lot and tag.
    """
    tagged = (
        t.production.select("lot_id", F.lit(1).alias("p"), F.lit(0).alias("i"), F.lit(0).alias("s"))
        .unionByName(t.inspection.select("lot_id", F.lit(0).alias("p"), F.lit(1).alias("i"), F.lit(0).alias("s")))
        .unionByName(t.shipping.select("lot_id", F.lit(0).alias("p"), F.lit(0).alias("i"), F.lit(1).alias("s")))
        .where(F.col("lot_id").isNotNull())
    )
    return tagged.groupBy("lot_id").agg(
        (F.max("p") == 1).alias("has_production_data"),
        (F.max("i") == 1).alias("has_inspection_data"),
        (F.max("s") == 1).alias("has_shipping_data"),
    )
