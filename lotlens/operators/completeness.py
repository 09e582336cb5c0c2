"""Lot completeness: which of production, inspection and shipping have data for a lot.

The stored ``data_completeness`` table is a snapshot. These transforms recompute it in
full, seed rows for new lots, rescore only touched lots and find where the snapshot is
missing or stale. All of them are driven from ``lots``, so every lot gets exactly one
row, and none of them changes its inputs: they return the new table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType

from lotlens.functions.measures import completeness_score
from lotlens.operators.aggregates import presence_by_lot
from lotlens.sources.tables import Tables

FLAGS = ["has_production_data", "has_inspection_data", "has_shipping_data"]
COLUMNS = ["lot_id", *FLAGS, "overall_completeness", "last_evaluated_at"]


def _score(lots: DataFrame, presence: DataFrame) -> DataFrame:
    scored = lots.select("lot_id").join(presence, "lot_id", "left")
    scored = scored.select("lot_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS])
    return scored.withColumn("overall_completeness", completeness_score(*FLAGS))


def current_flags(t: Tables) -> DataFrame:
    """Fresh flags and score for every lot, from the records; no timestamp."""
    return _score(t.lots, presence_by_lot(t))


def score_completeness(t: Tables, as_of: datetime) -> DataFrame:
    """Recompute every lot's presence flags and score; the stored table is not read."""
    return current_flags(t).withColumn("last_evaluated_at", F.lit(as_of).cast("timestamp"))


def init_completeness(t: Tables, as_of: datetime) -> DataFrame:
    """Stored rows unchanged, plus an all-false, score-0 row for each lot without one."""
    new = t.lots.select("lot_id").join(t.completeness.select("lot_id"), "lot_id", "left_anti")
    seeded = new.select(
        "lot_id",
        *[F.lit(False).alias(f) for f in FLAGS],
        F.lit(0).cast(ShortType()).alias("overall_completeness"),
        F.lit(as_of).cast("timestamp").alias("last_evaluated_at"),
    )
    return t.completeness.select(*COLUMNS).unionByName(seeded)


def refresh_completeness(t: Tables, touched: DataFrame, as_of: datetime) -> DataFrame:
    """Rescore the touched lots and upsert them; every other stored row is kept.

    ``touched`` has a ``lot_id`` column; repeats and ids of no lot are harmless. The
    record tables are semi-joined to the touched lots before the presence aggregation,
    so an incremental refresh reads only their ``lot_id`` column and shuffles only the
    touched lots' ids.
    """
    ids = touched.select("lot_id").where(F.col("lot_id").isNotNull()).distinct()
    lots = t.lots.select("lot_id").join(ids, "lot_id", "left_semi")
    narrowed = t.with_(
        production=t.production.select("lot_id").join(ids, "lot_id", "left_semi"),
        inspection=t.inspection.select("lot_id").join(ids, "lot_id", "left_semi"),
        shipping=t.shipping.select("lot_id").join(ids, "lot_id", "left_semi"),
    )
    rescored = _score(lots, presence_by_lot(narrowed)).withColumn(
        "last_evaluated_at", F.lit(as_of).cast("timestamp")
    )
    kept = t.completeness.select(*COLUMNS).join(lots, "lot_id", "left_anti")
    return kept.unionByName(rescored)


def stale_completeness_lots(t: Tables) -> DataFrame:
    """Lots whose stored row is missing or disagrees with a fresh recomputation."""
    fresh = current_flags(t)
    stored = t.completeness.select(
        "lot_id",
        F.col("has_production_data").alias("stored_production"),
        F.col("has_inspection_data").alias("stored_inspection"),
        F.col("has_shipping_data").alias("stored_shipping"),
        F.col("overall_completeness").alias("stored_score"),
        F.lit(True).alias("_stored"),
    )
    j = fresh.join(stored, "lot_id", "left")
    differs = (
        ~F.col("stored_production").eqNullSafe(F.col("has_production_data"))
        | ~F.col("stored_inspection").eqNullSafe(F.col("has_inspection_data"))
        | ~F.col("stored_shipping").eqNullSafe(F.col("has_shipping_data"))
        | ~F.col("stored_score").eqNullSafe(F.col("overall_completeness"))
    )
    return j.where(F.col("_stored").isNull() | differs).select(
        "lot_id",
        F.col("_stored").isNull().alias("missing_row"),
        "stored_production",
        "stored_inspection",
        "stored_shipping",
        "stored_score",
        F.col("has_production_data").alias("current_production"),
        F.col("has_inspection_data").alias("current_inspection"),
        F.col("has_shipping_data").alias("current_shipping"),
        F.col("overall_completeness").alias("current_score"),
    )


def lots_to_refresh(t: Tables) -> DataFrame:
    """Lots without a stored row, or with a record created or updated after it.

    Feeds :func:`refresh_completeness` with a narrow set of lots instead of a full
    rescoring. Deleted or moved records leave no trace here.
    """

    def newest(df: DataFrame) -> DataFrame:
        return df.select("lot_id", F.greatest("created_at", "updated_at").alias("changed_at"))

    changes = (
        newest(t.production).unionByName(newest(t.inspection)).unionByName(newest(t.shipping))
        .where(F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(F.max("changed_at").alias("newest_change"))
    )
    stored = t.completeness.select("lot_id", "last_evaluated_at", F.lit(True).alias("_stored"))
    j = t.lots.select("lot_id").join(stored, "lot_id", "left").join(changes, "lot_id", "left")
    return j.where(
        F.col("_stored").isNull() | (F.col("newest_change") > F.col("last_evaluated_at"))
    ).select("lot_id", F.col("_stored").isNull().alias("missing_row"), "newest_change")


def completeness_pattern_counts(t: Tables) -> DataFrame:
    """Number of lots per presence pattern, with the score the pattern earns."""
    return (
        current_flags(t)
        .groupBy(*FLAGS, "overall_completeness")
        .agg(F.count(F.lit(1)).alias("lots"))
        .select(*FLAGS, "overall_completeness", "lots")
    )
