"""Fresh surrogate keys for new rows, assigned in parallel and reproducibly.

A global ``row_number()`` would run in a single task. Instead rows are spread over a
fixed number of hash buckets, numbered within each bucket, and shifted by the sizes
of the buckets before them. Only the per-bucket counts (one row per bucket) are
combined centrally. For a given input and order the ids are always the same, so a
rerun of a stopped load writes the same ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def next_id(df: DataFrame, id_col: str) -> int:
    """1 + the largest id in use (1 for an empty table)."""
    top = df.agg(F.max(id_col).alias("m")).first().m
    return 1 if top is None else int(top) + 1


def assign_ids(df: DataFrame, order_cols: list[str], id_col: str, start: int, buckets: int = BUCKETS) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... without gaps.

    ``order_cols`` must identify each row; rows are numbered in hash-bucket order and,
    within a bucket, in the order of ``order_cols``. The number of
    buckets is fixed, so a rerun gives the same ids whatever the session's settings.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)).cast("int"))
    numbered = b.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    )
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, F.lit(start) + F.coalesce("_before", F.lit(0)) + F.col("_rn") - 1)
        .drop("_bucket", "_rn", "_before")
    )
