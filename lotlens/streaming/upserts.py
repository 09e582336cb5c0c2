"""A keyed result table maintained from micro-batches, without an update-in-place format.

Each micro-batch writes the rows whose key changed to its own folder
``<table>/batch=<id>``, once: a batch replayed after a restart finds its committed
folder and adds nothing, so every batch lands exactly once. The current table is the
newest row per key. To keep reads from growing with the stream's age, the current
table is periodically written as a base version ``<table>/_base/upto=<id>``; a read
then combines the latest base with only the batches after it. Nothing is deleted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotlens.sources.store import committed, subfolders, write_once

COMPACT_EVERY = 50


def write_changes(changed: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; a replayed batch finds them committed."""
    write_once(changed, f"{folder}/batch={batch_id:012d}")


def _number(name: str) -> int:
    return int(name.split("=", 1)[1])


def _state(spark: SparkSession, folder: str, before: float = math.inf) -> tuple[str | None, list[str]]:
    """(latest committed base, committed batch folders after it), both of batches under ``before``."""
    bases = [b for b in subfolders(spark, f"{folder}/_base") if _number(b) < before and committed(spark, f"{folder}/_base/{b}")]
    base = bases[-1] if bases else None
    upto = _number(base) if base else -1
    batches = [
        b for b in subfolders(spark, folder)
        if b.startswith("batch=") and upto < _number(b) < before and committed(spark, f"{folder}/{b}")
    ]
    return base, batches


def current(spark: SparkSession, folder: str, keys: list[str], schema: StructType, before: float = math.inf) -> DataFrame:
    """Newest row per key: the latest base plus the batches written after it.

    With ``before``, the table as it stood when batch ``before`` began, also if that batch
    has written its rows by now and is being replayed.
    """
    base, batches = _state(spark, folder, before)
    parts = []
    if base:
        parts.append(spark.read.schema(schema).parquet(f"{folder}/_base/{base}").withColumn("_batch", F.lit(_number(base))))
    for b in batches:
        parts.append(spark.read.schema(schema).parquet(f"{folder}/{b}").withColumn("_batch", F.lit(_number(b))))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def compact(spark: SparkSession, folder: str, keys: list[str], schema: StructType, every: int = COMPACT_EVERY) -> None:
    """Write the current table as a new base once ``every`` batches followed the last one."""
    _, batches = _state(spark, folder)
    if len(batches) >= every:
        upto = _number(batches[-1])
        write_once(current(spark, folder, keys, schema), f"{folder}/_base/upto={upto:012d}")
