"""Write records in random order into shards, by a two-pass external shuffle.

The first pass scatters the records over buckets small enough for memory, by a seeded
hash. The second shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and
writes it. The buckets' row counts say where each bucket stands in the whole order, which
is cut into shards whose row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.common import fresh_folder, read


def write_shards(
    docs: DataFrame, folder: str, shards: int = 16, seed: int = 7, bucket_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` to ``folder`` in random order and return them with shard and slot.

    ``shard`` is 0 to ``shards`` - 1 and ``slot`` the row's place in it, without gaps.
    Every row is written once, NULL and repeated ones too; an empty table has no rows.
    Columns of ``docs`` named shard or slot give way to the new ones.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    buckets = size // bucket_bytes + 1
    order = F.xxhash64(F.lit(seed), id_col, text_col)
    dealt = docs.select(F.pmod(order, F.lit(buckets)).alias("bucket"), F.struct(order.alias("order"), F.struct(*docs.columns).alias("row")).alias("record"))
    counts = dealt.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"))
    shuffled = dealt.repartition(buckets, "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    placed = shuffled.join(F.broadcast(starts), "bucket").select("start", "total", F.posexplode(F.shuffle("records", seed)).alias("at", "record"))
    placed = placed.withColumn("shard", F.expr(f"int(({shards} * (start + at)) div total)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    # The rows' own columns come last, as they may have any name.
    placed.select("record.row.*", (F.col("start") + F.col("at") - first).alias("slot"), "shard").write.partitionBy("shard").parquet(folder)
    schema = docs.schema.add("slot", "long").add("shard", "integer")
    return docs.sparkSession.read.schema(schema).parquet(folder)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, read from the written shards."""
    written = write_shards(read(spark, tables, "documents"), fresh_folder(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
