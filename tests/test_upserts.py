"""The keyed change log: newest row per key, with and without a compacted base."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotlens.streaming import upserts

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType())])


def test_newest_row_per_key_survives_compaction(spark, tmp_path):
    folder = str(tmp_path / "t")
    batches = [[(1, "a"), (2, "a")], [(1, "b")], [(3, "c"), (2, "c")], [(1, "d")]]
    for i, rows in enumerate(batches[:3]):
        upserts.write_changes(spark.createDataFrame(rows, SCHEMA), folder, i)
    upserts.compact(spark, folder, ["k"], SCHEMA, every=2)
    upserts.write_changes(spark.createDataFrame(batches[3], SCHEMA), folder, 3)
    upserts.write_changes(spark.createDataFrame([(9, "replayed")], SCHEMA), folder, 1)
    got = {r.k: r.v for r in upserts.current(spark, folder, ["k"], SCHEMA).collect()}
    assert got == {1: "d", 2: "c", 3: "c"}
