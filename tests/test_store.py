"""Output folders: whole tables are never overwritten, batches are written once."""

import pytest

from lotlens.sources import store


def test_write_once_keeps_the_committed_batch(spark, tmp_path):
    first = spark.createDataFrame([(1,), (2,)], "x long")
    again = spark.createDataFrame([(9,)], "x long")
    a = store.write_batch(first, str(tmp_path), "t", "day1")
    b = store.write_batch(again, str(tmp_path), "t", "day1")
    assert sorted(r.x for r in a.collect()) == sorted(r.x for r in b.collect()) == [1, 2]
    assert store.committed(spark, f"{tmp_path}/t.parquet/batch=day1")


def test_whole_tables_refuse_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "x long")
    store.write_table(df, str(tmp_path), "t")
    with pytest.raises(Exception):
        store.write_table(df, str(tmp_path), "t")


def test_run_folders_are_fresh_and_job_folders_stable(spark):
    assert store.run_root(spark, "job", None, "/data/a") != store.run_root(spark, "job", None, "/data/a")
    assert store.job_root(spark, "job", None, "/data/a") == store.job_root(spark, "job", None, "/data/a")
    assert store.job_root(spark, "job", None, "/data/a") != store.job_root(spark, "job", None, "/data/b")


def test_input_key_follows_the_files(spark, tmp_path):
    spark.createDataFrame([(1,)], "x long").write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([(1,)], "x long").write.parquet(str(tmp_path / "b"))
    ka = store.input_key(spark.read.parquet(str(tmp_path / "a")))
    assert ka == store.input_key(spark.read.parquet(str(tmp_path / "a")))
    assert ka != store.input_key(spark.read.parquet(str(tmp_path / "b")))
