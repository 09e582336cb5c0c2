"""Completeness laws: incremental refresh agrees with full scoring; seeding is idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from lotlens.operators import completeness as C
from lotlens.sources.tables import read_tables

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_refreshing_all_lots_equals_full_scoring(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    full = C.score_completeness(t, AS_OF)
    refreshed = C.refresh_completeness(t, t.lots.select("lot_id"), AS_OF).join(t.lots.select("lot_id"), "lot_id", "left_semi")
    assert sorted(rows_of_spark(full)) == sorted(rows_of_spark(refreshed.select(*full.columns)))


def test_refresh_keeps_untouched_rows(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    touched = t.lots.select("lot_id").orderBy("lot_id").limit(5)
    out = C.refresh_completeness(t, touched, AS_OF)
    ids = [r.lot_id for r in touched.collect()]
    kept = out.where(~F.col("lot_id").isin(ids))
    stored = t.completeness.where(~F.col("lot_id").isin(ids))
    assert sorted(rows_of_spark(kept)) == sorted(rows_of_spark(stored))


def test_init_is_idempotent(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    once = C.init_completeness(t, AS_OF)
    twice = C.init_completeness(t.with_(completeness=once), AS_OF)
    assert sorted(rows_of_spark(once)) == sorted(rows_of_spark(twice))
    assert once.select("lot_id").distinct().count() == once.count()


def test_repartitioned_input_changes_nothing(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    shuffled = t.with_(production=t.production.repartition(7), shipping=t.shipping.repartition(3, "customer"))
    assert sorted(rows_of_spark(C.score_completeness(t, AS_OF))) == sorted(rows_of_spark(C.score_completeness(shuffled, AS_OF)))
