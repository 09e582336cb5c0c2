"""The daily batch writes a readable snapshot and the meeting reports."""

from pyspark.sql import functions as F

from compare import data_dir
from lotlens.operators.completeness import stale_completeness_lots
from lotlens.plans import reports, runners, views
from lotlens.sources.tables import read_tables


def test_daily_refresh_publishes_a_consistent_snapshot(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path)
    published = {r.report: r.rows for r in runners.daily_refresh(spark, root, out).collect()}
    snapshot = read_tables(spark, f"{out}/snapshot")
    before = read_tables(spark, root)
    assert published["lot_summary"] == snapshot.lots.count() >= before.lots.count()
    assert snapshot.completeness.select("lot_id").distinct().count() == snapshot.completeness.count()
    stale = stale_completeness_lots(snapshot)
    assert stale.where(F.col("missing_row")).count() == 0
    assert stale.count() < stale_completeness_lots(before).count()
    assert snapshot.production.count() > before.production.dropDuplicates(["production_id"]).count()
    assert published["meeting_summary"] == reports.meeting_summary(snapshot).count()


def test_views_answer_parameterized_sql(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    names = views.register_views(spark, t)
    assert "v_lot_summary" in names and "shipping_records" in names
    code = t.lots.first().lot_code
    rows = spark.sql("SELECT lot_id FROM v_lot_summary WHERE lot_code = :code", args={"code": code}).collect()
    assert len(rows) >= 1
