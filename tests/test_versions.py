"""Changes to several tables are seen whole or not at all, whatever stops or gets in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import tables
from compare import data_dir
from lotlens.operators.changes import RefusedChange
from lotlens.operators.validation import audit
from lotlens.plans import loading, maintenance, promotion
from lotlens.sources import logs, versions
from lotlens.sources.store import Attempt, apply_batch, write_table
from lotlens.sources.tables import read_tables, table_path

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def source(spark, tmp_path):
    # Made-up lots: 1 is closed, 2 ends before it starts, 4 and 5 share a code.
    lots = [{"lot_id": 1, "end_date": dt.date(2025, 2, 1)}, {"lot_id": 2, "end_date": dt.date(2024, 2, 1)}, {"lot_id": 3}, *({"lot_id": i, "lot_code": "C"} for i in (4, 5))]
    runs = [{"production_id": i, "lot_id": lot, "shift": shift} for i, lot, shift in ((1, 1, "Day"), (2, 1, "Day"), (3, 2, "Day"), (4, 3, "day"), (5, 3, "Night"), (5, 3, "Night"), (6, None, "Day"))]
    t = tables(spark, lots=lots, production=runs, shipping=[{"shipping_id": 1, "lot_id": 3, "shipment_status": "On Hold"}], inspection=[{"inspection_id": 1, "lot_id": 99}])
    for name, df in t.by_name().items():
        write_table(df, str(tmp_path / "source"), name)
    return str(tmp_path / "source")


def add_lot(work: Attempt) -> None:
    top = work.tables.lots.agg(F.max("lot_id")).first()[0]
    work.add("lots", work.tables.lots.where(F.col("lot_id") == top).withColumn("lot_id", F.col("lot_id") + 1))


def test_a_batch_that_loses_the_race_runs_on_what_the_other_left(spark, source, tmp_path):
    out, ran = str(tmp_path / "out"), []

    def slow(work: Attempt) -> None:
        add_lot(work)
        if not ran:
            apply_batch(spark, out, source, "other", add_lot, "lots")
        ran.append(1)

    assert apply_batch(spark, out, source, "slow", slow, "lots").first().lot_id == 7 and len(ran) == 2
    assert sorted(r.lot_id for r in read_tables(spark, out).lots.collect()) == [1, 2, 3, 4, 5, 6, 7]
    with pytest.raises(versions.Conflict):
        versions.add_version(spark, out, versions.Version(2))


def test_a_stopped_batch_leaves_nothing(spark, source, tmp_path):
    out = str(tmp_path / "out")

    def stopped(work: Attempt) -> None:
        add_lot(work)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        apply_batch(spark, out, source, "b", stopped, "lots")
    assert versions.latest(spark, out) is None
    assert apply_batch(spark, out, source, "b", add_lot, "lots").first().lot_id == 6


def test_loads_stopped_and_interleaved_keep_runs_on_their_lots(spark, tmp_path, monkeypatch):
    root, out = data_dir("sf0.001"), str(tmp_path / "out")
    log = logs.read_log(spark, table_path(root, "production_log"), "production")
    halves = [log.where(F.crc32("lot_id") % 2 == k) for k in (0, 1)]
    load = lambda k: loading.load_export(out, root, halves[k], "production", AS_OF, f"half-{k}")
    rescore = loading._rescored
    monkeypatch.setattr(loading, "_rescored", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load(0)
    monkeypatch.setattr(loading, "_rescored", rescore)
    appended = {r.production_id: r for k in (1, 0) for r in load(k).collect()}
    assert load(0).count() + load(1).count() == len(appended)
    t, before = read_tables(spark, out), read_tables(spark, root)
    codes = {r.lot_id: r.lot_code for r in t.lots.collect()}
    assert len(codes) == t.lots.count() > before.lots.count()
    named = {(r.source_file, r.source_row): r.lot_code for r in logs.conform_production_log(log).collect()}
    assert all(codes[r.lot_id] == named[r.source_file, r.source_row] for r in appended.values())
    new = t.lots.join(before.lots, "lot_id", "left_anti")
    assert t.completeness.join(new, "lot_id", "left_semi").where("has_production_data").count() == new.count()
    assert t.production.count() == before.production.count() + len(appended)


def test_promoted_tables_break_no_rule(spark, source, tmp_path):
    verdicts = {(r.table_name, r.record_id): r.rules for r in promotion.promote_staged_tables(spark, str(tmp_path / "a"), source, AS_OF, "p").collect()}
    assert verdicts == {
        ("lots", 1): [], ("lots", 2): ["lot_dates"], ("lots", 3): [], ("lots", 4): ["unique:lot_code"], ("lots", 5): ["unique:lot_code"],
        **{("production_records", i): rules for i, rules in {
            1: ["unique_run"], 2: ["unique_run"], 3: ["foreign_key:lot_id"], 4: ["domain:shift"], 5: [], 6: ["required:lot_id"]}.items()},
        ("inspection_records", 1): ["foreign_key:lot_id"], ("shipping_records", 1): ["hold_reason"]}
    t = read_tables(spark, str(tmp_path / "a"))
    assert audit(t).count() == 0 and {r.lot_id: r.overall_completeness for r in t.completeness.collect()} == {1: 0, 3: 33}
    staged = str(tmp_path / "b")
    found = promotion.promote_staged_tables(spark, staged, data_dir("sf0.001"), AS_OF, "p")
    kept = read_tables(spark, staged)
    assert audit(kept).count() == 0
    for name, df in list(kept.by_name().items())[:4]:
        mine = found.where(F.col("table_name") == name)
        assert 0 < df.count() == mine.where("accepted").count() < mine.count()
        quarantine = spark.read.parquet(versions.latest(spark, staged).tables[f"{name}_quarantine"][0])
        assert quarantine.count() == mine.where("NOT accepted").count()


def test_lots_are_closed_reopened_and_redated(spark, source, tmp_path):
    out, day = str(tmp_path / "out"), dt.date(2025, 3, 1)
    schema = "lot_id long, end_date date"
    updates = spark.createDataFrame([(3, day), (3, day), (1, None), (77, day), (None, day)], schema)
    lots = {r.lot_id: r for r in maintenance.update_lots(out, source, updates, AS_OF, "u1").collect()}
    assert lots[3].end_date == day and lots[1].end_date is None and lots[2].end_date == dt.date(2024, 2, 1)
    assert [i for i, r in lots.items() if r.updated_at == AS_OF.replace(tzinfo=None)] == [1, 3]
    version = versions.latest(spark, out)
    assert sorted(r.lot_id or 0 for r in spark.read.parquet(*version.tables["skipped_lot_updates"]).collect()) == [0, 77]
    for rows, form, reason in (
        ([(3, day), (3, None)], schema, "3: its updates differ"), ([(2, dt.date(2023, 1, 1))], schema, "2: lot_dates"),
        ([(3, None)], "lot_id long, start_date date", "3: required:start_date"), ([(3, "C")], "lot_id long, lot_code string", "3: another lot holds"),
        ([(1, "N"), (3, "N")], "lot_id long, lot_code string", "1: another lot holds"), ([(3, "x" * 51)], "lot_id long, lot_code string", "3: width:lot_code"),
    ):
        with pytest.raises(RefusedChange, match=reason):
            maintenance.update_lots(out, source, spark.createDataFrame(rows, form), AS_OF, "bad")
    assert versions.latest(spark, out) == version
    swap = spark.createDataFrame([(1, "LOT-20250106-003"), (3, "LOT-20250106-001"), (4, "C")], "lot_id long, lot_code string")
    assert maintenance.update_lots(out, source, swap, AS_OF, "u2").where("lot_id = 1").first().lot_code == "LOT-20250106-003"
