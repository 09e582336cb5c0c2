"""Appending typed batches: defaults only for omitted columns, all of a batch or nothing.

The batches are made up for the tests.
"""

import datetime as dt

import pytest

from builders import tables
from lotlens.operators.changes import RefusedChange
from lotlens.plans.appending import append_records, apply_defaults
from lotlens.sources.store import write_table
from lotlens.sources.tables import read_tables

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2025, 1, 7)
RUN = "lot_code string, production_date date, production_line string, quantity_produced int, shift string, part_number string, units_planned int"
SHIPMENT = "lot_code string, ship_date date, shipment_status string, destination string, customer string, bol_number string"


@pytest.fixture
def source(spark, tmp_path):
    t = tables(
        spark, lots=[{"lot_id": 1}, {"lot_id": 2}, {"lot_id": 3, "lot_code": "TWICE"}, {"lot_id": 4, "lot_code": "TWICE"}],
        production=[{"production_id": 10, "lot_id": 1, "production_date": DAY}], shipping=[{"shipping_id": 5, "lot_id": 2, "bol_number": "B1"}],
        completeness=[{"lot_id": 1, "has_production_data": True, "overall_completeness": 33}, {"lot_id": 2}])
    for name, df in t.by_name().items():
        write_table(df, str(tmp_path / "source"), name)
    return str(tmp_path / "source")


def test_omitted_gets_default_explicit_null_stays(spark):
    omitted = spark.createDataFrame([(1, dt.date(2025, 1, 6))], "lot_id long, production_date date")
    row = apply_defaults(omitted, "production_records", AS_OF).first()
    assert row.downtime_min == 0 and row.line_issue is False and row.created_at == AS_OF.replace(tzinfo=None)
    explicit = spark.createDataFrame([(1, None)], "lot_id long, downtime_min smallint")
    assert apply_defaults(explicit, "production_records", AS_OF).first().downtime_min is None


def test_lots_and_records_land_together_and_are_rescored(spark, source, tmp_path):
    out = str(tmp_path / "out")
    lots = spark.createDataFrame([("NEW-1", DAY), ("NEW-2", DAY)], "lot_code string, start_date date")
    runs = spark.createDataFrame([("NEW-1", DAY, "Line 2", 5, "Night", "PN-9", 10), ("LOT-20250106-001", DAY, "Line 2", 5, "Day", "PN-9", 10)], RUN)
    ships = spark.createDataFrame([("NEW-1", DAY, "Shipped", "IA", "Acme Rail", None)], SHIPMENT)
    batches = {"shipping_records": ships, "lots": lots, "production_records": runs}
    found = {r.lot_code: (r.lot_id, r.registered, r.overall_completeness) for r in append_records(spark, out, source, batches, AS_OF, "b1").collect()}
    assert found == {"NEW-1": (found["NEW-1"][0], True, 67), "NEW-2": (found["NEW-2"][0], True, 0), "LOT-20250106-001": (1, False, 33)}
    t = read_tables(spark, out)
    assert {found["NEW-1"][0], found["NEW-2"][0]} == {5, 6} and t.lots.count() == 6
    assert sorted(r.production_id for r in t.production.collect()) == [10, 11, 12]
    scores = {r.lot_id: r.last_evaluated_at for r in t.completeness.collect()}
    assert len(scores) == 4 and scores[1] != scores[2]
    again = append_records(spark, out, source, batches, AS_OF, "b1")
    assert again.count() == 3 and read_tables(spark, out).lots.count() == 6


def test_one_bad_row_refuses_the_batch(spark, source, tmp_path):
    out = str(tmp_path / "out")
    good = ("LOT-20250106-001", DAY, "Line 2", 5, "Night", "PN-9", 10)
    bad = {
        "lot code not registered": ("LOT-NOPE", *good[1:]), "lot code held by several lots": ("TWICE", *good[1:]),
        "domain:production_line": (good[0], DAY, "line 9", *good[3:]), "range:quantity_produced": (*good[:3], -1, "Swing", *good[5:]),
        "required:production_date": (good[0], None, *good[2:]), "unique_run": (good[0], DAY, "Line 1", 5, "Day", "PN-9", 10)}
    for rule, row in bad.items():
        with pytest.raises(RefusedChange, match=rule) as refused:
            append_records(spark, out, source, {"production_records": spark.createDataFrame([good, row], RUN)}, AS_OF, "b")
        assert str(refused.value).count("breaks") == 1
    with pytest.raises(RefusedChange, match="unique_bol"):
        append_records(spark, out, source, {"shipping_records": spark.createDataFrame([(good[0], DAY, "Shipped", "IA", "Acme Rail", "B1")], SHIPMENT)}, AS_OF, "b")
    with pytest.raises(RefusedChange, match="unique:lot_code"):
        append_records(spark, out, source, {"lots": spark.createDataFrame([(good[0], DAY)], "lot_code string, start_date date")}, AS_OF, "b")
    twice = spark.createDataFrame([good, good], RUN)
    with pytest.raises(RefusedChange, match="unique_run"):
        append_records(spark, out, source, {"production_records": twice}, AS_OF, "b")
    assert append_records(spark, out, source, {"production_records": twice.limit(1)}, AS_OF, "b").count() == 1


def test_records_for_lots_found_by_joins_land_when_joins_change_while_running(spark, source, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        t = read_tables(spark, source)
        unique = t.lots.groupBy("lot_code").count().where("count = 1").select("lot_code")
        bare = t.lots.join(t.inspection, "lot_id", "left_anti").join(unique, "lot_code", "left_semi")
        batches = {"lots": spark.createDataFrame([("NEW-1", DAY)], "lot_code string, start_date date"),
                   "inspection_records": bare.selectExpr("lot_code", "'Pass' AS inspection_result", "start_date AS inspection_date")}
        found = append_records(spark, str(tmp_path / "out"), source, batches, AS_OF, "b1")
        assert {(r.lot_id, r.overall_completeness) for r in found.collect()} == {(1, 67), (2, 67), (5, 0)}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
