"""Record changes against a one-change-at-a-time fold, plus hand-worked cases.

The hand-built change batches are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, tables
from compare import data_dir, norm
from lotlens.operators import changes as CH
from lotlens.operators.completeness import score_completeness
from lotlens.sources.tables import read_table, read_tables

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
VALUES = CH.VALUE_COLUMNS


def fold(stored_rows, change_rows, as_of):
    """Apply changes one at a time, in seq order, to a dict of live runs."""
    live = {r["production_id"]: dict(r) for r in stored_rows}
    seen = set()
    for c in sorted(change_rows, key=lambda r: r["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        pid, op = c["production_id"], c["op"]
        if op == "insert" and pid not in live:
            live[pid] = {**{v: c[v] for v in VALUES}, "production_id": pid, "created_at": as_of, "updated_at": as_of}
        elif op == "update" and pid in live:
            live[pid] = {**{v: c[v] for v in VALUES}, "production_id": pid,
                         "created_at": live[pid]["created_at"], "updated_at": as_of}
        elif op == "delete" and pid in live:
            del live[pid]
    return live


def as_rows(records):
    return sorted(tuple(norm(r[c]) for c in CH.RUN_COLUMNS) for r in records)


def test_matches_one_at_a_time_fold(spark):
    root = data_dir("sf0.01")
    t = read_tables(spark, root)
    batch = read_table(spark, root, "production_changes")
    stored = [r.asDict() for r in t.production.dropDuplicates(["production_id"]).collect()]
    expected = fold(stored, [r.asDict() for r in batch.collect()], AS_OF.replace(tzinfo=None))
    got = CH.apply_production_changes(t, batch, AS_OF).production.collect()
    assert as_rows(r.asDict() for r in got) == as_rows(expected.values())


def test_delete_then_reinsert_and_skips(spark):
    t = tables(spark, lots=[{"lot_id": 1}, {"lot_id": 2}], production=[{"production_id": 5, "lot_id": 1}])
    rows = [
        {"production_id": 5, "op": "delete", "seq": 1},
        {"production_id": 5, "op": "update", "seq": 2, "lot_id": 1},
        {"production_id": 5, "op": "insert", "seq": 3, "lot_id": 2, "quantity_produced": 7},
        {"production_id": 6, "op": "update", "seq": 4, "lot_id": 1},
    ]
    batch = _changes(spark, rows)
    result = CH.apply_production_changes(t, batch, AS_OF)
    got = {r.production_id: r for r in result.production.collect()}
    assert set(got) == {5} and got[5].lot_id == 2 and got[5].quantity_produced == 7
    assert got[5].created_at == AS_OF.replace(tzinfo=None)
    assert sorted(r.seq for r in result.skipped.collect()) == [2, 4]


def test_moving_the_only_run_clears_the_old_lot(spark):
    t = tables(
        spark,
        lots=[{"lot_id": 1}, {"lot_id": 2}],
        production=[{"production_id": 5, "lot_id": 1}],
        completeness=[{"lot_id": 1, "has_production_data": True, "overall_completeness": 33}, {"lot_id": 2}],
    )
    batch = _changes(spark, [{"production_id": 5, "op": "update", "seq": 1, "lot_id": 2}])
    result = CH.apply_production_changes(t, batch, AS_OF)
    scores = {r.lot_id: r.has_production_data for r in result.completeness(t, AS_OF).collect()}
    assert scores == {1: False, 2: True}


def test_noop_update_moves_updated_at_only(spark):
    t = tables(spark, lots=[{"lot_id": 1}], production=[{"production_id": 5, "lot_id": 1}])
    same = {c: v for c, v in t.production.first().asDict().items() if c in VALUES}
    batch = _changes(spark, [{**same, "production_id": 5, "op": "update", "seq": 1,
                              "updated_at": dt.datetime(2020, 1, 1)}])
    r = CH.stamp_updates(t, batch, AS_OF).first()
    assert r.created_at == T0.replace(tzinfo=None) and r.updated_at == AS_OF.replace(tzinfo=None)


def test_delete_refused_when_records_remain(spark):
    t = tables(spark, lots=[{"lot_id": 1}, {"lot_id": 2}], shipping=[{"shipping_id": 1, "lot_id": 1}],
               completeness=[{"lot_id": 1}, {"lot_id": 2}])
    ids = spark.createDataFrame([(1,), (2,), (2,), (9,)], "lot_id long")
    blocked = CH.blocked_lot_deletes(t, ids).collect()
    assert [(r.lot_id, r.shipping_count) for r in blocked] == [(1, 1)]
    with pytest.raises(CH.RefusedChange):
        CH.delete_lots(t, ids)
    done = CH.delete_lots(t, spark.createDataFrame([(2,), (9,)], "lot_id long"))
    assert [r.lot_id for r in done.lots.collect()] == [1]
    assert [r.lot_id for r in done.completeness.collect()] == [1]


def test_rekey_leaves_no_orphans(spark):
    root = data_dir("sf0.001")
    t = read_tables(spark, root)
    mapping = read_table(spark, root, "lot_rekeys")
    moved = CH.rekey_lots(t, mapping, AS_OF)
    lots = moved.lots.select("lot_id")
    old = [r.old_id for r in mapping.collect()]
    for df in (moved.production, moved.inspection, moved.shipping, moved.completeness):
        assert df.where(F.col("lot_id").isin(old)).count() == 0
    before = t.production.join(t.lots.select("lot_id"), "lot_id", "left_anti").where(F.col("lot_id").isNotNull()).count()
    after = moved.production.join(lots, "lot_id", "left_anti").where(F.col("lot_id").isNotNull()).count()
    assert after == before
    fresh = score_completeness(moved, AS_OF).where(F.col("lot_id").isin([r.new_id for r in mapping.collect()]))
    assert sorted(norm(tuple(r)) for r in fresh.collect()) == sorted(
        norm(tuple(r)) for r in moved.completeness.join(fresh.select("lot_id"), "lot_id", "left_semi").select(*fresh.columns).collect()
    )


def test_rekey_refuses_collisions(spark):
    t = tables(spark, lots=[{"lot_id": 1}, {"lot_id": 2}])
    with pytest.raises(CH.RefusedChange):
        CH.rekey_lots(t, spark.createDataFrame([(1, 2)], "old_id long, new_id long"), AS_OF)
    with pytest.raises(CH.RefusedChange):
        CH.rekey_lots(t, spark.createDataFrame([(1, 5), (2, 5)], "old_id long, new_id long"), AS_OF)
    swapped = CH.rekey_lots(t, spark.createDataFrame([(1, 2), (2, 1)], "old_id long, new_id long"), AS_OF)
    assert sorted(r.lot_id for r in swapped.lots.collect()) == [1, 2]


def _changes(spark, rows):
    from lotlens.sources import schemas

    fields = schemas.PRODUCTION_CHANGES.fields
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], schemas.PRODUCTION_CHANGES)


def test_changes_apply_to_shipments_too(spark):
    from lotlens.sources import schemas
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    t = tables(spark, lots=[{"lot_id": 1}, {"lot_id": 2}], shipping=[{"shipping_id": 7, "lot_id": 1}])
    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in schemas.SHIPPING.fields]
        + [StructField("op", StringType()), StructField("seq", LongType())]
    )
    base = t.shipping.first().asDict()
    rows = [
        {**base, "qty_shipped": 99, "lot_id": 2, "op": "update", "seq": 1},
        {**base, "shipping_id": 8, "op": "insert", "seq": 2},
    ]
    batch = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    result = CH.apply_record_changes(t, "shipping_records", batch, AS_OF)
    got = {r.shipping_id: (r.lot_id, r.qty_shipped) for r in result.records.collect()}
    assert got == {7: (2, 99), 8: (1, base["qty_shipped"])}
    flags = {r.lot_id: r.has_shipping_data for r in result.completeness(t, AS_OF).collect()}
    assert flags == {1: True, 2: True}
