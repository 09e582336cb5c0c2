"""Export loads against a plain-Python statement of the rules, and their restarts."""

import datetime as dt
from collections import Counter

from compare import data_dir
from lotlens.plans import loading
from lotlens.sources import logs
from lotlens.sources.tables import read_tables, table_path

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def expected_production(spark, root):
    t = read_tables(spark, root)
    conformed = _rows(logs.conform_production_log(logs.read_log(spark, table_path(root, "production_log"), "production")))
    owners = Counter(r["lot_code"] for r in _rows(t.lots))
    code_id = {r["lot_code"]: r["lot_id"] for r in _rows(t.lots)}
    stored = {(r["lot_id"], r["production_date"], r["shift"], r["production_line"]) for r in _rows(t.production)}
    content = ["lot_code", *loading.RUN_FIELDS]
    first = {}
    for r in conformed:
        if r["readable"]:
            k = tuple(r[c] for c in content)
            loc = (r["source_file"], r["source_row"])
            first[k] = min(first.get(k, loc), loc)
    kept = [r for r in conformed if r["readable"] and first[tuple(r[c] for c in content)] == (r["source_file"], r["source_row"])]
    keys = Counter((r["lot_code"], r["production_date"], r["shift"], r["production_line"]) for r in kept)
    accepted = {}
    for r in kept:
        n = owners.get(r["lot_code"], 0)
        key = (r["lot_code"], r["production_date"], r["shift"], r["production_line"])
        if n > 1 or keys[key] > 1:
            continue
        if n == 1 and (code_id[r["lot_code"]], *key[1:]) in stored:
            continue
        accepted[(r["source_file"], r["source_row"])] = r
    return t, accepted, owners, code_id


def test_production_load_follows_the_rules(spark, tmp_path):
    root = data_dir("sf0.001")
    t, accepted, owners, code_id = expected_production(spark, root)
    log = logs.read_log(spark, table_path(root, "production_log"), "production")
    plan = loading.plan_production_load(log, t, AS_OF)
    appended = _rows(loading.write_load(plan, str(tmp_path), "production_records", "b1", str(tmp_path / "run")))
    assert {(r["source_file"], r["source_row"]) for r in appended} == set(accepted)
    new_lots = {r["lot_code"]: r for r in _rows(spark.read.parquet(f"{tmp_path}/lots.parquet/batch=b1"))}
    max_lot = max(code_id.values())
    for r in appended:
        src = accepted[(r["source_file"], r["source_row"])]
        assert r["quantity_produced"] == src["quantity_produced"] and r["shift"] == src["shift"]
        if owners.get(src["lot_code"], 0) == 1:
            assert r["lot_id"] == code_id[src["lot_code"]]
        else:
            assert r["lot_id"] == new_lots[src["lot_code"]]["lot_id"] > max_lot
    for code, lot in new_lots.items():
        dates = [a["production_date"] for a in accepted.values() if a["lot_code"] == code]
        assert lot["start_date"] == min(dates) and lot["end_date"] is None
    ids = [r["production_id"] for r in appended]
    assert len(set(ids)) == len(ids) and min(ids) > t.production.agg({"production_id": "max"}).first()[0]
    done = spark.read.parquet(f"{tmp_path}/run/data_completeness.parquet")
    assert done.select("lot_id").distinct().count() == done.count()
    assert done.join(spark.createDataFrame([(v["lot_id"],) for v in new_lots.values()], "lot_id long"), "lot_id", "left_semi").where(
        "has_production_data"
    ).count() == len(new_lots)


def test_rerunning_a_load_appends_each_row_once(spark, tmp_path):
    root = data_dir("sf0.001")
    t = read_tables(spark, root)
    log = logs.read_log(spark, table_path(root, "shipping_log"), "shipping")
    first = _rows(loading.write_load(loading.plan_shipping_load(log, t, AS_OF), str(tmp_path), "shipping_records", "day1"))
    again = _rows(loading.write_load(loading.plan_shipping_load(log, t, AS_OF), str(tmp_path), "shipping_records", "day1"))
    everything = _rows(spark.read.parquet(f"{tmp_path}/shipping_records.parquet"))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(everything) == len(first)
    bols = [r["bol_number"] for r in first if r["bol_number"] is not None]
    assert len(bols) == len(set(bols))
    stored = {r.bol_number for r in t.shipping.select("bol_number").collect()}
    assert not stored & set(bols)
