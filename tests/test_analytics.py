"""Approximate and predictive analytics against exact or held-out answers."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from builders import tables
from compare import data_dir
from lotlens.plans import analytics
from lotlens.sources.tables import read_tables


def test_distinct_lot_estimates_within_bounds(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    est = {(r.customer, r.month): (r.est_lots, r.shipments) for r in analytics.approx_distinct_lots_by_customer(t).collect()}
    exact = (
        t.shipping.dropDuplicates(["shipping_id"])
        .groupBy("customer", F.trunc("ship_date", "month").alias("month"))
        .agg(F.count_distinct("lot_id").alias("n"), F.count(F.lit(1)).alias("s"))
    )
    rows = exact.collect()
    assert set(est) == {(r.customer, r.month) for r in rows}
    close = 0
    for r in rows:
        e, s = est[(r.customer, r.month)]
        assert s == r.s
        assert abs(e - r.n) <= max(3, 0.10 * r.n)
        close += abs(e - r.n) <= max(2, 0.05 * r.n)
    assert close >= 0.95 * len(rows)


def test_downtime_quantiles_rank_error(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    values = defaultdict(list)
    for r in t.production.dropDuplicates(["production_id"]).where("downtime_min IS NOT NULL").collect():
        values[r.production_line].append(r.downtime_min)
    for r in analytics.downtime_quantiles_by_line(t).collect():
        v = sorted(values[r.production_line])
        n = len(v)
        assert r.reported_runs == n and r.max_downtime_min == v[-1]
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = sum(1 for y in v if y <= x)
            below = sum(1 for y in v if y < x)
            assert at_most >= q * n - 0.01 * n and below <= q * n + 0.01 * n


def test_anomalies_match_exact_robust_scores(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    runs = [r.asDict() for r in t.production.dropDuplicates(["production_id"]).collect()]

    def lower_median(xs):
        xs = sorted(x for x in xs if x is not None)
        return xs[math.ceil(0.5 * len(xs)) - 1] if xs else None

    flagged = set()
    for measure in ("downtime_min", "quantity_produced"):
        parts, shifts, away = defaultdict(list), defaultdict(list), defaultdict(list)
        for r in runs:
            r["shift_key"], r["part_key"] = (r["production_line"], r["shift"]), (r["production_line"], r["shift"], r["part_number"])
            parts[r["part_key"]].append(r[measure])
            shifts[r["shift_key"]].append(r[measure])
        for r in runs:
            n, wide = len(parts[r["part_key"]]), lower_median(shifts[r["shift_key"]])
            own = lower_median(parts[r["part_key"]])
            r["away"] = None
            if r[measure] is not None:
                r["away"] = abs(r[measure] - (n * (wide if own is None else own) + 8 * wide) / (n + 8))
                away[r["shift_key"]].append(r["away"])
        for r in runs:
            if r["away"]:
                spread = lower_median(away[r["shift_key"]])
                if spread == 0 or 0.6745 * r["away"] / spread > 3.5:
                    flagged.add(r["production_id"])
    assert {r.production_id for r in analytics.downtime_anomaly_detection(t).collect()} == flagged


def test_an_outlier_of_a_part_made_once_is_flagged(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    # Made up for the test: one run of a new part with ten hours of downtime.
    planted = t.production.where("production_line = 'Line 1' AND shift = 'Day'").limit(1).withColumns(
        {"production_id": F.lit(-1).cast("long"), "part_number": F.lit("ONCE"), "downtime_min": F.lit(600).cast("smallint")})
    found = analytics.downtime_anomaly_detection(t.with_(production=t.production.unionByName(planted)))
    assert found.where("production_id = -1 AND unusual_downtime").count() == 1


def test_forecast_beats_a_flat_guess_on_held_out_weeks(spark):
    t = read_tables(spark, data_dir("sf0.1"))
    last = t.production.agg(F.max("production_date")).first()[0]
    open_week = last - dt.timedelta(days=last.weekday())
    cutoff = open_week - dt.timedelta(weeks=4)
    history = t.with_(production=t.production.where(F.col("production_date") < F.lit(cutoff + dt.timedelta(days=1))))
    forecast = analytics.output_forecast_by_line(history, horizon_weeks=4)
    actual = {
        (r.production_line, r.week_start): r.units_produced
        for r in analytics.weekly_output_by_line(t).where(F.col("week_start") < F.lit(open_week)).collect()
    }
    main = [r for r in forecast.collect() if r.production_line in ("Line 1", "Line 2", "Line 3", "Line 4")]
    assert len(main) == 16
    err = sum(abs(r.forecast_units - actual.get((r.production_line, r.week_start), 0)) for r in main)
    total = sum(actual.get((r.production_line, r.week_start), 0) for r in main)
    last_week = {r.production_line: actual.get((r.production_line, cutoff - dt.timedelta(weeks=1)), 0) for r in main}
    repeat = sum(abs(last_week[r.production_line] - actual.get((r.production_line, r.week_start), 0)) for r in main)
    assert err < 0.2 * total
    assert err <= repeat


def test_planted_downtime_outliers_are_flagged(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    runs = t.production.dropDuplicates(["production_id"])
    groups = (
        runs.groupBy("production_line", "shift", "part_number").count().where("count >= 30")
        .orderBy(F.desc("count")).limit(5).collect()
    )
    # Planted runs, made up for the test: one per busy group, with ten times the
    # largest downtime the table holds and an ordinary output.
    top = runs.agg(F.max("downtime_min")).first()[0]
    base = runs.first().asDict()
    planted = [
        {**base, "production_id": 10**15 + k, "production_line": g.production_line, "shift": g.shift,
         "part_number": g.part_number, "downtime_min": min(32767, 10 * top)}
        for k, g in enumerate(groups)
    ]
    extra = spark.createDataFrame([tuple(p[c] for c in runs.columns) for p in planted], runs.schema)
    flagged = analytics.downtime_anomaly_detection(t.with_(production=t.production.unionByName(extra)))
    ids = {r.production_id for r in flagged.where("unusual_downtime").collect()}
    assert {p["production_id"] for p in planted} <= ids


def test_shipments_show_the_last_inspection_before_they_left(spark):
    day = lambda n: dt.date(2025, 3, n)
    t = tables(
        spark,
        inspection=[
            {"inspection_id": 1, "lot_id": 1, "inspection_date": day(5)},
            {"inspection_id": 2, "lot_id": 1, "inspection_date": day(5), "inspection_result": "Fail"},
            {"inspection_id": 3, "lot_id": 1, "inspection_date": day(9), "issue_flag": True},
            {"inspection_id": 3, "lot_id": 1, "inspection_date": day(9), "issue_flag": True},
            {"inspection_id": 4, "lot_id": 1, "inspection_date": None, "issue_flag": True},
        ],
        shipping=[
            {"shipping_id": 1, "lot_id": 1, "ship_date": day(4)},
            {"shipping_id": 2, "lot_id": 1, "ship_date": day(5)},
            {"shipping_id": 2, "lot_id": 1, "ship_date": day(5)},
            {"shipping_id": 3, "lot_id": 1, "ship_date": day(9)},
            {"shipping_id": 4, "lot_id": 2, "ship_date": day(9)},
            {"shipping_id": 5, "lot_id": None, "ship_date": day(9)},
            {"shipping_id": 6, "lot_id": 1, "ship_date": None},
        ],
    )
    rows = analytics.shipment_inspection_status(t).collect()
    assert sorted((r.shipping_id, r.inspection_id, r.flagged_later) for r in rows) == [
        (1, None, True), (2, 2, True), (3, 3, False), (4, None, False), (5, None, False), (6, None, False)]


def test_changes_since_the_last_meeting(spark):
    at = lambda day, hour=0: dt.datetime(2025, 12, day, hour, tzinfo=dt.timezone.utc)
    t = tables(
        spark, lots=[{"lot_id": i, "created_at": at(day)} for i, day in ((1, 1), (2, 8), (3, 1), (4, 15))],
        production=[{"production_id": i, "lot_id": lot, "created_at": made, "production_date": day, "quantity_produced": 7} for i, lot, made, day in (
            (1, 1, at(7, 23), dt.date(2025, 12, 7)), (2, 1, at(8), dt.date(2025, 12, 7)), (2, 1, at(8), dt.date(2025, 12, 7)), (3, 3, at(15), dt.date(2025, 12, 9)))],
        inspection=[{"inspection_id": 1, "lot_id": 1, "created_at": at(14, 23), "inspection_date": None, "issue_flag": True}],
        shipping=[{"shipping_id": 1, "lot_id": 9, "created_at": at(9)}])
    rows = {r.lot_id: tuple(r)[2:] for r in analytics.changes_since_last_meeting(t, at(8), at(15)).collect()}
    assert rows == {1: (False, 1, 7, 1, 1, 0, 0, 1, 33, 67), 2: (True, 0, 0, 0, 0, 0, 0, 0, 0, 0)}


def test_lots_that_contradict_themselves(spark):
    day = lambda n: dt.date(2025, 1, n)
    t = tables(
        spark, lots=[{"lot_id": 1, "start_date": day(10), "end_date": day(12)}, {"lot_id": 2, "start_date": day(10)}, {"lot_id": 3, "start_date": day(10), "end_date": day(9)}],
        production=[{"production_id": i, "lot_id": 1, "production_date": day(d), "quantity_produced": 5} for i, d in ((1, 8), (2, 15), (2, 15))]
        + [{"production_id": 3, "lot_id": 2, "production_date": day(20), "quantity_produced": 5}],
        inspection=[{"inspection_id": 1, "lot_id": 2, "inspection_date": day(19)}, {"inspection_id": 2, "lot_id": 3, "inspection_date": day(1)}],
        shipping=[{"shipping_id": i, "lot_id": lot, "ship_date": day(d), "shipment_status": status, "qty_shipped": 6} for i, lot, d, status in (
            (1, 1, 16, "Shipped"), (2, 1, 16, "Partial"), (2, 1, 16, "Partial"), (3, 2, 1, "On Hold"), (4, 2, 17, "Shipped"), (5, 3, 1, "Shipped"))])
    assert {(r.lot_id, r.conflict, r.excess) for r in analytics.cross_check_lots(t).collect()} == {
        (1, "produced before opening", 2), (1, "produced after closing", 3), (1, "shipped more than produced", 2),
        (2, "inspected before production", 1), (2, "shipped before production", 3), (2, "shipped more than produced", 1)}
