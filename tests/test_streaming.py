"""Streams fed in several drops, with restarts in between, end where a batch job does."""

import datetime as dt
import os

import pyarrow.parquet as pq

from compare import data_dir, rows_of_spark
from lotlens.operators.aggregates import shipping_by_lot
from lotlens.operators.completeness import score_completeness
from lotlens.plans import loading, reports
from lotlens.sources import logs, schemas
from lotlens.sources.tables import read_table, read_tables, table_path
from lotlens.streaming import exports, jobs

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def drop_files(src, folder, name, parts, start, stop, repeat_first=False):
    """Write chunks start..stop-1 of table ``src`` as separate files into ``folder``."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    for k in range(start, stop):
        lo, hi = n * k // parts, n * (k + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), f"{folder}/{name}-{k}.parquet")
    if repeat_first:
        pq.write_table(table.slice(0, max(1, n // parts)), f"{folder}/{name}-copy.parquet")


def test_issue_report_survives_restarts(spark, tmp_path):
    root = data_dir("sf0.001")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    src = table_path(root, "production_records")
    drop_files(src, landing, "runs", 4, 2, 4)
    jobs.run_issues_by_line(spark, landing, out)
    drop_files(src, landing, "runs", 4, 0, 2, repeat_first=True)
    streamed = jobs.run_issues_by_line(spark, landing, out)
    batch = reports.issues_by_production_line(read_tables(spark, root))
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_completeness_and_totals_streams(spark, tmp_path):
    root = data_dir("sf0.001")
    names = ("production_records", "inspection_records", "shipping_records")
    sources = {n: str(tmp_path / n) for n in names}
    for n in names:
        drop_files(table_path(root, n), sources[n], n, 3, 1, 3)
    lots = read_table(spark, root, "lots")
    jobs.run_completeness(spark, lots, sources, str(tmp_path / "c"))
    jobs.run_lot_summary(spark, lots, sources, str(tmp_path / "s"))
    for n in names:
        drop_files(table_path(root, n), sources[n], n, 3, 0, 1, repeat_first=True)
    flags = jobs.run_completeness(spark, lots, sources, str(tmp_path / "c"))
    totals = jobs.run_lot_summary(spark, lots, sources, str(tmp_path / "s"))
    t = read_tables(spark, root)
    expected = score_completeness(t, AS_OF).drop("last_evaluated_at")
    assert sorted(rows_of_spark(flags)) == sorted(rows_of_spark(expected))
    exact = reports.lot_summary(t, reports.EXACT).select(*totals.columns)
    assert sorted(rows_of_spark(totals)) == sorted(rows_of_spark(exact))


def test_shipping_status_stream_ignores_late_older_rows(spark, tmp_path):
    root = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    src = table_path(root, "shipping_records")
    drop_files(src, landing, "ships", 2, 1, 2)
    jobs.run_lot_shipping_status(spark, landing, str(tmp_path / "out"))
    drop_files(src, landing, "ships", 2, 0, 1, repeat_first=True)
    got = jobs.run_lot_shipping_status(spark, landing, str(tmp_path / "out"))
    exact = {r.lot_id: (r.shipment_count, r.last_shipped_status) for r in shipping_by_lot(read_tables(spark, root)).collect()}
    assert {r.lot_id: (r.shipments, r.latest_status) for r in got.collect()} == exact


def assert_same_load(found, plan, t, record_id):
    """The stream's tables hold what one load plans; ids of new lots and records are free."""
    streamed = found.appended()
    ids = [r[0] for r in streamed.select(record_id).collect()]
    assert len(set(ids)) == len(ids)

    def by_code(df, new_lots):
        codes = t.lots.select("lot_id", "lot_code").unionByName(new_lots.select("lot_id", "lot_code"))
        return sorted(map(str, rows_of_spark(df.join(codes, "lot_id").drop("lot_id", record_id))))

    assert by_code(streamed, found.lots()) == by_code(plan.appended, plan.new_lots)
    opened = lambda lots: {(r.lot_code, r.start_date) for r in lots.collect()}
    assert opened(found.lots()) == opened(plan.new_lots)
    rejected = found.read("decisions").where("reason IS NOT NULL").select(*logs.LOCATION, "reason")
    assert sorted(rows_of_spark(rejected)) == sorted(rows_of_spark(plan.quarantine))
    touched = plan.appended.select("lot_id").distinct()
    assert by_code(found.read("data_completeness"), found.lots()) == by_code(
        plan.completeness().join(touched, "lot_id", "left_semi"), plan.new_lots)


def test_production_export_stream_equals_one_batch_load(spark, tmp_path):
    root = data_dir("sf0.001")
    t = read_tables(spark, root)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    src = table_path(root, "production_log")
    ids = lambda df: {(r.source_file, r.source_row): r.production_id for r in df.collect()}
    drop_files(src, landing, "log", 3, 1, 3)
    first = ids(exports.run_log_ingest(spark, "production", landing, t, AS_OF, out))
    drop_files(src, landing, "log", 3, 0, 1)
    second = ids(exports.run_log_ingest(spark, "production", landing, t, AS_OF, out))
    assert all(second.get(place, known) == known for place, known in first.items())
    plan = loading.plan_production_load(logs.read_log(spark, src, "production"), t, AS_OF, str(tmp_path / "plan"))
    assert_same_load(exports.ExportTables(spark, "production", out), plan, t, "production_id")


def test_shipping_export_stream_equals_one_batch_load(spark, tmp_path):
    root = data_dir("sf0.001")
    t = read_tables(spark, root)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    src = table_path(root, "shipping_log")
    drop_files(src, landing, "log", 2, 1, 2)
    exports.run_log_ingest(spark, "shipping", landing, t, AS_OF, out)
    drop_files(src, landing, "log", 2, 0, 1)
    exports.run_log_ingest(spark, "shipping", landing, t, AS_OF, out)
    plan = loading.plan_shipping_load(logs.read_log(spark, src, "shipping"), t, AS_OF, str(tmp_path / "plan"))
    assert_same_load(exports.ExportTables(spark, "shipping", out), plan, t, "shipping_id")


def test_a_late_file_rewrites_only_what_it_changes(spark, tmp_path):
    """Rows made up for the test: the late file repeats one run's key and predates another lot's first run."""
    root = data_dir("sf0.001")
    t = read_tables(spark, root)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(name, rows):
        columns = {"source_file": name, "production_line": "Line 1", "shift": "Day", "part_number": "P", "units_planned": "5", "downtime_min": "", "line_issue": "No",
                   "primary_issue": None, "supervisor_notes": None}
        records = [{**columns, "source_row": i, "lot_id": lot, "date": day, "units_actual": units} for i, (lot, day, units) in enumerate(rows)]
        spark.createDataFrame(records, schemas.PRODUCTION_LOG).coalesce(1).write.mode("append").parquet(landing)

    land("a", [("LOT-20990101-001", "2099-01-05", "1"), ("LOT-20990101-002", "2099-01-05", "2"), ("LOT-20990101-003", "2099-01-05", "3")])
    assert exports.run_log_ingest(spark, "production", landing, t, AS_OF, out).count() == 3
    land("b", [("LOT-20990101-001", "2099-01-05", "9"), ("LOT-20990101-002", "2099-01-02", "4")])
    assert sorted(r.quantity_produced for r in exports.run_log_ingest(spark, "production", landing, t, AS_OF, out).collect()) == [2, 3, 4]
    lots = {r.lot_code[-1]: r.start_date.day for r in exports.ExportTables(spark, "production", out).lots().collect()}
    assert lots == {"2": 2, "3": 5}
    changed = spark.read.parquet(f"{out}/decisions/batch={1:012d}")
    assert sorted((r.source_file, r.source_row) for r in changed.collect()) == [("a", 0), ("b", 0), ("b", 1)]
