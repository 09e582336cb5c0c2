"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler or a notebook calls. Each reads the tables it
needs from ``root`` with their declared schemas and returns the job's result as a lazy
DataFrame; jobs that publish tables also write them (see :mod:`lotlens.sources.store`).
Parameters default to :mod:`lotlens.plans.defaults`.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import changes, completeness, validation
from lotlens.plans import analytics, appending, daily, loading, maintenance, promotion, reports, tracing, views
from lotlens.plans import defaults as D
from lotlens.sources import logs
from lotlens.sources.store import input_key, job_root, run_root, write_table
from lotlens.sources.tables import customer_labels, read_table, read_tables, table_path
from lotlens.streaming import exports
from lotlens.streaming import jobs as streams


def lot_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.lot_summary(read_tables(spark, root), totals=reports.JOINED)


def lot_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    return reports.lot_summary(read_tables(spark, root), totals=reports.EXACT)


def filtered_lot_summary(
    spark: SparkSession,
    root: str,
    lot_code: str | None = None,
    start: date | None = D.PERIOD_START,
    end: date | None = D.QUARTER_END,
) -> DataFrame:
    return reports.filtered_lot_summary(read_tables(spark, root), lot_code, start, end)


def meeting_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.meeting_summary(read_tables(spark, root), totals=reports.JOINED, status="rank")


def meeting_summary_exact(spark: SparkSession, root: str) -> DataFrame:
    return reports.meeting_summary(read_tables(spark, root), totals=reports.EXACT, status="rank")


def meeting_summary_by_ship_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.meeting_summary(read_tables(spark, root), totals=reports.EXACT, status="date")


def inspection_issue_shipping(spark: SparkSession, root: str) -> DataFrame:
    return reports.inspection_issue_shipping(read_tables(spark, root))


def flagged_lot_shipments(spark: SparkSession, root: str) -> DataFrame:
    return reports.flagged_lot_shipments(read_tables(spark, root))


def incomplete_lots(spark: SparkSession, root: str) -> DataFrame:
    return reports.incomplete_lots(read_tables(spark, root))


def lots_missing_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.lots_missing_data(read_tables(spark, root))


def issues_by_production_line(spark: SparkSession, root: str) -> DataFrame:
    return reports.issues_by_production_line(read_tables(spark, root))


def issues_by_line_for_period(
    spark: SparkSession, root: str, start: date = D.PERIOD_START, end: date = D.QUARTER_END
) -> DataFrame:
    return reports.issues_by_line_for_period(read_tables(spark, root), start, end)


def inspection_issues_by_line(spark: SparkSession, root: str) -> DataFrame:
    return reports.inspection_issues_by_line(read_tables(spark, root))


def lot_detail(spark: SparkSession, root: str, lot_code: str = D.LOT_CODE) -> DataFrame:
    return reports.lot_detail(read_tables(spark, root), lot_code)


def lots_by_start_date(
    spark: SparkSession, root: str, start: date = D.PERIOD_START, end: date = D.PERIOD_END
) -> DataFrame:
    return reports.lots_by_start_date(read_tables(spark, root), start, end)


def labelled_lot_detail(
    spark: SparkSession, root: str, start: date = D.PERIOD_START, end: date = D.PERIOD_END
) -> DataFrame:
    return reports.labelled_lot_detail(read_tables(spark, root), start, end)


def lots_by_production_date(
    spark: SparkSession, root: str, start: date = D.PERIOD_START, end: date = D.PERIOD_END
) -> DataFrame:
    return reports.lots_by_production_date(read_tables(spark, root), start, end)


def filter_production_runs(
    spark: SparkSession,
    root: str,
    start: date | None = D.PERIOD_START,
    end: date | None = D.QUARTER_END,
    production_line: str | None = "Line 1",
    line_issue: bool | None = True,
) -> DataFrame:
    return reports.filter_production_runs(read_tables(spark, root), start, end, production_line, line_issue)


def filter_inspections(
    spark: SparkSession,
    root: str,
    start: date | None = D.PERIOD_START,
    end: date | None = D.QUARTER_END,
    issue_flag: bool | None = True,
) -> DataFrame:
    return reports.filter_inspections(read_tables(spark, root), start, end, issue_flag)


def filter_shipments(
    spark: SparkSession,
    root: str,
    start: date | None = D.PERIOD_START,
    end: date | None = D.QUARTER_END,
    shipment_status=("On Hold", "Backordered"),
    customer=None,
    destination=None,
) -> DataFrame:
    return reports.filter_shipments(
        read_tables(spark, root), start, end, list(shipment_status) if shipment_status else None, customer, destination
    )


# Schema audits: one DataFrame of violations each.


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_required(read_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_domains(read_tables(spark, root))


def check_widths(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_widths(read_tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_ranges(read_tables(spark, root))


def check_lot_dates(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_lot_dates(read_tables(spark, root))


def check_issue_consistency(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_issue_consistency(read_tables(spark, root))


def check_hold_reason(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_hold_reason(read_tables(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_unique_keys(read_tables(spark, root))


def check_unique_runs(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_unique_runs(read_tables(spark, root))


def check_unique_bol(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_unique_bol(read_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_foreign_keys(read_tables(spark, root))


def audit_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every rule's violations and their count per table and rule; return the violations."""
    target = run_root(spark, "audit_tables", out, root)
    violations = write_table(validation.audit(read_tables(spark, root)), target, "violations")
    write_table(validation.violation_counts(violations), target, "violation_counts")
    return violations


# Completeness maintenance.


def score_completeness(spark: SparkSession, root: str) -> DataFrame:
    return completeness.score_completeness(read_tables(spark, root), D.AS_OF)


def completeness_pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    return completeness.completeness_pattern_counts(read_tables(spark, root))


def stale_completeness_lots(spark: SparkSession, root: str) -> DataFrame:
    return completeness.stale_completeness_lots(read_tables(spark, root))


def lots_to_refresh(spark: SparkSession, root: str) -> DataFrame:
    return completeness.lots_to_refresh(read_tables(spark, root))


def init_completeness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Seed rows for lots without one and write the new completeness table."""
    t = read_tables(spark, root)
    target = run_root(spark, "init_completeness", out, root)
    return write_table(completeness.init_completeness(t, D.AS_OF), target, "data_completeness")


def refresh_completeness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rescore the lots that may be out of date and write the new completeness table."""
    t = read_tables(spark, root)
    touched = completeness.lots_to_refresh(t).select("lot_id")
    target = run_root(spark, "refresh_completeness", out, root)
    return write_table(completeness.refresh_completeness(t, touched, D.AS_OF), target, "data_completeness")


# Operational analytics.


def attainment_by_line(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attainment_by_line(read_tables(spark, root))


def attainment_by_month_line(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attainment_by_month_line(read_tables(spark, root))


def downtime_by_line_shift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.downtime_by_line_shift(read_tables(spark, root))


def flagged_lots_unshipped(spark: SparkSession, root: str) -> DataFrame:
    return analytics.flagged_lots_unshipped(read_tables(spark, root))


def flagged_lots_shipped(spark: SparkSession, root: str) -> DataFrame:
    return analytics.flagged_lots_shipped(read_tables(spark, root))


def customer_exposure_to_flagged_lots(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_exposure_to_flagged_lots(read_tables(spark, root))


def recall_trace(
    spark: SparkSession, root: str, out: str | None = None, part_number: str = "KP-1040-A",
    start: date | None = None, end: date | None = None, line: str | None = None,
) -> DataFrame:
    """Trace a part to lots and customers; table ``untraceable_runs`` lists its runs without a lot."""
    t = read_tables(spark, root)
    runs = tracing.suspect_runs(t, part_number, start, end, line)
    write_table(runs.where("lot_id IS NULL"), run_root(spark, "recall_trace", out, root), "untraceable_runs")
    return tracing.recall_trace(t, runs)


def completeness_trend(spark: SparkSession, root: str) -> DataFrame:
    return tracing.completeness_trend(read_tables(spark, root))


def blocked_shipments(spark: SparkSession, root: str) -> DataFrame:
    return analytics.blocked_shipments(read_tables(spark, root))


def shipments_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shipments_by_customer_month(read_tables(spark, root))


def output_by_part_number(spark: SparkSession, root: str) -> DataFrame:
    return analytics.output_by_part_number(read_tables(spark, root))


def approx_distinct_lots_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_lots_by_customer(read_tables(spark, root))


def downtime_quantiles_by_line(spark: SparkSession, root: str) -> DataFrame:
    return analytics.downtime_quantiles_by_line(read_tables(spark, root))


def downtime_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    return analytics.downtime_anomaly_detection(read_tables(spark, root))


def output_forecast_by_line(spark: SparkSession, root: str) -> DataFrame:
    return analytics.output_forecast_by_line(read_tables(spark, root))


def shipment_inspection_status(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shipment_inspection_status(read_tables(spark, root))


def changes_since_last_meeting(
    spark: SparkSession, root: str, since: datetime = D.LAST_MEETING, until: datetime = D.THIS_MEETING
) -> DataFrame:
    return analytics.changes_since_last_meeting(read_tables(spark, root), since, until)


def cross_check_lots(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cross_check_lots(read_tables(spark, root))


def lot_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lot_cycle_times(read_tables(spark, root))


def late_record_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_record_arrivals(read_tables(spark, root))


# Raw exports.


def _log(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return logs.read_log(spark, table_path(root, f"{kind}_log"), kind)


def normalize_lot_codes(spark: SparkSession, root: str) -> DataFrame:
    return logs.normalize_lot_codes(_log(spark, root, "production"), _log(spark, root, "shipping"))


def conform_production_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.conform_production_log(_log(spark, root, "production"))


def conform_shipping_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.conform_shipping_log(_log(spark, root, "shipping"), customer_labels(read_table(spark, root, "shipping_records")))


def resolve_lot_ids(spark: SparkSession, root: str) -> DataFrame:
    return logs.resolve_lot_ids(
        _log(spark, root, "production"), _log(spark, root, "shipping"), read_table(spark, root, "lots")
    )


def derive_lots_from_production_log(spark: SparkSession, root: str) -> DataFrame:
    return logs.derive_lots_from_production_log(_log(spark, root, "production"), read_table(spark, root, "lots"))


def repeated_log_rows(spark: SparkSession, root: str) -> DataFrame:
    return logs.repeated_log_rows(_log(spark, root, "production"), _log(spark, root, "shipping"))


# Record and lot changes.


def stamp_updates(spark: SparkSession, root: str) -> DataFrame:
    batch = read_table(spark, root, "production_changes")
    return changes.stamp_updates(read_tables(spark, root), batch, D.AS_OF)


def apply_production_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    batch = read_table(spark, root, "production_changes")
    target = run_root(spark, "apply_production_changes", out, root)
    return maintenance.apply_production_changes(read_tables(spark, root), batch, D.AS_OF, target)


def rekey_lots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    mapping = read_table(spark, root, "lot_rekeys")
    target = run_root(spark, "rekey_lots", out, root)
    return maintenance.rekey_lots(read_tables(spark, root), mapping, D.AS_OF, target)


def blocked_lot_deletes(spark: SparkSession, root: str, lot_ids: DataFrame) -> DataFrame:
    return changes.blocked_lot_deletes(read_tables(spark, root), lot_ids)


def delete_lots(spark: SparkSession, root: str, lot_ids: DataFrame, out: str | None = None) -> DataFrame:
    target = run_root(spark, "delete_lots", out, root)
    return maintenance.delete_lots(read_tables(spark, root), lot_ids, target)


def update_lots(spark: SparkSession, root: str, updates: DataFrame, out: str | None = None, batch: str = "update_lots") -> DataFrame:
    """Close, reopen, redate or recode lots; return the new lots table."""
    return maintenance.update_lots(run_root(spark, "update_lots", out, root), root, updates, D.AS_OF, batch)


def append_records(spark: SparkSession, root: str, batches: dict[str, DataFrame], out: str | None = None, batch: str = "append_records") -> DataFrame:
    """Append typed lots and records, all or nothing; return the lots concerned."""
    return appending.append_records(spark, run_root(spark, "append_records", out, root), root, batches, D.AS_OF, batch)


def promote_staged_tables(spark: SparkSession, root: str, out: str | None = None, batch: str = "promote_staged_tables") -> DataFrame:
    """Keep the records that break no rule, quarantine the others; return the verdicts."""
    return promotion.promote_staged_tables(spark, run_root(spark, "promote_staged_tables", out, root), root, D.AS_OF, batch)


# Loading exports.


def _load(spark: SparkSession, root: str, kind: str, out: str | None) -> DataFrame:
    """Load an export as a batch named after its files (paths, sizes, times).

    So running the same export again appends nothing new, while a changed export is a new
    batch.
    """
    log = _log(spark, root, kind)
    return loading.load_export(job_root(spark, f"load_{kind}_log", out, root), root, log, kind, D.AS_OF, f"{kind}_log-{input_key(log)}")


def load_production_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the production export; return the appended runs."""
    return _load(spark, root, "production", out)


def load_shipping_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the shipping export; return the appended shipments."""
    return _load(spark, root, "shipping", out)


# Streaming: each runner streams the files of the folder and returns the result.


def _record_sources(root: str) -> tuple[dict[str, str], dict[str, str]]:
    names = ("production_records", "inspection_records", "shipping_records")
    return {n: root for n in names}, {n: f"{n}.parquet" for n in names}


def stream_issues_by_line(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = job_root(spark, "stream_issues_by_line", out, root)
    return streams.run_issues_by_line(spark, root, target, "production_records.parquet")


def stream_completeness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    sources, globs = _record_sources(root)
    target = job_root(spark, "stream_completeness", out, root)
    return streams.run_completeness(spark, read_table(spark, root, "lots"), sources, target, globs)


def stream_lot_shipping_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = job_root(spark, "stream_lot_shipping_status", out, root)
    return streams.run_lot_shipping_status(spark, root, target, "shipping_records.parquet")


def stream_lot_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    sources, globs = _record_sources(root)
    target = job_root(spark, "stream_lot_summary", out, root)
    return streams.run_lot_summary(spark, read_table(spark, root, "lots"), sources, target, globs)


def stream_production_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = job_root(spark, "stream_production_log", out, root)
    return exports.run_log_ingest(
        spark, "production", root, read_tables(spark, root), D.AS_OF, target, "production_log.parquet"
    )


def stream_shipping_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = job_root(spark, "stream_shipping_log", out, root)
    return exports.run_log_ingest(
        spark, "shipping", root, read_tables(spark, root), D.AS_OF, target, "shipping_log.parquet"
    )


# Analyst access and the daily batch.


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the tables and report views; return the per-line issue view by SQL."""
    views.register_views(spark, read_tables(spark, root))
    return spark.sql("SELECT * FROM v_issues_by_production_line ORDER BY issue_runs DESC, production_line")


def daily_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = run_root(spark, "daily_refresh", out, root)
    return daily.daily_refresh(
        read_tables(spark, root),
        _log(spark, root, "production"),
        _log(spark, root, "shipping"),
        read_table(spark, root, "production_changes"),
        D.AS_OF,
        target,
    )
