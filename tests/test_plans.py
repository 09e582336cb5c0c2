"""Physical plans: no Python in the hot path, no pair-building joins, filters at the scan."""

import datetime as dt

import pytest

from compare import data_dir
from lotlens.operators import completeness, validation
from lotlens.plans import analytics, reports
from lotlens.sources.tables import read_tables

D = dt.date


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "lot_summary": lambda t: reports.lot_summary(t),
    "meeting_summary": lambda t: reports.meeting_summary(t),
    "inspection_issue_shipping": reports.inspection_issue_shipping,
    "inspection_issues_by_line": reports.inspection_issues_by_line,
    "lots_by_start_date": lambda t: reports.lots_by_start_date(t, D(2025, 1, 1), D(2025, 1, 31)),
    "audit": validation.audit,
    "score_completeness": lambda t: completeness.score_completeness(t, dt.datetime(2026, 3, 1)),
    "output_by_part_number": analytics.output_by_part_number,
    "anomalies": analytics.downtime_anomaly_detection,
    "forecast": analytics.output_forecast_by_line,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_pair_joins(spark, name):
    text = plan_text(JOBS[name](read_tables(spark, data_dir("sf0.001"))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node
    # No window or sort gathers a whole table into one task.
    assert "SinglePartition" not in text


def test_date_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = read_tables(spark, data_dir("sf0.001"))
    df = reports.filter_production_runs(t, D(2025, 1, 1), D(2025, 3, 31), "Line 1", True)
    text = plan_text(df)
    assert "GreaterThanOrEqual(production_date,2025-01-01)" in text.split("PushedFilters")[1]
    assert "EqualTo(production_line,Line 1)" in text.split("PushedFilters")[1]


def test_summary_reads_only_needed_columns(spark):
    t = read_tables(spark, data_dir("sf0.001"))
    text = plan_text(reports.meeting_summary(t))
    assert "supervisor_notes" not in text and "inspector_notes" not in text and "tracking_pro" not in text
