"""Operators that sort or group hold memory for as long as their stage runs, so a stage has few of them."""

import datetime as dt
import re

import pytest

from builders import tables
from lotlens.operators import validation
from lotlens.operators.changes import blocked_lot_deletes
from lotlens.plans import promotion, reports

PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))


def most_in_a_stage(df) -> int:
    """Sorts and aggregates between two exchanges, at most, with no table small enough to broadcast."""
    stages, path = {}, []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        found = re.match(r"^([ :+-]*)(\w+)", line)
        if not found:
            continue
        depth, name = len(found[1]), found[2]
        path = [p for p in path if p[0] < depth]
        stage = path[-1][1] if path else 0
        if name == "Exchange":
            stage = len(stages) + 1
        stages.setdefault(stage, 0)
        stages[stage] += name in ("Sort", "HashAggregate", "SortAggregate", "ObjectHashAggregate")
        path.append((depth, stage))
    return max(stages.values())


@pytest.mark.parametrize("report", [
    reports.flagged_lot_shipments,
    reports.inspection_issue_shipping,
    lambda t: reports.lots_by_production_date(t, *PERIOD),
    lambda t: reports.labelled_lot_detail(t, *PERIOD),
    lambda t: reports.lots_by_start_date(t, *PERIOD),
    lambda t: blocked_lot_deletes(t, t.lots.select("lot_id")),
])
def test_reports_share_their_joins_out_over_stages(spark, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = tables(spark, lots=[{"lot_id": 1}], production=[{"production_id": 1, "lot_id": 1}],
                   inspection=[{"inspection_id": 1, "lot_id": 1}], shipping=[{"shipping_id": 1, "lot_id": 1}], completeness=[{"lot_id": 1}])
        assert most_in_a_stage(report(t)) <= 12
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def unbroadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield tables(spark, lots=[{"lot_id": 1}], production=[{"production_id": 1, "lot_id": 1}],
                 inspection=[{"inspection_id": 1, "lot_id": 1}], shipping=[{"shipping_id": 1, "lot_id": 1}], completeness=[{"lot_id": 1}])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled_columns(df) -> list[list[str]]:
    """The columns that each shuffle of the plan moves."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", columns) for columns in re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)]


def test_lots_of_flagged_inspections_need_few_sorts_in_a_stage(unbroadcast):
    assert most_in_a_stage(reports.inspection_issue_shipping(unbroadcast)) <= 8


def test_promotion_shuffles_whole_records_once(unbroadcast):
    rules = validation.required_rules()
    for name, records in (("production_records", unbroadcast.production), ("shipping_records", unbroadcast.shipping)):
        moved = shuffled_columns(promotion.judge(name, records, rules, unbroadcast.lots))
        assert len([columns for columns in moved if "created_at" in columns]) == 1


def test_keys_are_counted_as_numbers(unbroadcast):
    (columns,) = shuffled_columns(validation.check_unique_keys(unbroadcast))
    assert "number" in columns and "row_key" not in columns and "rule" not in columns


def test_stored_totals_spare_summaries_the_records(unbroadcast):
    t = unbroadcast
    per_lot = t.lots.sparkSession.createDataFrame(reports.per_lot_totals(t).collect(), reports.per_lot_totals(t).schema)
    without = t.with_(production=None, inspection=None, shipping=None)
    for report in (reports.lot_summary, reports.meeting_summary):
        assert report(without, per_lot=per_lot).collect() == report(t).collect()
