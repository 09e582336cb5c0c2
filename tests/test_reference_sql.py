"""Every job that has reference SQL returns what the SQL returns, on two table sets."""

import os

import pytest

from compare import assert_same, duck
from lotlens.plans import runners
from lotlens.plans.sql import available, load_sql

ORDERED = {
    "issues_by_production_line", "issues_by_line_for_period", "inspection_issues_by_line",
    "lots_missing_data", "meeting_summary", "meeting_summary_exact", "meeting_summary_by_ship_date",
    "blocked_shipments", "attainment_by_month_line", "register_views", "stream_issues_by_line",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, folder, name, tmp_path):
    job = getattr(runners, name)
    kwargs = {"out": str(tmp_path)} if "out" in job.__code__.co_varnames else {}
    df = job(spark, folder, **kwargs)
    assert_same(df, duck(folder), load_sql(name), ordered=name in ORDERED)
