"""Named access for analysts: the tables and the four report views in Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lotlens.plans import reports
from lotlens.sources.tables import Tables

VIEWS = {
    "v_lot_summary": reports.lot_summary,
    "v_inspection_issue_shipping": reports.inspection_issue_shipping,
    "v_incomplete_lots": reports.incomplete_lots,
    "v_issues_by_production_line": reports.issues_by_production_line,
}


def register_views(spark: SparkSession, t: Tables) -> list[str]:
    """Register the five tables and the four report views as temporary views.

    The views are lazy plans: a query such as
    ``SELECT * FROM v_lot_summary WHERE lot_code = :code`` is optimized together with
    the view body, so filters on the lots reach the scans. Returns the view names.
    """
    for name, df in t.by_name().items():
        df.createOrReplaceTempView(name)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return [*t.by_name(), *VIEWS]
