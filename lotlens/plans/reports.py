"""The lot reports: summaries, alignments, issue reports and record lookups.

Every report reads the five tables of one snapshot (:class:`~lotlens.Tables`) and
returns a lazy DataFrame. Records that appear several times under one id count once.

Two summaries offer two ways of totalling on purpose. The established lot summary
joins a lot's runs, inspections and shipments first and aggregates afterwards, so each
sum is multiplied by the record counts of the other two functions (a lot with two
shipments reports twice its produced units). ``totals="joined"`` reproduces those
numbers from per-lot aggregates, without building the product; ``totals="exact"``
gives the true sums.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.labels import CAUSE_COLUMNS
from lotlens.functions.measures import percent
from lotlens.operators.aggregates import inspection_by_lot, production_by_lot, shipping_by_lot
from lotlens.operators.alignment import align
from lotlens.sources.tables import Tables, distinct_records, inspections, runs

JOINED = "joined"
EXACT = "exact"

LOT_SUMMARY_COLUMNS = [
    "lot_id", "lot_code", "start_date", "end_date",
    "has_production_data", "production_run_count", "total_units_produced", "total_units_planned",
    "attainment_pct", "total_downtime_min", "any_line_issue", "production_issue_count",
    "has_inspection_data", "inspection_count", "any_inspection_issue", "inspection_issue_count",
    "has_shipping_data", "shipment_count", "total_qty_shipped", "shipment_statuses",
    "any_shipment_blocked", "overall_completeness", "completeness_last_updated",
]


def _check_totals(totals: str) -> None:
    if totals not in (JOINED, EXACT):
        raise ValueError(f"totals must be {JOINED!r} or {EXACT!r}, not {totals!r}")


def _at_least_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))


def per_lot_totals(t: Tables) -> DataFrame:
    """Every lot with its three aggregates. Stored, it can serve several summaries."""
    return _per_lot(t, t.lots.select("lot_id", "lot_code", "start_date", "end_date"))


def _per_lot(t: Tables, lots: DataFrame) -> DataFrame:
    """``lots`` with the three per-lot aggregates; one row per lot."""
    return (
        lots.join(production_by_lot(t), "lot_id", "left")
        .join(inspection_by_lot(t), "lot_id", "left")
        .join(shipping_by_lot(t), "lot_id", "left")
    )


def _restrict(t: Tables, lots: DataFrame) -> Tables:
    """Keep only the records of the given lots, before any aggregation or shuffle."""
    ids = lots.select("lot_id")
    return t.with_(
        production=t.production.join(ids, "lot_id", "left_semi"),
        inspection=t.inspection.join(ids, "lot_id", "left_semi"),
        shipping=t.shipping.join(ids, "lot_id", "left_semi"),
    )


def _summary(t: Tables, per_lot: DataFrame, totals: str) -> DataFrame:
    p, i, s = (_at_least_one(c) for c in ("production_run_count", "inspection_count", "shipment_count"))
    if totals == JOINED:
        production_factor, shipping_factor = i * s, p * i
    else:
        production_factor = shipping_factor = F.lit(1)
    stored = t.completeness.select(
        "lot_id", "has_production_data", "has_inspection_data", "has_shipping_data",
        "overall_completeness", F.col("last_evaluated_at").alias("completeness_last_updated"),
    )
    j = per_lot.join(stored, "lot_id", "left")
    return j.select(
        "lot_id", "lot_code", "start_date", "end_date",
        "has_production_data",
        F.coalesce("production_run_count", F.lit(0)).alias("production_run_count"),
        (F.col("produced_sum") * production_factor).alias("total_units_produced"),
        (F.col("planned_sum") * production_factor).alias("total_units_planned"),
        percent("produced_sum", "planned_sum").alias("attainment_pct"),
        (F.col("downtime_sum") * production_factor).alias("total_downtime_min"),
        "any_line_issue",
        F.coalesce("production_issue_count", F.lit(0)).alias("production_issue_count"),
        "has_inspection_data",
        F.coalesce("inspection_count", F.lit(0)).alias("inspection_count"),
        "any_inspection_issue",
        F.coalesce("inspection_issue_count", F.lit(0)).alias("inspection_issue_count"),
        "has_shipping_data",
        F.coalesce("shipment_count", F.lit(0)).alias("shipment_count"),
        (F.col("qty_sum") * shipping_factor).alias("total_qty_shipped"),
        "shipment_statuses",
        "any_shipment_blocked",
        "overall_completeness",
        "completeness_last_updated",
    )


def lot_summary(t: Tables, totals: str = JOINED, per_lot: DataFrame | None = None) -> DataFrame:
    """One row per lot: output, attainment, downtime, issues, shipments, completeness.

    Counts are distinct records (0 when none); sums, flags and status lists are NULL
    for a function without records. ``attainment_pct`` is always the true ratio.
    Completeness columns are the stored snapshot (NULL for a lot without a row).
    With ``totals="joined"`` the unit sums are multiplied by the lot's inspection and
    shipment counts and the shipped sum by its run and inspection counts (each at least
    1), as the established lot summary reports them. ``per_lot`` may give the stored
    :func:`per_lot_totals` of the same tables, so that the records aren't read again.
    """
    _check_totals(totals)
    return _summary(t, per_lot_totals(t) if per_lot is None else per_lot, totals)


def filtered_lot_summary(
    t: Tables,
    lot_code: str | None = None,
    start: date | None = None,
    end: date | None = None,
    totals: str = JOINED,
) -> DataFrame:
    """:func:`lot_summary` for one lot code and/or an inclusive start-date range.

    The lots are selected first and the record tables semi-joined to them, so only the
    selected lots' records are aggregated.
    """
    _check_totals(totals)
    lots = t.lots
    if lot_code is not None:
        lots = lots.where(F.col("lot_code") == lot_code)
    if start is not None:
        lots = lots.where(F.col("start_date") >= F.lit(start))
    if end is not None:
        lots = lots.where(F.col("start_date") <= F.lit(end))
    return _summary(t, per_lot_totals(_restrict(t, lots).with_(lots=lots)), totals)


def meeting_summary(t: Tables, totals: str = JOINED, status: str = "rank", per_lot: DataFrame | None = None) -> DataFrame:
    """Meeting-ready row per lot with a stored completeness row, ordered by lot id.

    ``lines_used`` lists the distinct lines, sorted and comma-separated. ``any_issues``
    and ``issue_count`` look at inspections only. ``status="rank"`` reports the highest
    status in the order Shipped, Partial, On Hold, Backordered (other labels ignored);
    ``status="date"`` reports the status of the latest shipment by ship date, ties to
    the highest shipping id. ``totals`` and ``per_lot`` work as in :func:`lot_summary`; in joined mode
    the flagged-inspection count is multiplied by the run and shipment counts.
    """
    _check_totals(totals)
    if status not in ("rank", "date"):
        raise ValueError(f"status must be 'rank' or 'date', not {status!r}")
    p, i, s = (_at_least_one(c) for c in ("production_run_count", "inspection_count", "shipment_count"))
    produced_factor, issue_factor = (i * s, p * s) if totals == JOINED else (F.lit(1), F.lit(1))
    scores = t.completeness.select("lot_id", "overall_completeness")
    if per_lot is None:
        j = _per_lot(t, t.lots.select("lot_id", "start_date", "end_date").join(scores, "lot_id", "inner"))
    else:
        j = per_lot.join(scores, "lot_id", "inner")
    return j.select(
        "lot_id", "start_date", "end_date",
        (F.col("produced_sum") * produced_factor).alias("total_produced"),
        "lines_used",
        F.col("any_inspection_issue").alias("any_issues"),
        (F.coalesce("inspection_issue_count", F.lit(0)) * issue_factor).alias("issue_count"),
        F.col("top_status" if status == "rank" else "last_shipped_status").alias("latest_status"),
        "overall_completeness",
    ).orderBy("lot_id")


def incomplete_lots(t: Tables) -> DataFrame:
    """Lots whose stored score is below 100, with a note naming the missing data.

    The note follows the stored flags, not the stored score.
    """
    c = t.completeness
    functions = ("production", "inspection", "shipping")
    missing = F.array_compact(F.array(*[F.when(~F.col(f"has_{f}_data"), F.lit(f)) for f in functions]))
    listed = F.concat(F.lit("Missing "), F.array_join(missing, " and "))
    note = (
        F.when(F.size(missing) == 0, "Complete").when(F.size(missing) == len(functions), "No data in any function")
        .when(F.size(missing) == 1, F.concat(listed, F.lit(" data"))).otherwise(listed)
    )
    return (
        t.lots.select("lot_id", "lot_code", "start_date", "end_date")
        .join(c.where(F.col("overall_completeness") < 100), "lot_id", "inner")
        .select(
            "lot_id", "lot_code", "start_date", "end_date",
            "has_production_data", "has_inspection_data", "has_shipping_data",
            "overall_completeness", "last_evaluated_at", note.alias("completeness_note"),
        )
    )


def lots_missing_data(t: Tables) -> DataFrame:
    """Presence flags of lots whose stored score is below 100, lowest score first."""
    return (
        t.lots.select("lot_id", "start_date", "end_date")
        .join(t.completeness.where(F.col("overall_completeness") < 100), "lot_id", "inner")
        .select(
            "lot_id", "start_date", "end_date",
            "has_production_data", "has_inspection_data", "has_shipping_data", "overall_completeness",
        )
        .orderBy("overall_completeness", "lot_id")
    )


def _issue_report(run_rows: DataFrame) -> DataFrame:
    causes = [F.count_if(F.col("primary_issue") == cause).alias(name) for cause, name in CAUSE_COLUMNS]
    return (
        run_rows.groupBy("production_line")
        .agg(
            F.count(F.lit(1)).alias("total_runs"),
            F.count_if(F.col("line_issue")).alias("issue_runs"),
            *causes,
        )
        .select(
            "production_line", "total_runs", "issue_runs",
            percent("issue_runs", "total_runs").alias("issue_rate_pct"),
            *[name for _, name in CAUSE_COLUMNS],
        )
        .orderBy(F.desc("issue_runs"), F.asc("production_line"))
    )


def issues_by_production_line(t: Tables) -> DataFrame:
    """Per stored line label: runs, flagged runs, issue rate and a count per cause.

    Cause counts look at ``primary_issue`` whatever the flag, so they need not add up
    to ``issue_runs``. Most flagged runs first, ties by line.
    """
    return _issue_report(runs(t, "production_line", "line_issue", "primary_issue"))


def issues_by_line_for_period(t: Tables, start: date, end: date) -> DataFrame:
    """:func:`issues_by_production_line` over runs dated in an inclusive range."""
    dated = t.production.where(F.col("production_date").between(F.lit(start), F.lit(end)))
    return _issue_report(distinct_records(dated, "production_id", ["production_line", "line_issue", "primary_issue"]))


def inspection_issues_by_line(t: Tables) -> DataFrame:
    """Inspections charged to lines through the runs of each inspected lot.

    Every run is paired with every inspection of its lot, so an inspection counts once
    per run of its lot on each line. The pairs are never built: runs are counted per
    lot and line, inspections per lot, and the products summed.
    """
    per_lot = (
        inspections(t, "lot_id", "issue_flag")
        .where(F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(F.count(F.lit(1)).alias("n_insp"), F.count_if(F.col("issue_flag")).alias("n_flagged"))
    )
    run_counts = (
        runs(t, "lot_id", "production_line").where(F.col("lot_id").isNotNull()).groupBy("lot_id", "production_line").agg(F.count(F.lit(1)).alias("n_runs"))
    )
    return (
        run_counts.join(per_lot, "lot_id", "inner")
        .groupBy("production_line")
        .agg(
            F.sum(F.col("n_runs") * F.col("n_insp")).alias("total_inspections"),
            F.sum(F.col("n_runs") * F.col("n_flagged")).alias("total_issues"),
        )
        .select(
            "production_line", "total_inspections", "total_issues",
            percent("total_issues", "total_inspections").alias("issue_rate_pct"),
        )
        .orderBy(F.desc("total_issues"), F.asc("production_line"))
    )


def _flagged_with_shipments(t: Tables, inspection_cols: list[str], shipment_cols: list[str]) -> DataFrame:
    flagged = (
        inspections(t, "lot_id", "issue_flag", *inspection_cols)
        .where(F.col("issue_flag"))
        .join(t.lots.select("lot_id", "lot_code", "start_date"), "lot_id", "inner")
    )
    # The lots to align come straight from the flag and the lot id, not from the
    # de-duplicated inspection rows, so the wide rows are de-duplicated only once. Those of
    # no registered lot find no row in ``base``.
    lot_ids = t.inspection.where(F.col("issue_flag") & F.col("lot_id").isNotNull()).select("lot_id").distinct()
    base = flagged.select("lot_id", "lot_code", "start_date", *inspection_cols)
    return align(base, lot_ids, [(t.shipping, "shipping_id", shipment_cols)])


def inspection_issue_shipping(t: Tables) -> DataFrame:
    """Each flagged inspection with each shipment of its lot; unshipped lots keep a row.

    Only ``issue_flag`` selects inspections; the result label and the dates play no
    part. A lot holding many shipments is split across tasks by adaptive skew handling.
    """
    ship_cols = ["ship_date", "shipment_status", "hold_reason", "customer", "destination"]
    j = _flagged_with_shipments(t, ["inspection_date", "inspection_result", "inspector_notes"], ship_cols)
    return j.join(t.completeness.select("lot_id", "overall_completeness"), "lot_id", "left").select(
        "lot_id", "lot_code", "start_date", "inspection_date", "inspection_result", "inspector_notes",
        *ship_cols, "overall_completeness",
    )


def flagged_lot_shipments(t: Tables) -> DataFrame:
    """Flagged inspections with their lot's shipments, by lot and ship date (NULLs last)."""
    j = _flagged_with_shipments(
        t, ["inspection_result", "issue_flag"], ["shipment_status", "ship_date", "destination"]
    )
    return j.select(
        "lot_id", "inspection_result", "issue_flag", "shipment_status", "ship_date", "destination"
    ).orderBy(F.asc("lot_id"), F.asc_nulls_last("ship_date"))


RUN_DETAIL = ["production_date", "production_line", "quantity_produced"]


def lot_detail(t: Tables, lot_code: str) -> DataFrame:
    """Every run x inspection x shipment combination of the lots carrying ``lot_code``.

    Only lots with a stored completeness row appear. A function without records adds
    one all-NULL member, so a lot yields max(P,1) x max(I,1) x max(S,1) rows.
    """
    lots = (
        t.lots.where(F.col("lot_code") == lot_code)
        .select("lot_id", "start_date", "end_date")
        .join(t.completeness.select("lot_id", "overall_completeness"), "lot_id", "inner")
    )
    j = align(
        lots,
        lots.select("lot_id"),
        [
            (t.production, "production_id", RUN_DETAIL),
            (t.inspection, "inspection_id", ["inspection_date", "inspection_result", "issue_flag"]),
            (t.shipping, "shipping_id", ["ship_date", "shipment_status", "destination"]),
        ],
    )
    return j.select(
        "lot_id", "start_date", "end_date", *RUN_DETAIL,
        "inspection_date", "inspection_result", "issue_flag",
        "ship_date", "shipment_status", "destination", "overall_completeness",
    )


def _lots_opened(t: Tables, start: date, end: date) -> DataFrame:
    return t.lots.where(F.col("start_date").between(F.lit(start), F.lit(end))).select(
        "lot_id", "start_date", "end_date"
    )


def lots_by_start_date(t: Tables, start: date, end: date) -> DataFrame:
    """Aligned records of lots opened in an inclusive range; lots without records stay."""
    lots = _lots_opened(t, start, end)
    j = align(
        lots,
        lots.select("lot_id"),
        [
            (t.production, "production_id", RUN_DETAIL),
            (t.inspection, "inspection_id", ["inspection_result", "issue_flag"]),
            (t.shipping, "shipping_id", ["shipment_status"]),
        ],
    )
    return j.select(
        "lot_id", "start_date", "end_date", *RUN_DETAIL, "inspection_result", "issue_flag", "shipment_status"
    )


def labelled_lot_detail(t: Tables, start: date, end: date) -> DataFrame:
    """:func:`lots_by_start_date` with 'Data Missing' for a function without records.

    The six record columns become text (dates as YYYY-MM-DD, booleans true/false); a
    NULL stored value stays NULL.
    """
    lots = _lots_opened(t, start, end)
    j = align(
        lots,
        lots.select("lot_id"),
        [
            (t.production, "production_id", RUN_DETAIL),
            (t.inspection, "inspection_id", ["inspection_result", "issue_flag"]),
            (t.shipping, "shipping_id", ["shipment_status"]),
        ],
        markers=["_has_p", "_has_i", "_has_s"],
    )

    def label(c: str, marker: str) -> Column:
        return F.when(F.col(marker).isNull(), F.lit("Data Missing")).otherwise(F.col(c).cast("string")).alias(c)

    return j.select(
        "lot_id", "start_date", "end_date",
        *[label(c, "_has_p") for c in RUN_DETAIL],
        label("inspection_result", "_has_i"),
        label("issue_flag", "_has_i"),
        label("shipment_status", "_has_s"),
    )


def lots_by_production_date(t: Tables, start: date, end: date) -> DataFrame:
    """Runs dated in an inclusive range, each with its lot's inspections and shipments.

    Runs of lots missing from the registry are dropped; lots without a run in the range
    do not appear.
    """
    dated = t.production.where(F.col("production_date").between(F.lit(start), F.lit(end)))
    selected = (
        distinct_records(dated, "production_id", ["lot_id", *RUN_DETAIL])
        .join(t.lots.select("lot_id"), "lot_id", "left_semi")
        .select("lot_id", *RUN_DETAIL)
    )
    j = align(
        selected,
        dated.select("lot_id").distinct().join(t.lots.select("lot_id"), "lot_id", "left_semi"),
        [
            (t.inspection, "inspection_id", ["inspection_result", "issue_flag"]),
            (t.shipping, "shipping_id", ["shipment_status"]),
        ],
    )
    return j.select("lot_id", *RUN_DETAIL, "inspection_result", "issue_flag", "shipment_status")


def _one_of(c: str, value) -> Column:
    if isinstance(value, (list, tuple, set, frozenset)):
        return F.col(c).isin(list(value))
    return F.col(c) == F.lit(value)


def _in_range(c: str, start: date | None, end: date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(c) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(c) <= F.lit(end))
    return cond


def filter_production_runs(
    t: Tables,
    start: date | None = None,
    end: date | None = None,
    production_line: str | None = None,
    line_issue: bool | None = None,
) -> DataFrame:
    """Runs matching every given parameter; the filters reach the Parquet scan."""
    cond = _in_range("production_date", start, end)
    if production_line is not None:
        cond = cond & _one_of("production_line", production_line)
    if line_issue is not None:
        cond = cond & (F.col("line_issue") == F.lit(line_issue))
    return t.production.where(cond).distinct()


def filter_inspections(
    t: Tables, start: date | None = None, end: date | None = None, issue_flag: bool | None = None
) -> DataFrame:
    """Inspections matching every given parameter."""
    cond = _in_range("inspection_date", start, end)
    if issue_flag is not None:
        cond = cond & (F.col("issue_flag") == F.lit(issue_flag))
    return t.inspection.where(cond).distinct()


def filter_shipments(
    t: Tables,
    start: date | None = None,
    end: date | None = None,
    shipment_status=None,
    customer=None,
    destination=None,
) -> DataFrame:
    """Shipments matching every given parameter; each label may be a value or a list."""
    cond = _in_range("ship_date", start, end)
    for c, v in (("shipment_status", shipment_status), ("customer", customer), ("destination", destination)):
        if v is not None:
            cond = cond & _one_of(c, v)
    return t.shipping.where(cond).distinct()


def filter_records(t: Tables, table: str, start: date | None = None, end: date | None = None, **equals) -> DataFrame:
    """Records of one table by an inclusive date range and exact column values.

    ``table`` is production_records, inspection_records or shipping_records; the
    keyword arguments are the filters of :func:`filter_production_runs`,
    :func:`filter_inspections` or :func:`filter_shipments`.
    """
    by_table = {
        "production_records": filter_production_runs,
        "inspection_records": filter_inspections,
        "shipping_records": filter_shipments,
    }
    return by_table[table](t, start, end, **equals)
