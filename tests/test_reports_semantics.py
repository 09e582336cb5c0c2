"""Hand-worked cases for the report semantics; all rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from builders import tables
from lotlens.plans import reports

D = dt.date


def by_lot(df):
    return {r.lot_id: r for r in df.collect()}


def _t1(spark):
    return tables(
        spark,
        lots=[{"lot_id": 1}, {"lot_id": 2}],
        production=[
            {"production_id": 11, "lot_id": 1, "quantity_produced": 100, "units_planned": 100, "production_line": "Line 2"},
            {"production_id": 12, "lot_id": 1, "quantity_produced": 50, "units_planned": 60, "production_line": "Line 1"},
            {"production_id": 12, "lot_id": 1, "quantity_produced": 50, "units_planned": 60, "production_line": "Line 1"},
        ],
        inspection=[
            {"inspection_id": 21, "lot_id": 1, "issue_flag": True},
            {"inspection_id": 22, "lot_id": 1},
            {"inspection_id": 23, "lot_id": 1},
        ],
        shipping=[
            {"shipping_id": 31, "lot_id": 1, "qty_shipped": 30, "ship_date": D(2025, 2, 1), "shipment_status": "On Hold"},
            {"shipping_id": 32, "lot_id": 1, "qty_shipped": 20, "ship_date": D(2025, 2, 3), "shipment_status": "Partial"},
        ],
        completeness=[{"lot_id": 1, "overall_completeness": 100}, {"lot_id": 2}],
    )


def test_joined_totals_multiply_by_other_counts(spark):
    t = _t1(spark)
    joined = by_lot(reports.lot_summary(t))[1]
    assert joined.total_units_produced == 150 * 3 * 2
    assert joined.total_qty_shipped == 50 * 2 * 3
    assert joined.attainment_pct == Decimal("93.8")
    exact = by_lot(reports.lot_summary(t, "exact"))[1]
    assert (exact.total_units_produced, exact.total_qty_shipped, exact.production_run_count) == (150, 50, 2)
    meet = by_lot(reports.meeting_summary(t))[1]
    assert meet.total_produced == 900 and meet.issue_count == 1 * 2 * 2
    meet_exact = by_lot(reports.meeting_summary(t, "exact"))[1]
    assert meet_exact.total_produced == 150 and meet_exact.issue_count == 1


def test_status_by_rank_and_by_date(spark):
    t = _t1(spark)
    assert by_lot(reports.meeting_summary(t))[1].latest_status == "On Hold"
    assert by_lot(reports.meeting_summary(t, "exact", "date"))[1].latest_status == "Partial"


def test_lines_used_sorted_and_distinct(spark):
    assert by_lot(reports.meeting_summary(_t1(spark)))[1].lines_used == "Line 1, Line 2"


def test_absent_is_null_not_zero(spark):
    r = by_lot(reports.lot_summary(_t1(spark)))[2]
    assert (r.production_run_count, r.inspection_count, r.shipment_count) == (0, 0, 0)
    assert r.total_units_produced is None and r.total_qty_shipped is None and r.attainment_pct is None
    assert r.any_line_issue is None and r.shipment_statuses is None and r.any_shipment_blocked is None
    m = by_lot(reports.meeting_summary(_t1(spark)))[2]
    assert m.lines_used is None and m.issue_count == 0 and m.latest_status is None


def test_inspection_issues_charged_per_run(spark):
    t = tables(
        spark,
        lots=[{"lot_id": 1}],
        production=[
            {"production_id": 1, "lot_id": 1, "production_line": "Line 1"},
            {"production_id": 2, "lot_id": 1, "production_line": "Line 1"},
            {"production_id": 3, "lot_id": 1, "production_line": "Line 2"},
        ],
        inspection=[{"inspection_id": 9, "lot_id": 1, "issue_flag": True}],
    )
    rows = [(r.production_line, r.total_inspections, r.total_issues) for r in reports.inspection_issues_by_line(t).collect()]
    assert rows == [("Line 1", 2, 2), ("Line 2", 1, 1)]


def test_equal_issue_counts_sort_by_line(spark):
    t = tables(
        spark,
        production=[
            {"production_id": 1, "lot_id": 1, "production_line": "Line 3", "line_issue": True},
            {"production_id": 2, "lot_id": 1, "production_line": "Line 2", "line_issue": True},
            {"production_id": 3, "lot_id": 1, "production_line": "Line 2", "primary_issue": "Tool wear"},
        ],
    )
    rows = reports.issues_by_production_line(t).collect()
    assert [r.production_line for r in rows] == ["Line 2", "Line 3"]
    assert rows[0].tool_wear_count == 1 and rows[0].issue_rate_pct == Decimal("50.0")


def test_held_quantities_count_as_shipped(spark):
    t = tables(
        spark,
        lots=[{"lot_id": 1}],
        shipping=[
            {"shipping_id": 1, "lot_id": 1, "qty_shipped": 40},
            {"shipping_id": 2, "lot_id": 1, "qty_shipped": 10, "shipment_status": "On Hold", "hold_reason": "x"},
        ],
    )
    r = by_lot(reports.lot_summary(t, "exact"))[1]
    assert r.total_qty_shipped == 50 and r.any_shipment_blocked is True
    assert r.shipment_statuses == ["On Hold", "Shipped"]


def test_only_the_flag_selects_inspections(spark):
    t = tables(
        spark,
        lots=[{"lot_id": 1}, {"lot_id": 2}],
        inspection=[
            {"inspection_id": 1, "lot_id": 1, "inspection_result": "Fail", "issue_flag": False},
            {"inspection_id": 2, "lot_id": 2, "inspection_result": "Pass", "issue_flag": True},
        ],
        shipping=[{"shipping_id": 5, "lot_id": 1}],
    )
    rows = reports.inspection_issue_shipping(t).collect()
    assert [(r.lot_id, r.inspection_result, r.ship_date) for r in rows] == [(2, "Pass", None)]
    assert [r.lot_id for r in reports.flagged_lot_shipments(t).collect()] == [2]


def test_detail_rows_multiply_and_missing_functions_stay(spark):
    t = _t1(spark)
    detail = reports.lot_detail(t, "LOT-20250106-001").collect()
    assert len(detail) == 2 * 3 * 2
    labelled = reports.labelled_lot_detail(t, D(2025, 1, 1), D(2025, 1, 31)).collect()
    empty = [r for r in labelled if r.lot_id == 2]
    assert len(empty) == 1 and empty[0].production_date == "Data Missing" and empty[0].issue_flag == "Data Missing"
    assert {r.quantity_produced for r in labelled if r.lot_id == 1} == {"100", "50"}


def test_date_ranges_include_both_ends(spark):
    t = tables(
        spark,
        lots=[
            {"lot_id": 1, "start_date": D(2025, 1, 1)},
            {"lot_id": 2, "start_date": D(2025, 1, 31)},
            {"lot_id": 3, "start_date": D(2025, 2, 1)},
            {"lot_id": 4, "start_date": D(2025, 1, 15)},
        ],
        production=[
            {"production_id": 1, "lot_id": 1, "production_date": D(2025, 1, 1)},
            {"production_id": 2, "lot_id": 2, "production_date": D(2025, 1, 31)},
            {"production_id": 3, "lot_id": 3, "production_date": D(2025, 2, 1)},
        ],
    )
    by_start = {r.lot_id for r in reports.lots_by_start_date(t, D(2025, 1, 1), D(2025, 1, 31)).collect()}
    by_run = {r.lot_id for r in reports.lots_by_production_date(t, D(2025, 1, 1), D(2025, 1, 31)).collect()}
    assert by_start == {1, 2, 4} and by_run == {1, 2}


def test_incomplete_notes_follow_flags(spark):
    flags = [(p, i, s) for p in (False, True) for i in (False, True) for s in (False, True)]
    t = tables(
        spark,
        lots=[{"lot_id": k} for k in range(8)],
        completeness=[
            {"lot_id": k, "has_production_data": p, "has_inspection_data": i, "has_shipping_data": s,
             "overall_completeness": 50 if (p and i and s) else 0}
            for k, (p, i, s) in enumerate(flags)
        ],
    )
    notes = {r.lot_id: r.completeness_note for r in reports.incomplete_lots(t).collect()}
    assert notes == {
        0: "No data in any function", 1: "Missing production and inspection", 2: "Missing production and shipping",
        3: "Missing production data", 4: "Missing inspection and shipping", 5: "Missing inspection data",
        6: "Missing shipping data", 7: "Complete",
    }
