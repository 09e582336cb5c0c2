"""Each audit finds its planted fault, and nothing in valid data.

The faulty rows are made up for the tests.
"""

import datetime as dt

from builders import tables
from lotlens.operators import validation as V

D = dt.date


def keys(df):
    return sorted((r.table_name, r.rule, r.row_key, r.value) for r in df.collect())


def test_each_rule_finds_its_fault(spark):
    t = tables(
        spark,
        lots=[
            {"lot_id": 1, "end_date": D(2025, 1, 1), "start_date": D(2025, 1, 5)},
            {"lot_id": 2, "lot_code": "LOT-X"},
            {"lot_id": 3, "lot_code": "LOT-X"},
        ],
        production=[
            {"production_id": 10, "lot_id": 2, "production_date": None},
            {"production_id": 11, "lot_id": 2, "shift": "day"},
            {"production_id": 12, "lot_id": 2, "part_number": "P" * 21},
            {"production_id": 13, "lot_id": 2, "quantity_produced": -1, "production_date": dt.date(2025, 2, 1)},
            {"production_id": 14, "lot_id": 2, "primary_issue": "Tool wear", "line_issue": False, "production_date": dt.date(2025, 2, 2)},
            {"production_id": 15, "lot_id": 3, "production_date": dt.date(2025, 3, 1)},
            {"production_id": 16, "lot_id": 3, "production_date": dt.date(2025, 3, 1)},
            {"production_id": 17, "lot_id": 99, "production_date": dt.date(2025, 4, 1)},
        ],
        shipping=[
            {"shipping_id": 20, "lot_id": 2, "shipment_status": "On Hold"},
            {"shipping_id": 21, "lot_id": 2, "bol_number": "BOL-1"},
            {"shipping_id": 22, "lot_id": 3, "bol_number": "BOL-1"},
        ],
    )
    found = set(keys(V.audit(t)))
    assert ("production_records", "required:production_date", "10", None) in found
    assert ("production_records", "domain:shift", "11", "day") in found
    assert ("production_records", "width:part_number", "12", "P" * 21) in found
    assert ("production_records", "range:quantity_produced", "13", "-1") in found
    assert ("lots", "lot_dates", "1", "2025-01-01") in found
    assert ("production_records", "issue_consistency", "14", "Tool wear") in found
    assert ("shipping_records", "hold_reason", "20", None) in found
    assert ("lots", "unique:lot_code", "LOT-X", "2") in found
    assert ("production_records", "unique_run", "3|2025-03-01|Day|Line 1", "2") in found
    assert ("shipping_records", "unique_bol", "BOL-1", "2") in found
    assert ("production_records", "foreign_key:lot_id", "17", "99") in found
    assert len(found) == 11


def test_valid_edge_cases_pass(spark):
    t = tables(
        spark,
        lots=[{"lot_id": 1, "start_date": D(2025, 1, 5), "end_date": D(2025, 1, 5)}],
        production=[{"production_id": 1, "lot_id": 1, "line_issue": True, "primary_issue": None}],
        shipping=[
            {"shipping_id": 1, "lot_id": 1, "shipment_status": "Backordered", "qty_shipped": 0},
            {"shipping_id": 2, "lot_id": 1, "bol_number": None},
            {"shipping_id": 3, "lot_id": 1, "bol_number": None, "shipment_status": "On Hold", "hold_reason": ""},
        ],
        completeness=[{"lot_id": 1, "overall_completeness": 67}],
    )
    assert keys(V.audit(t)) == []


def test_exact_copies_report_once_but_count_as_repeated_keys(spark):
    row = {"production_id": 5, "lot_id": 1, "shift": "NIGHT"}
    t = tables(spark, lots=[{"lot_id": 1}], production=[row, row])
    found = keys(V.audit(t))
    assert ("production_records", "domain:shift", "5", "NIGHT") in found
    assert ("production_records", "unique:production_id", "5", "2") in found
    assert not [k for k in found if k[1] == "unique_run"]
