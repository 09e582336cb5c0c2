"""Conforming raw export rows: typed values and the list of unreadable columns.

Every raw row here is made up for the tests.
"""

from lotlens.sources import logs, schemas


def _log(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


BASE_RUN = {
    "source_file": "f.csv", "lot_id": "LOT-20250106-001", "date": "2025-01-06", "production_line": "Line 1",
    "shift": "Day", "part_number": "PN-1", "units_planned": "100", "units_actual": "90", "downtime_min": "",
    "line_issue": "No", "primary_issue": None, "supervisor_notes": None,
}


def test_production_rows(spark):
    rows = [
        {**BASE_RUN, "source_row": 1},
        {**BASE_RUN, "source_row": 2, "lot_id": " lot 20250106 1 ", "date": "01/06/2025", "production_line": " line 2 ",
         "shift": "NIGHT", "units_actual": "1,250", "downtime_min": "15.0", "line_issue": "Y", "primary_issue": "tool wear"},
        {**BASE_RUN, "source_row": 3, "lot_id": "TBD", "date": "2025-02-30", "shift": "Graveyard",
         "units_actual": "n/a", "downtime_min": "40000", "line_issue": "maybe"},
        {**BASE_RUN, "source_row": 4, "primary_issue": "Tool wear", "line_issue": "no", "part_number": "P" * 21},
        {**BASE_RUN, "source_row": 5, "units_actual": "-3", "primary_issue": "Power outage", "line_issue": "yes",
         "date": "2025-01-06 07:15:00", "supervisor_notes": "  kept as typed  "},
    ]
    got = {r.source_row: r for r in logs.conform_production_log(_log(spark, schemas.PRODUCTION_LOG, rows)).collect()}
    assert got[1].readable and got[1].downtime_min == 0 and got[1].line_issue is False and got[1].problems == []
    r2 = got[2]
    assert (r2.lot_code, str(r2.production_date), r2.production_line, r2.shift) == ("LOT-20250106-001", "2025-01-06", "Line 2", "Night")
    assert (r2.quantity_produced, r2.downtime_min, r2.line_issue, r2.primary_issue, r2.readable) == (1250, 15, True, "Tool wear", True)
    assert got[3].problems == ["date", "downtime_min", "line_issue", "lot_id", "shift", "units_actual"]
    assert got[3].lot_code is None and got[3].production_date is None and not got[3].readable
    assert got[4].problems == ["part_number", "primary_issue"] and got[4].primary_issue is None
    assert got[5].problems == ["primary_issue", "units_actual"] and str(got[5].production_date) == "2025-01-06"
    assert got[5].supervisor_notes == "  kept as typed  "


BASE_SHIP = {
    "source_file": "s.csv", "lot_id": "LOT-20250106-001", "ship_date": "2025-01-10", "sales_order": "SO-1",
    "customer": "Acme Rail", "destination": "IA", "carrier": "XPO", "bol_number": "BOL-1", "tracking_pro": "000123",
    "qty_shipped": "10", "shipment_status": "Shipped", "hold_reason": None, "shipping_notes": "N/A",
}


def test_shipping_rows(spark):
    rows = [
        {**BASE_SHIP, "source_row": 1},
        {**BASE_SHIP, "source_row": 2, "customer": "acme  rail", "destination": " il", "carrier": "", "bol_number": "",
         "qty_shipped": "", "shipment_status": "on   hold", "hold_reason": "Awaiting QA release"},
        {**BASE_SHIP, "source_row": 3, "carrier": "Customer pickup", "shipment_status": "Cancelled",
         "destination": "Ohio", "qty_shipped": "-3"},
        {**BASE_SHIP, "source_row": 4, "shipment_status": "On Hold", "hold_reason": "  ", "bol_number": "B" * 21},
    ]
    got = {r.source_row: r for r in logs.conform_shipping_log(_log(spark, schemas.SHIPPING_LOG, rows)).collect()}
    r1 = got[1]
    assert r1.readable and r1.tracking_pro == "000123" and r1.shipping_notes == "N/A" and r1.qty_shipped == 10
    r2 = got[2]
    assert (r2.customer, r2.destination, r2.carrier, r2.bol_number, r2.qty_shipped, r2.shipment_status) == (
        "Acme Rail", "IL", None, None, 0, "On Hold")
    assert r2.readable and r2.hold_reason == "Awaiting QA release"
    assert got[3].problems == ["carrier", "destination", "qty_shipped", "shipment_status"]
    assert got[4].problems == ["bol_number", "hold_reason"]
