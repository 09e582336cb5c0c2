"""Recall traces and the trend of completeness on hand-worked rows."""

import datetime as dt

from builders import D0, tables
from lotlens.plans import tracing


def test_recall_reaches_every_customer_of_a_suspect_lot(spark):
    runs = [dict(production_id=1, lot_id=1), dict(production_id=1, lot_id=1), dict(production_id=2, lot_id=2, quantity_produced=5),
            dict(production_id=3, lot_id=3, part_number="PN-2"), dict(production_id=4, lot_id=None), dict(production_id=5, lot_id=9)]
    ships = [dict(shipping_id=1, lot_id=1), dict(shipping_id=2, lot_id=1, shipment_status="On Hold", qty_shipped=7),
             dict(shipping_id=3, lot_id=1, customer="Other", shipment_status="Backordered", qty_shipped=0), dict(shipping_id=4, lot_id=3)]
    t = tables(spark, lots=[dict(lot_id=i) for i in (1, 2, 3)], production=runs, shipping=ships, inspection=[dict(inspection_id=1, lot_id=2, issue_flag=True)])
    found = tracing.suspect_runs(t, "PN-1")
    assert found.where("lot_id IS NULL").count() == 1
    assert {tuple(r) for r in tracing.recall_trace(t, found).collect()} == {
        (1, "Acme Rail", "LOT-20250106-001", 100, 10, D0, D0, 7, False), (1, "Other", "LOT-20250106-001", 100, 0, None, None, 0, False),
        (2, None, "LOT-20250106-002", 5, 0, None, None, 0, True), (9, None, None, 100, 0, None, None, 0, False)}
    assert tracing.suspect_runs(t, "PN-1", D0 + dt.timedelta(1)).count() == tracing.suspect_runs(t, "PN-1", line="Line 2").count() == 0


def test_completeness_trend_counts_each_week(spark):
    day = lambda n: dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(n)
    t = tables(
        spark, lots=[dict(lot_id=1, created_at=day(0)), dict(lot_id=2, created_at=day(20.9))],
        production=[dict(production_id=1, lot_id=1, created_at=day(6.99)), dict(production_id=2, lot_id=2, created_at=day(1))],
        inspection=[dict(inspection_id=1, lot_id=1, created_at=day(7))], shipping=[dict(shipping_id=1, lot_id=1, created_at=day(21)), dict(shipping_id=2, lot_id=8, created_at=day(28))])
    rows = [tuple(r)[1:6] for r in tracing.completeness_trend(t).orderBy("week_start").collect()]
    assert rows == [(1, 0, 1, 0, 0), (1, 0, 0, 1, 0), (2, 0, 1, 1, 0), (2, 0, 1, 0, 1), (2, 0, 1, 0, 1)]
    assert tracing.completeness_trend(tables(spark)).count() == 0
