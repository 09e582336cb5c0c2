"""Lot-code normalization and export reading; the typed codes are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from lotlens.functions.parsing import normalize_lot_code, parse_date, parse_int
from lotlens.sources import logs
from lotlens.sources.tables import table_path


def test_lot_code_examples(spark):
    raw = ["lot_20240305_7", "LOT 20240305 007", "LOT-20240230-001", "  Lot-20240305-0012 ", "TBD", "",
           "LOT-2024035-001", "LOT--20240305-001", "LOT-20240305-12345", "LOT-20240305-000"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.code for r in df.select(normalize_lot_code(F.col("raw")).alias("code")).collect()]
    assert got == ["LOT-20240305-007", "LOT-20240305-007", None, "LOT-20240305-012", None, None,
                   None, None, "LOT-20240305-12345", "LOT-20240305-000"]


def test_canonical_codes_map_to_themselves(spark):
    lots = spark.read.parquet(table_path(data_dir("sf0.001"), "lots")).select("lot_code")
    changed = lots.where(F.col("lot_code").rlike(r"^LOT-[0-9]{8}-[0-9]{3,}$")).where(
        normalize_lot_code(F.col("lot_code")) != F.col("lot_code")
    )
    assert changed.count() == 0


def test_dates_and_numbers(spark):
    df = spark.createDataFrame(
        [("2025-01-17", "1,250"), ("01/17/2025", " 70 "), ("2025-01-17 08:30:00", "n/a"), ("2025-02-30", "-3"),
         ("13/01/2025", "2147483648"), ("", "")],
        "d string, n string",
    )
    got = [(str(r.d) if r.d else None, r.n) for r in df.select(parse_date(F.col("d")).alias("d"), parse_int(F.col("n")).alias("n")).collect()]
    assert got == [("2025-01-17", 1250), ("2025-01-17", 70), ("2025-01-17", None), (None, None), (None, None), (None, None)]


SPREADSHEET_HEADERS = {
    "lot_id": "Lot ID", "ship_date": "Ship Date", "sales_order": "SO #", "customer": "Customer",
    "destination": "Destination", "carrier": "Carrier", "bol_number": "BOL #", "tracking_pro": "PRO #",
    "qty_shipped": "Qty Shipped", "shipment_status": "Status", "hold_reason": "Hold Reason",
    "shipping_notes": "Shipping Notes",
}


def test_csv_exports_read_like_the_staged_table(spark, tmp_path):
    import csv

    import pyarrow.parquet as pq

    src = table_path(data_dir("sf0.001"), "shipping_log")
    rows = pq.read_table(src).to_pylist()
    folder = tmp_path / "exports"
    folder.mkdir()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r["source_file"], r["source_row"])):
        by_file.setdefault(r["source_file"], []).append(r)
    for name, members in by_file.items():
        with open(folder / name, "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(SPREADSHEET_HEADERS.values())
            for r in members:
                w.writerow(["" if r[c] is None else r[c] for c in SPREADSHEET_HEADERS])
    from_csv = logs.read_log(spark, str(folder), "shipping", file_format="csv")
    located = sorted((r.source_file, r.source_row) for r in from_csv.select("source_file", "source_row").collect())
    expected = sorted((name, k + 2) for name, members in by_file.items() for k in range(len(members)))
    assert located == expected
    # CSV has no NULL: empty text reads back as NULL, which conforms the same way.
    keep = [c for c in logs.conform_shipping_log(from_csv).columns if c not in ("source_file", "source_row", "shipping_notes")]
    a = logs.conform_shipping_log(logs.read_log(spark, src, "shipping")).select(*keep)
    b = logs.conform_shipping_log(from_csv).select(*keep)
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_csv_exports_may_differ_in_column_order(spark, tmp_path):
    (tmp_path / "first.csv").write_text("Lot ID,Production Date,Line\nLOT-20250106-001,2025-01-06,Line 1\n")
    (tmp_path / "second export.csv").write_text("Production Date,Lot ID,Notes\n2025-01-07,LOT-20250107-001,slow start\n")
    (tmp_path / "empty.csv").write_text("")
    read = logs.read_csv_export(spark, str(tmp_path), "production")
    columns = ["source_row", "lot_id", "date", "production_line", "supervisor_notes"]
    assert sorted(map(tuple, read.select(columns).collect())) == [
        (2, "LOT-20250106-001", "2025-01-06", "Line 1", None), (2, "LOT-20250107-001", "2025-01-07", None, "slow start")]
