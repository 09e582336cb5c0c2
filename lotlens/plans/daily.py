"""The daily batch: load the day's exports, apply pending changes, rescore, publish.

Steps, each reading what the previous one wrote:

1. load the production export (new lots registered, runs appended);
2. load the shipping export against the lots as they now stand;
3. apply the pending production change batch;
4. rescore completeness of every lot touched by the loads and changes, and of every
   lot whose stored row is older than its records;
5. write the new snapshot of the five tables and publish the meeting reports.

The snapshot is written as a full set of tables under ``<out>/snapshot``, so the next
day's run reads it as its input folder. Each run writes into its own fresh folder;
the loads inside it are appended once per export, so a rerun of the day over the same
inputs computes the same snapshot and reports again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators import changes
from lotlens.operators.completeness import lots_to_refresh, refresh_completeness
from lotlens.plans import loading, reports
from lotlens.sources.store import write_table
from lotlens.sources.tables import Tables

REPORTS = {
    "lot_summary": lambda t, per_lot: reports.lot_summary(t, reports.JOINED, per_lot),
    "meeting_summary": lambda t, per_lot: reports.meeting_summary(t, reports.JOINED, "rank", per_lot),
    "incomplete_lots": lambda t, _: reports.incomplete_lots(t),
    "issues_by_production_line": lambda t, _: reports.issues_by_production_line(t),
    "inspection_issue_shipping": lambda t, _: reports.inspection_issue_shipping(t),
}


def daily_refresh(
    t: Tables, production_log: DataFrame, shipping_log: DataFrame, pending: DataFrame, as_of: datetime, out: str
) -> DataFrame:
    """Run the daily batch; returns a table of what was published and its row counts."""
    work = f"{out}/work"
    snapshot = f"{out}/snapshot"

    production_load = loading.plan_production_load(production_log, t, as_of, f"{work}/_staging/production")
    runs_added = loading.write_load(production_load, work, "production_records", "daily")
    lots_added = t.lots.sparkSession.read.schema(t.lots.schema).parquet(f"{work}/lots.parquet/batch=daily")
    loaded = t.with_(
        lots=t.lots.unionByName(lots_added),
        production=t.production.unionByName(runs_added.drop("source_file", "source_row")),
    )
    shipping_load = loading.plan_shipping_load(shipping_log, loaded, as_of, f"{work}/_staging/shipping")
    shipments_added = loading.write_load(shipping_load, work, "shipping_records", "daily")
    loaded = loaded.with_(shipping=t.shipping.unionByName(shipments_added.drop("source_file", "source_row")))

    applied = changes.apply_production_changes(loaded, pending, as_of)
    production = write_table(applied.production, snapshot, "production_records")
    write_table(applied.skipped, work, "skipped_changes")
    current = loaded.with_(production=production)

    touched = (
        runs_added.select("lot_id")
        .unionByName(shipments_added.select("lot_id"))
        .unionByName(applied.touched_lots)
        .unionByName(lots_to_refresh(current).select("lot_id"))
    )
    completeness = write_table(refresh_completeness(current, touched, as_of), snapshot, "data_completeness")
    current = current.with_(
        lots=write_table(current.lots, snapshot, "lots"),
        inspection=write_table(current.inspection, snapshot, "inspection_records"),
        shipping=write_table(current.shipping, snapshot, "shipping_records"),
        completeness=completeness,
    )

    # Both summaries need the totals of all records, which are shuffled for them once.
    per_lot = write_table(reports.per_lot_totals(current), work, "per_lot_totals")
    published = []
    for name, build in REPORTS.items():
        df = write_table(build(current, per_lot), f"{out}/reports", name)
        published.append((name, df.count()))
    spark = t.lots.sparkSession
    return spark.createDataFrame(published, "report string, rows long").withColumn("as_of", F.lit(as_of).cast("timestamp"))
