"""Jobs that change tables: they compute the new versions and write them.

Each job reads one snapshot, computes every table it changes, and only then writes
them under its output folder, so a refused request (an id collision, a lot that still
has records) writes nothing. Each run writes a new version into a fresh folder;
rerunning over the same snapshot computes the same tables again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lotlens.operators import changes
from lotlens.sources.store import Attempt, apply_batch, write_table
from lotlens.sources.tables import Tables


def apply_production_changes(t: Tables, batch: DataFrame, as_of: datetime, out: str) -> DataFrame:
    """Apply a change batch; write runs, completeness and the skipped changes."""
    result = changes.apply_production_changes(t, batch, as_of)
    written = write_table(result.production, out, "production_records")
    write_table(result.skipped, out, "skipped_changes")
    rescored = changes.ChangeResult(result.name, written, result.skipped, result.touched_lots).completeness(t, as_of)
    write_table(rescored, out, "data_completeness")
    return written


def delete_lots(t: Tables, lot_ids: DataFrame, out: str) -> DataFrame:
    """Delete lots without records and their completeness rows, or refuse all of it."""
    result = changes.delete_lots(t, lot_ids)
    write_table(result.completeness, out, "data_completeness")
    return write_table(result.lots, out, "lots")


def rekey_lots(t: Tables, mapping: DataFrame, as_of: datetime, out: str) -> DataFrame:
    """Re-key lots and write all five tables of the new snapshot."""
    moved = changes.rekey_lots(t, mapping, as_of)
    for name, df in moved.by_name().items():
        if name != "lots":
            write_table(df, out, name)
    return write_table(moved.lots, out, "lots")


def update_lots(root: str, source: str, updates: DataFrame, as_of: datetime, batch: str) -> DataFrame:
    """Update lots under ``root``; return the new lots table. Updates of no lot are listed beside it.

    ``source`` holds the tables to start from where ``root`` has none yet. Raises
    :class:`~lotlens.operators.changes.RefusedChange` and changes nothing if a lot is at fault.
    """

    def update(work: Attempt) -> None:
        result = changes.update_lots(work.tables, updates, as_of)
        faults = result.faults.orderBy("lot_id", "reason").limit(1000).collect()
        if faults:
            result.faults.write.parquet(f"{work.folder}/refused")
            named = "; ".join(f"{r.lot_id}: {r.reason}" for r in faults)
            raise changes.RefusedChange(f"no lot was updated; all lots at fault are listed in {work.folder}/refused: {named}")
        work.add("skipped_lot_updates", result.skipped)
        work.replace("lots", result.lots)

    return apply_batch(updates.sparkSession, root, source, batch, update, "lots")
