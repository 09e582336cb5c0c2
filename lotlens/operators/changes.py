"""Record changes applied as batch transforms: updates, inserts and deletes of runs,
lot deletion and lot re-keying.

Parquet tables are not updated in place. Each transform returns the new version of
the tables it changes together with the lots whose completeness must be rescored;
the caller writes them (see :mod:`lotlens.plans.maintenance`).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.operators import validation
from lotlens.operators.completeness import refresh_completeness
from lotlens.sources import schemas
from lotlens.sources.store import run_root
from lotlens.sources.tables import Tables, distinct_records

RUN_COLUMNS = [f.name for f in schemas.PRODUCTION.fields]
VALUE_COLUMNS = [c for c in RUN_COLUMNS if c not in ("production_id", "created_at", "updated_at")]

# Record table -> (field of Tables, id column, schema).
RECORD_TABLES = {
    "production_records": ("production", "production_id", schemas.PRODUCTION),
    "inspection_records": ("inspection", "inspection_id", schemas.INSPECTION),
    "shipping_records": ("shipping", "shipping_id", schemas.SHIPPING),
}


class RefusedChange(Exception):
    """A requested change was refused as a whole; nothing was changed."""


def _as_of(as_of: datetime):
    return F.lit(as_of).cast("timestamp")


def _spec(name: str) -> tuple[str, str, list[str], list[str]]:
    field, id_col, schema = RECORD_TABLES[name]
    columns = [f.name for f in schema.fields]
    values = [c for c in columns if c not in (id_col, "created_at", "updated_at")]
    return field, id_col, columns, values


def stamp_updates(t: Tables, changes: DataFrame, as_of: datetime, name: str = "production_records") -> DataFrame:
    """The last update (highest ``seq``) of each stored record, stamped by the job.

    All columns come from the update except ``created_at`` (kept from the stored
    record) and ``updated_at`` (``as_of``, whatever the change supplied and even when
    nothing changed). Updates of unknown ids, inserts and deletes give no rows.
    """
    field, id_col, _, values = _spec(name)
    last = (
        changes.where(F.col("op") == "update")
        .groupBy(id_col)
        .agg(F.max_by(F.struct(*values), F.col("seq")).alias("u"))
    )
    # Only the updated ids of the stored table are needed; the semi join narrows the
    # large table to them before it is de-duplicated.
    stored = (
        getattr(t, field).select(id_col, "created_at")
        .join(last.select(id_col), id_col, "left_semi")
        .distinct()
    )
    return last.join(stored, id_col, "inner").select(
        id_col, *[F.col(f"u.{c}").alias(c) for c in values], "created_at", _as_of(as_of).alias("updated_at")
    )


@dataclass(frozen=True)
class ChangeResult:
    name: str
    records: DataFrame
    skipped: DataFrame
    touched_lots: DataFrame

    @property
    def production(self) -> DataFrame:
        return self.records

    def completeness(self, t: Tables, as_of: datetime) -> DataFrame:
        """The stored completeness table with the touched lots rescored."""
        field = RECORD_TABLES[self.name][0]
        return refresh_completeness(t.with_(**{field: self.records}), self.touched_lots, as_of)


def apply_record_changes(t: Tables, name: str, changes: DataFrame, as_of: datetime) -> ChangeResult:
    """Apply inserts, updates and deletes per record in ascending ``seq``, as if one at a time.

    ``changes`` has the record table's columns plus ``op`` and ``seq``. An insert adds
    the record if its id is not live, an update replaces every column but
    ``created_at`` of a live record, a delete removes a live record; otherwise the
    change is skipped. Whether a record is live before a change depends only on the
    latest earlier insert or delete of that id (an insert leaves it live, a delete
    not), so the fold is evaluated with a window over each id's changes instead of one
    change at a time. Inserted and updated records get ``updated_at = as_of``;
    inserted ones also ``created_at = as_of``. Touched lots (each changed record's
    stored lot and every lot a change names) are returned for rescoring, including
    lots that lost their last record.
    """
    field, id_col, columns, values = _spec(name)
    table = getattr(t, field)
    stored = distinct_records(table, id_col)
    changed_ids = changes.select(id_col).distinct()
    ids = (
        table.select(id_col, "lot_id")
        .join(changed_ids, id_col, "left_semi")
        .distinct()
        .select(id_col, F.lit(True).alias("stored_live"), F.col("lot_id").alias("stored_lot_id"))
    )
    c = changes.distinct().join(ids, id_col, "left")
    marker = F.when(F.col("op") == "insert", F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    by_id = Window.partitionBy(id_col).orderBy("seq")
    prior = by_id.rowsBetween(Window.unboundedPreceding, -1)
    live_before = F.coalesce(F.last(marker, ignorenulls=True).over(prior), F.col("stored_live"), F.lit(False))
    c = c.withColumn("live_before", live_before).withColumn(
        "applied",
        ((F.col("op") == "insert") & ~F.col("live_before"))
        | (F.col("op").isin("update", "delete") & F.col("live_before")),
    )

    writes = F.col("applied") & F.col("op").isin("insert", "update")
    outcome = c.groupBy(id_col).agg(
        F.max(F.when(F.col("applied") & (F.col("op") == "delete"), F.col("seq"))).alias("last_delete"),
        F.max(F.when(F.col("applied") & (F.col("op") == "insert"), F.col("seq"))).alias("last_insert"),
        F.max_by(F.struct(F.col("seq").alias("seq"), *values), F.when(writes, F.col("seq"))).alias("w"),
        F.max_by(marker, F.when(marker.isNotNull(), F.col("seq"))).alias("last_marker"),
        F.first("stored_live", ignorenulls=True).alias("stored_live"),
    )
    final_live = F.coalesce(F.col("last_marker"), F.col("stored_live"), F.lit(False))
    # Values written after the last applied delete belong to the live incarnation.
    rewritten = F.col("w.seq").isNotNull() & (F.col("last_delete").isNull() | (F.col("w.seq") > F.col("last_delete")))
    changed = (
        outcome.where(final_live)
        .join(distinct_records(table.join(changed_ids, id_col, "left_semi"), id_col).select(id_col, *values, "created_at", "updated_at"), id_col, "left")
        .select(
            id_col,
            *[F.when(rewritten, F.col(f"w.{v}")).otherwise(F.col(v)).alias(v) for v in values],
            F.when(F.col("last_insert").isNotNull(), _as_of(as_of)).otherwise(F.col("created_at")).alias("created_at"),
            F.when(rewritten, _as_of(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
        )
    )
    untouched = stored.join(changed_ids, id_col, "left_anti")
    records = untouched.select(*columns).unionByName(changed.select(*columns))

    skipped = c.where(~F.col("applied")).select(
        "seq", id_col, "op",
        F.when(~F.col("op").isin("insert", "update", "delete"), F.lit("unknown op"))
        .when(F.col("op") == "insert", F.lit("id already live"))
        .otherwise(F.lit("id not live")).alias("reason"),
    )
    touched = (
        c.where(F.col("applied")).select(F.col("stored_lot_id").alias("lot_id"))
        .unionByName(changes.select("lot_id"))
        .where(F.col("lot_id").isNotNull())
        .distinct()
    )
    return ChangeResult(name, records, skipped, touched)


def apply_production_changes(t: Tables, changes: DataFrame, as_of: datetime) -> ChangeResult:
    """:func:`apply_record_changes` for production runs."""
    return apply_record_changes(t, "production_records", changes, as_of)


def blocked_lot_deletes(t: Tables, lot_ids: DataFrame) -> DataFrame:
    """Listed lots that still have records, with their distinct record counts."""
    listed = lot_ids.select("lot_id").where(F.col("lot_id").isNotNull()).distinct().join(
        t.lots.select("lot_id"), "lot_id", "left_semi"
    )

    # All records go through one join and one count: a join for each table would hold the
    # memory of all of them in one task.
    tables = {"production": (t.production, "production_id"), "inspection": (t.inspection, "inspection_id"), "shipping": (t.shipping, "shipping_id")}
    parts = [df.where(F.col(key).isNotNull()).select("lot_id", F.lit(name).alias("_kind"), F.col(key).alias("_id")) for name, (df, key) in tables.items()]
    records = reduce(DataFrame.unionByName, parts).join(listed, "lot_id", "left_semi").repartition("_id").distinct()
    return records.groupBy("lot_id").agg(*[F.count_if(F.col("_kind") == name).alias(f"{name}_count") for name in tables])


LOT_VALUES = ["lot_code", "start_date", "end_date"]


@dataclass(frozen=True)
class LotUpdate:
    """The new lots table, updates of no lot, and why lots can't be updated (``lot_id``, ``reason``)."""

    lots: DataFrame
    skipped: DataFrame
    faults: DataFrame


def update_lots(t: Tables, updates: DataFrame, as_of: datetime) -> LotUpdate:
    """Give lots the values of ``updates`` and the time of the update.

    ``updates`` has ``lot_id`` and any of lot_code, start_date and end_date; a NULL end_date
    reopens a lot. Other columns and other lots keep what they have. Equal updates count
    once. A lot is at fault if its updates differ, if it would break a rule for lots, or if
    its new code is held by another lot afterwards.
    """
    given = [c for c in LOT_VALUES if c in updates.columns]
    updates = updates.select("lot_id", *given).distinct()
    known = updates.join(t.lots.select("lot_id"), "lot_id", "left_semi")
    skipped = updates.join(t.lots.select("lot_id"), "lot_id", "left_anti")

    new = known.select("lot_id", F.struct(F.lit(True).alias("_updated"), *given).alias("_new"))
    joined = t.lots.join(new, "lot_id", "left")
    updated = F.col("_new").isNotNull()
    value = {c: F.when(updated, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in given}
    value["updated_at"] = F.when(updated, _as_of(as_of)).otherwise(F.col("updated_at"))
    after = joined.select(*[value.get(c, F.col(c)).alias(c) for c in t.lots.columns], updated.alias("_updated"), F.col("lot_code").alias("_old_code"))

    differing = known.groupBy("lot_id").count().where("count > 1").select("lot_id", F.lit("its updates differ").alias("reason"))
    rules = validation.required_rules() + validation.width_rules() + validation.lot_date_rules()
    broken = after.where("_updated").select("lot_id", F.explode(validation.broken_rules("lots", rules)).alias("reason"))
    moved = after.where(F.col("_updated") & ~F.col("lot_code").eqNullSafe(F.col("_old_code"))).select("lot_id", "lot_code")
    holders = after.join(moved.select("lot_code").distinct(), "lot_code", "left_semi")
    taken = moved.join(validation.shared_keys("lots", holders), "lot_code").select("lot_id", F.lit("another lot holds its new code").alias("reason"))
    return LotUpdate(after.select(*t.lots.columns), skipped, differing.unionByName(broken).unionByName(taken).distinct())


@dataclass(frozen=True)
class LotTables:
    lots: DataFrame
    completeness: DataFrame


def delete_lots(t: Tables, lot_ids: DataFrame, report: str | None = None) -> LotTables:
    """Remove the listed lots and their completeness rows, or refuse the whole request.

    Refuses (raising :class:`RefusedChange`) when any listed lot still has records,
    naming the folder that lists them all (``report``, by default a fresh one) and the
    first thousand; nothing is changed then.
    """
    blocked = blocked_lot_deletes(t, lot_ids)
    named = [r.lot_id for r in blocked.select("lot_id").orderBy("lot_id").limit(1000).collect()]
    if named:
        report = report or f"{run_root(lot_ids.sparkSession, 'delete_lots')}/blocked_lots"
        blocked.write.parquet(report)
        raise RefusedChange(f"lots still have records and cannot be deleted; all are listed in {report}: {named}")
    ids = lot_ids.select("lot_id").where(F.col("lot_id").isNotNull()).distinct()
    return LotTables(
        lots=t.lots.join(ids, "lot_id", "left_anti"),
        completeness=t.completeness.join(ids, "lot_id", "left_anti"),
    )


def check_rekeys(t: Tables, mapping: DataFrame) -> list[str]:
    """Reasons a re-key mapping must be refused; empty when it is safe."""
    problems = []
    stats = mapping.agg(
        (F.count("old_id") - F.count_distinct("old_id")).alias("repeated_old"),
        (F.count("new_id") - F.count_distinct("new_id")).alias("repeated_new"),
    ).first()
    if stats.repeated_old:
        problems.append("two mappings share an old id")
    if stats.repeated_new:
        problems.append("two mappings share a new id")
    remapped = mapping.select(F.col("old_id").alias("lot_id")).join(t.lots.select("lot_id"), "lot_id", "left_semi")
    taken = (
        mapping.select(F.col("new_id").alias("lot_id"))
        .join(t.lots.select("lot_id"), "lot_id", "left_semi")
        .join(remapped, "lot_id", "left_anti")
        .limit(1)
        .count()
    )
    if taken:
        problems.append("a new id is already used by a lot that is not re-keyed")
    return problems


def rekey_lots(t: Tables, mapping: DataFrame, as_of: datetime) -> Tables:
    """Change lot ids by ``mapping`` (old_id, new_id) and carry them into every table.

    Refuses the whole mapping (raising :class:`RefusedChange`) when ids collide.
    Mappings of ids that are no lot do nothing. Re-keyed lots and records get
    ``updated_at = as_of``; completeness rows move with their lot and are rescored.
    """
    problems = check_rekeys(t, mapping)
    if problems:
        raise RefusedChange("; ".join(problems))
    m = mapping.select("old_id", "new_id").join(
        t.lots.select(F.col("lot_id").alias("old_id")), "old_id", "left_semi"
    )

    def move(df: DataFrame, stamp: bool) -> DataFrame:
        j = df.join(m.withColumnRenamed("old_id", "lot_id"), "lot_id", "left")
        cols = []
        for c in df.columns:
            if c == "lot_id":
                cols.append(F.coalesce("new_id", "lot_id").alias("lot_id"))
            elif c == "updated_at" and stamp:
                cols.append(F.when(F.col("new_id").isNotNull(), _as_of(as_of)).otherwise(F.col("updated_at")).alias(c))
            else:
                cols.append(F.col(c))
        return j.select(*cols)

    moved = Tables(
        lots=move(t.lots, True),
        production=move(t.production, True),
        inspection=move(t.inspection, True),
        shipping=move(t.shipping, True),
        completeness=move(t.completeness, False),
    )
    touched = m.select(F.col("new_id").alias("lot_id"))
    return moved.with_(completeness=refresh_completeness(moved, touched, as_of))
