"""Row-level alignment of a lot's runs, inspections and shipments.

The detail reports list every combination of a lot's records, with one all-NULL member
standing in for a function that has no records. Instead of chained outer joins, each
record table is first completed with one NULL row per selected lot that lacks records,
after which all joins are inner equi-joins on ``lot_id``. Inner joins let adaptive
execution split a lot that holds a large share of one table across several tasks; the
stand-in rows come from an anti join against the lot ids of the records. Copies are dropped by
record id, which spreads a large lot over all tasks and ends the stage: each operator of a
stage holds memory of its own, and only the final joins share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.sources.tables import distinct_records


def complete_member(
    records: DataFrame, id_col: str, lot_ids: DataFrame, columns: list[str], marker: str | None = None
) -> DataFrame:
    """Distinct records of the given lots, plus one all-NULL row for each lot without any.

    ``records`` is a raw record table (copies allowed) identified by ``id_col``;
    ``lot_ids`` holds one row per lot. The table is narrowed to the lots first, so a
    lookup of a few lots de-duplicates only their records. When ``marker`` is given,
    it names a boolean column that is true on real records and NULL on stand-ins.
    """
    ids = lot_ids.select("lot_id")
    narrowed = records.select(id_col, "lot_id", *columns).join(ids, "lot_id", "left_semi")
    real = distinct_records(narrowed.repartition(id_col), id_col, ["lot_id", *columns]).drop(id_col)
    types = dict(records.dtypes)
    # The semi join leaves the records in order of their lots, as this join needs them; without
    # their copies they would have to be grouped and sorted again in the same stage.
    missing = ids.join(narrowed.select("lot_id"), "lot_id", "left_anti").select(
        "lot_id", *[F.lit(None).cast(types[c]).alias(c) for c in columns]
    )
    if marker:
        real = real.withColumn(marker, F.lit(True))
        missing = missing.withColumn(marker, F.lit(None).cast("boolean"))
    return real.select("lot_id", *columns, *([marker] if marker else [])).unionByName(missing)


def align(
    base: DataFrame,
    lot_ids: DataFrame,
    members: list[tuple[DataFrame, str, list[str]]],
    markers: list[str] | None = None,
) -> DataFrame:
    """Join each member's rows (completed per lot) onto ``base`` by ``lot_id``.

    Members are (raw record table, id column, columns to keep). ``base`` may have
    several rows per lot (for example, selected runs); ``lot_ids`` is the distinct set
    of its lots. The result holds, per base row, the cross product of the members'
    rows for that lot.
    """
    out = base
    for k, (records, id_col, columns) in enumerate(members):
        marker = markers[k] if markers else None
        out = out.join(complete_member(records, id_col, lot_ids, columns, marker), "lot_id", "inner")
    return out
