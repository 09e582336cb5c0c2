"""Promoting staged extracts into tables that keep every schema rule.

Each distinct record is judged once: by the rules it breaks on its own, by keys it shares
with another record, and by its lot, for a rejected lot takes its records along. Accepted
records become the new tables, with completeness scored over them; rejected ones go to a
quarantine with the rules they break.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.operators import validation
from lotlens.operators.completeness import score_completeness
from lotlens.sources import schemas
from lotlens.sources.store import Attempt, apply_batch, write_once

TABLES = {"lots": "lots", "production_records": "production", "inspection_records": "inspection", "shipping_records": "shipping"}


def faults_among_records(name: str, records: DataFrame, accepted_lots: DataFrame | None = None) -> DataFrame:
    """Per ``_place`` of ``records``, the shared keys and the unknown lots of the records there."""
    parts = []
    if name in validation.SHARED_KEYS:
        _, key = validation.SHARED_KEYS[name]
        record, holders = F.struct(validation.ROW_KEYS[name]), Window.partitionBy(*key)
        held = records.select("_place", *key, record.alias("_record")).dropna(subset=key)
        held = held.withColumns({"_low": F.min("_record").over(holders), "_high": F.max("_record").over(holders)})
        parts.append(held.where("_low != _high").select("_place", F.struct(*key).alias("_shared")))
    if accepted_lots is not None:
        owned = records.select("_place", "lot_id").where("lot_id IS NOT NULL")
        parts.append(owned.join(accepted_lots.select("lot_id"), "lot_id", "left_anti").select("_place", F.col("lot_id").alias("_unknown")))
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return found.groupBy("_place").agg(*[F.collect_set(c).alias(c) for c in found.columns if c != "_place"])


def judge(name: str, records: DataFrame, rules: list[validation.RowRule], accepted_lots: DataFrame | None = None) -> DataFrame:
    """The distinct ``records`` with the sorted names of the ``rules`` each breaks.

    Whole records are shuffled once, by their id. Shared keys and unknown lots are found from
    the columns concerned and brought to the records by id; as they are compared by value
    there, records without an id may share a place.
    """
    records = records.withColumn("_place", F.coalesce(validation.ROW_KEYS[name], F.lit(0)))
    judged = records.repartition("_place").distinct().join(faults_among_records(name, records, accepted_lots), "_place", "left")
    broken = [validation.broken_rules(name, rules)]
    if name in validation.SHARED_KEYS:
        rule, key = validation.SHARED_KEYS[name]
        broken.append(F.when(F.array_contains("_shared", F.struct(*key)), F.array(F.lit(rule))))
    if accepted_lots is not None:
        broken.append(F.when(F.array_contains("_unknown", F.col("lot_id")), F.array(F.lit("foreign_key:lot_id"))))
    names = F.concat(*[F.coalesce(b, F.array().cast("array<string>")) for b in broken])
    return judged.select(*[f.name for f in schemas.SCHEMAS[name].fields], F.array_sort(F.array_distinct(names)).alias("rules"))


def promote_staged_tables(spark: SparkSession, root: str, source: str, as_of: datetime, batch: str) -> DataFrame:
    """Replace the tables under ``root`` by their accepted records; return the verdict on each record."""

    def promote(work: Attempt) -> None:
        t, verdicts = work.tables, None
        rules = validation.row_rules(t)
        for name, field in TABLES.items():
            key = validation.ROW_KEYS[name]
            judged = judge(name, getattr(t, field), rules, None if name == "lots" else t.lots)
            judged = write_once(judged, f"{work.staging}/{name}")
            accepted = F.size("rules") == 0
            t = t.with_(**{field: work.replace(name, judged.where(accepted).drop("rules"))})
            work.add(f"{name}_quarantine", judged.where(~accepted))
            verdict = judged.select(F.lit(name).alias("table_name"), F.col(key).alias("record_id"), accepted.alias("accepted"), "rules")
            verdicts = verdict if verdicts is None else verdicts.unionByName(verdict)
        work.replace("data_completeness", score_completeness(t, as_of))
        work.add("promotions", verdicts)

    return apply_batch(spark, root, source, batch, promote, "promotions")
