"""Repair the structure of conversations with as few edits as possible.

A repaired conversation is empty, or it has user and assistant taking turns, both
speaking, after at most one system message. Rows can be kept, given another role, deleted
or joined by inserted empty ones; blank and repeated rows must go. The cheapest edits are
found by a Viterbi search over four states (nothing said yet, system spoke, user spoke,
assistant spoke).

Conversations can be longer than one task should hold, so the search runs in chunks side
by side. Only differences between the states' costs matter for the choice of edits. Each
chunk first guesses the costs after its end; then chunks run again whose successor found
other costs, until the costs agree up to a constant, which after a few rows they almost
always do. In the same way the chunks then agree on the states between them, from the front.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotlens.llm.common import materialise

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
#: By state: who speaks next, and the state after that.
SPEAKER, THEN = "uuau", (USER, USER, ASSISTANT, USER)
#: Costs of ending in each state, as one digit each.
END = "0420"
BLANKS = " \t\n\v\f\r"
LEGAL = ("su", "ua", "au")
#: Rows of a chunk are at most 2 to this power.
CHUNK_BITS = 16


class Repair(NamedTuple):
    report: DataFrame
    turns: DataFrame


def _options(row: str, after: str, state: int) -> tuple[int, int, int]:
    """Costs of deleting, keeping and re-roling a row in ``state``, each with all that follows.

    ``row`` is the role's initial, a capital if the text breaks off, or x if it must go.
    """
    never, speaker = 99, row.lower()
    delete = DELETE + int(after[state])
    if row == "x":
        return delete, never, never
    flaw = TRUNCATED * (row != speaker)
    keep = flaw + int(after[THEN[state]]) if speaker == SPEAKER[state] else never
    if speaker == "s" and state == START:
        keep = flaw + int(after[SYSTEM])
    return delete, keep, REROLE + flaw + int(after[THEN[state]])


@lru_cache(maxsize=None)
def _costs(row: str, after: str) -> tuple[int, ...]:
    costs = [min(_options(row, after, s)) for s in range(4)]
    for _ in range(2):
        costs = [min(c, INSERT + costs[THEN[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def costs_before(row: str, after: str) -> str:
    """Costs of the states before a row, given those after it; the least is 0."""
    costs = _costs(row, after)
    return "".join(str(c - min(costs)) for c in costs)


@lru_cache(maxsize=None)
def edit(row: str, after: str, state: int) -> tuple[str, int]:
    """Cheapest edits up to and including a row, and the state after it.

    D deletes, i and j insert a user and an assistant, K keeps, u and a give the row that
    role. Among equally cheap edits those come first whose initials do (D, I, K, R).
    """
    done = ""
    while True:
        best = _costs(row, after)[state]
        delete, keep, _ = _options(row, after, state)
        if delete == best:
            return done + "D", state
        if INSERT + _costs(row, after)[THEN[state]] == best:
            done, state = done + ("j" if state == USER else "i"), THEN[state]
        elif keep == best:
            return done + "K", SYSTEM if row in "sS" else THEN[state]
        else:
            return done + SPEAKER[state], THEN[state]


def fit_backward(rows: str, after: str, guess: str | None, found: str | None) -> str:
    """Costs before a chunk. ``found`` holds for the earlier ``guess`` of what comes after.

    The run ends early where the costs from both ends differ by a constant only.
    """
    for row in reversed(rows):
        if after == guess:
            return found
        after = costs_before(row, after)
        guess = guess and costs_before(row, guess)
    return found if after == guess else after


def trace(rows: str, after: str, state: int, last: bool = True) -> tuple[str, int]:
    """Edits of a chunk, a space after each row's, and the state it ends in."""
    costs = [after]
    for row in reversed(rows[1:]):
        costs.append(costs_before(row, costs[-1]))
    parts = []
    for row, then in zip(rows, reversed(costs)):
        part, state = edit(row, then, state)
        parts.append(part + " ")
    while last and state in (SYSTEM, USER):
        parts.append("j" if state == USER else "i")
        state = THEN[state]
    return "".join(parts), state


@F.pandas_udf(StringType())
def _fit_backward(rows: pd.Series, after: pd.Series, guess: pd.Series, found: pd.Series) -> pd.Series:
    return pd.Series([f if a == g else fit_backward(r, a, g, f) for r, a, g, f in zip(rows, after, guess, found)], dtype="object")


@F.pandas_udf(StringType())
def _fit_forward(rows: pd.Series, after: pd.Series, state: pd.Series, guess: pd.Series, found: pd.Series) -> pd.Series:
    return pd.Series([f if s == g else str(trace(r, a, int(s), False)[1]) for r, a, s, g, f in zip(rows, after, state, guess, found)], dtype="object")


@F.pandas_udf(StringType())
def _trace(rows: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([trace(*chunk[:2], int(chunk[2]), chunk[3])[0] for chunk in zip(rows, after, state, last)], dtype="object")


def _settle(chunks: DataFrame, given: str, found: str, neighbour: Column, run: Callable[[Column], Column]) -> DataFrame:
    """Run chunks again that were given something else than their neighbour found, until none is left."""
    while True:
        chunks = chunks.withColumn("_wanted", neighbour)
        if chunks.where(~F.col("_wanted").eqNullSafe(F.col(given))).isEmpty():
            return chunks.drop("_wanted")
        chunks = chunks.withColumn(found, run(F.col("_wanted"))).withColumn(given, F.col("_wanted"))
        chunks = materialise(chunks.drop("_wanted"), "chunks")


def _ordered(turns: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies, faults and place in the whole order."""
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(*".!?"), "truncated").otherwise("")
    rows = turns.select("conv", "turn", "role", F.substring("text", 1, 64).alias("head"), F.md5("text").alias("content"), fault.alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    said = ["conv", "role", "content"]
    again = rows.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    again = again.select(*[F.col(c).alias(f"_{c}") for c in said], "first")
    rows = rows.join(again, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in said], "left")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    rows = rows.withColumn("fault", F.when((F.col("fault") != "blank") & later, "duplicate").otherwise(F.col("fault")))
    rows = rows.orderBy("conv", F.asc_nulls_first("turn"), "role", "head", "content")
    return materialise(rows.select("conv", "turn", "role", "content", "fault", "n", F.monotonically_increasing_id().alias("place")), "turns")


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", chunk_bits: int = CHUNK_BITS
) -> Repair:
    """A report on each conversation, and the repaired turns.

    Rows are taken by turn, those without one first, and within a turn by role and text.
    The report has gaps (missing turn numbers), rows that are blank, a duplicate of an
    earlier one or truncated (the first that holds), illegal changes of speaker, the cost of
    the repair and its audit: one letter for each Keep, Rerole, Delete and Insert. The turns
    have ``conv_col``, place and step (which order them), ``role_col`` and ``text_col``.

    NULL roles and texts count as empty ones, NULL conversation ids as one id. An empty
    table gives empty results; other columns are left out.
    """
    turns = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = _ordered(turns)

    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    row = F.struct("place", "n", "turn", "role", "content", "fault", initial.alias("initial"), code.alias("code"))
    chunks = ordered.groupBy("conv", F.shiftright("place", chunk_bits).alias("chunk")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    chunks = materialise(chunks, "conversations")
    codes = F.array_join(F.transform("rows", lambda r: r["code"]), "")
    order = Window.partitionBy("conv").orderBy("chunk")
    none = F.lit(None).cast("string")
    fits = materialise(chunks.select("conv", "chunk", codes.alias("codes"), none.alias("after"), none.alias("before"), none.alias("state"), none.alias("left"),
                                     F.lead("chunk").over(order).isNull().alias("last")), "chunks")
    fits = fits.withColumn("before", _fit_backward("codes", F.lit(END), "after", "before")).withColumn("after", F.lit(END))
    fits = _settle(materialise(fits, "chunks"), "after", "before", F.coalesce(F.lead("before").over(order), F.lit(END)),
                   lambda wanted: _fit_backward("codes", wanted, "after", "before"))
    guess = F.when(F.lag("chunk").over(order).isNull(), str(START)).otherwise(str(ASSISTANT))
    fits = fits.withColumn("state", guess)
    fits = fits.withColumn("left", _fit_forward("codes", "after", "state", F.lit(None).cast("string"), "left"))
    fits = _settle(materialise(fits, "chunks"), "state", "left", F.coalesce(F.lag("left").over(order), F.lit(str(START))),
                   lambda wanted: _fit_forward("codes", "after", wanted, "state", "left"))
    traced = fits.select(F.col("conv").alias("_conv"), F.col("chunk").alias("_chunk"), F.split(_trace("codes", "after", "state", "last"), " ").alias("edits"))
    chunks = materialise(chunks.join(traced, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))).drop("_conv", "_chunk"), "edits")
    return Repair(_report(ordered, chunks).withColumnRenamed("conv", conv_col), _repaired(turns, chunks).withColumnsRenamed({"conv": conv_col, "role": role_col, "text": text_col}))


def _report(ordered: DataFrame, chunks: DataFrame) -> DataFrame:
    letters = lambda edits: F.translate(edits, "ijua", "IIRR")
    tail = F.element_at("edits", -1)
    audit = F.concat(F.array_join(F.zip_with("rows", F.slice("edits", 1, F.size("rows")), lambda r, e: F.concat(letters(e), F.repeat(F.lit("D"), (r["n"] - 1).cast("int")))), ""), letters(tail))
    # Copies of a row follow it with the same role, which is never legal.
    changes = F.filter("rows", lambda r, i: (i > 0) & ~F.concat(F.get("rows", i - 1)["initial"], r["initial"]).isin(*LEGAL))
    earlier = F.lag(F.element_at("rows", -1)["initial"]).over(Window.partitionBy("conv").orderBy("chunk"))
    seam = F.coalesce(~F.concat(earlier, F.element_at("rows", 1)["initial"]).isin(*LEGAL), F.lit(False)).cast("long")
    flawed = F.size(F.filter(F.zip_with("rows", F.slice("edits", 1, F.size("rows")), lambda r, e: (r["fault"] == "truncated") & ~e.endswith("D")), lambda x: x))
    parts = chunks.select("conv", "chunk", audit.alias("audit"), (F.size(changes) + seam).alias("illegal"), flawed.alias("flawed"))
    times = lambda letter: F.length("audit") - F.length(F.replace("audit", F.lit(letter)))
    cost = DELETE * times("D") + INSERT * times("I") + REROLE * times("R") + TRUNCATED * F.col("flawed")
    parts = parts.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"), F.sum(cost).alias("cost"), F.sort_array(F.collect_list(F.struct("chunk", "audit"))).alias("audit"))
    count = lambda fault: F.sum(F.when(F.col("fault") == fault, F.col("n")).otherwise(0))
    copies = F.col("n") - 1
    rows = ordered.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"), count("blank").alias("blank"),
        (count("duplicate") + F.sum(F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(copies))).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"), F.sum(copies).alias("copies"))
    rows = rows.withColumnRenamed("conv", "_conv").join(parts, F.col("_conv").eqNullSafe(F.col("conv")))
    return rows.select("conv", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("copies")).alias("illegal"), F.col("cost").cast("long").alias("cost"),
                       F.array_join(F.transform("audit", lambda a: a["audit"]), "").alias("audit"))


def _repaired(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    edits = chunks.select("conv", F.explode(F.zip_with("rows", F.slice("edits", 1, F.size("rows")), lambda r, e: F.struct(r.alias("row"), e.alias("edit")))).alias("e"))
    edits = edits.select("conv", "e.row.*", F.posexplode(F.split("e.edit", "")).alias("step", "edit")).where("edit NOT IN ('D', '')")
    tails = chunks.select("conv", F.element_at("rows", -1)["place"].alias("place"), F.posexplode(F.split(F.element_at("edits", -1), "")).alias("step", "edit")).where("edit != ''")
    role = F.when(F.col("edit").isin("i", "u"), "user").when(F.col("edit").isin("j", "a"), "assistant")
    inserted = edits.where("edit IN ('i', 'j')").select("conv", "place", "step", "edit").unionByName(tails.withColumn("step", F.col("step") + 100))
    inserted = inserted.select("conv", "place", "step", role.alias("role"), F.lit("").alias("text"))
    keys = ["conv", "turn", "role", "content"]
    texts = turns.withColumn("content", F.md5("text")).dropDuplicates(keys).select(*[F.col(k).alias(f"_{k}") for k in keys], "text")
    kept = edits.where("edit NOT IN ('i', 'j')").join(texts, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return kept.select("conv", "place", "step", F.coalesce(role, "role").alias("role"), "text").unionByName(inserted)


def digest_conversations(turns: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, joined by newlines.

    A digest reads its input in order, so each conversation passes through one task, as a
    sorted stream of which only the current batch is in memory.
    """
    kind = turns.schema[conv_col].dataType
    lines = turns.select(conv_col, "place", "step", F.concat(role_col, F.lit(":"), text_col).alias("line"))
    lines = lines.repartition(F.col(conv_col)).sortWithinPartitions(conv_col, "place", "step").select(conv_col, "line")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, sums = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        ids.append(current)
                        sums.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            column = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array(ids, column), pa.array(sums, pa.string())], [conv_col, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], column), pa.array([digest.hexdigest()], pa.string())], [conv_col, "sha256"])

    return lines.mapInArrow(digests, f"`{conv_col}` {kind.simpleString()}, sha256 string")
