"""Group near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint bit is set if it is set in over half the hashes of the document's word
shingles. Two fingerprints that differ in at most 3 bits differ in at most one bit of
either their lower or their middle 31 bits. The perfect Hamming code of 31 bits covers
every value within radius 1: each half of a fingerprint has one home anchor (code word)
at distance 1 or less, and a partner's half lies within 1 + 1 of that anchor. So every
fingerprint is copied to all anchors within distance 2 of each half (16 at most), and
compared there with the fingerprints at home. With 2^26 anchors a half, few unrelated
fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import identity, materialise, read
from lotlens.llm.components import components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
HALF = 31
#: For each possible value of the four kinds of byte: its bits, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) > shingle:
        starts = np.concatenate(([0], ends[:-shingle] + 1)).tolist()
        ends = ends[shingle - 1:].tolist()
    else:
        starts, ends = [0], [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends)]), np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(hashes[:, 7 - k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash column of a text column."""

    @F.pandas_udf("long")
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return batches(text.cast("binary"))


def _syndrome(half: Column) -> Column:
    """0 for a code word, else the place (from 1) of the bit that makes it one."""
    places = range(1, HALF + 1)
    masks = [sum(1 << (p - 1) for p in places if p >> k & 1) for k in range(5)]
    parts = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(1)), k) for k, m in enumerate(masks)]
    return sum(parts[1:], parts[0])


def _flips() -> list[list[int]]:
    """By syndrome: the bits to flip to reach each code word within distance 2."""
    bit = lambda p: 1 << (p - 1)
    pairs = lambda s: [bit(p) | bit(p ^ s) for p in range(1, HALF + 1) if p < p ^ s]
    return [[0], *([bit(s), *pairs(s)] for s in range(1, HALF + 1))]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of ``print`` that differ in ``max_bits`` or fewer."""
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors of radius 1 on two halves find up to 3 differing bits")
    mask = F.lit((1 << HALF) - 1)
    halves = prints.select("print").distinct().select("print", F.posexplode(F.array(
        F.col("print").bitwiseAND(mask), F.shiftrightunsigned("print", HALF).bitwiseAND(mask))).alias("side", "half"))
    halves = materialise(halves.withColumn("syndrome", _syndrome(F.col("half"))), "halves")
    flips = F.lit(_flips())
    at = lambda flip: F.col("half").bitwiseXOR(flip.cast("long"))
    home = halves.select("side", F.col("print").alias("a"), at(F.element_at(F.element_at(flips, F.col("syndrome") + 1), 1)).alias("anchor"))
    copies = halves.select("side", F.col("print").alias("b"), "half", F.explode(F.element_at(flips, F.col("syndrome") + 1)).alias("flip"))
    copies = copies.select("side", "b", at(F.col("flip")).alias("anchor"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return home.join(copies.hint("merge"), ["side", "anchor"]).where((F.col("a") != F.col("b")) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS, keep_identity: bool = False
) -> DataFrame:
    """One row per document: ``id_col``, print (signed 64 bits), component_id.

    ``component_id`` is the smallest id reachable over links, the document's own
    included (NULL only if no linked document has an id). Texts without words, NULL or
    empty, share fingerprint 0, which links like any other. Repeated rows each get a row.
    ``keep_identity`` adds doc, which tells documents with equal ids apart, and root, which
    does so for groups.
    """
    names = ["id", "print"] + ["doc"] * keep_identity
    prints = materialise(docs.select(
        F.col(id_col).alias("id"), identity(id_col, text_col).alias("doc"), fingerprints(F.col(text_col), shingle).alias("print")).select(*names), "prints")
    roots = components(links(prints, max_bits))
    by_print = prints.groupBy("print").agg(F.min("id").alias("first")).join(roots.hint("merge"), F.col("print") == F.col("node"), "left")
    by_print = by_print.select("print", "first", F.coalesce("root", "print").alias("root"))
    by_root = by_print.groupBy("root").agg(F.min("first").alias("component_id"))
    named = by_print.join(by_root.hint("merge"), "root").select("print", "component_id", "root")
    return prints.join(named.hint("merge"), "print").select(
        F.col("id").alias(id_col), "print", "component_id", *(["doc", "root"] if keep_identity else []))


def group_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = group_near_duplicates(read(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Where rows repeat that id, or no row of a group has one, the row with the smallest
    text hash stays, once.
    """
    found = group_near_duplicates(docs, keep_identity=True)
    first = found.groupBy("root").agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("doc"))).alias("keep")).select("keep")
    kept = docs.join(first.hint("merge"), identity("doc_id", "text") == first["keep"], "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
