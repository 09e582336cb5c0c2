"""Document fingerprints by consistent weighted sampling.

A text's words are weighted by how often they occur. For each of a fingerprint's samples,
every word draws numbers from two gamma distributions and a uniform one, which depend on
the word and the sample only. They round the word's weight down to a random step and give
it a size; the smallest size among all words wins, and its word and step are kept. Two
texts keep the same with a chance that equals the generalised Jaccard similarity of their
word counts (the sum of the smaller counts over that of the larger ones). So the share of
equal samples estimates the similarity, with a standard error of 0.1 at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.decontamination import words

#: Samples of a fingerprint; the standard error is at most one half over the root of this.
SAMPLES = 25
KEPT = (1 << 24) - 1


def _uniform(bits: Column, part: int) -> Column:
    """One of three parts of the bits as a number between 0 and 1, ends excluded."""
    return (F.shiftrightunsigned(bits, 21 * part).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / float(1 << 21)


def _sample(k: int) -> Column:
    """A word's size in sample ``k``, followed by 24 bits for the word and its step."""
    one, two = F.xxhash64("word", F.lit(2 * k)), F.xxhash64("word", F.lit(2 * k + 1))
    r = -F.log(_uniform(one, 0) * _uniform(one, 1))
    c = -F.log(_uniform(two, 0) * _uniform(two, 1))
    shift = _uniform(one, 2)
    step = F.floor(F.col("weight") / r + shift)
    size = F.log(c) - r * (step - shift + 1)
    return F.shiftleft(((size + 64) * float(1 << 32)).cast("long"), 24).bitwiseOR(F.xxhash64("word", step).bitwiseAND(F.lit(KEPT)))


def fingerprints(texts: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """``keys`` and the fingerprint of each text: an array of integers.

    Equal texts have equal fingerprints; NULL, empty and wordless texts an empty one. Rows
    with equal keys count as one text, so keys tell texts apart.
    """
    hashes = texts.select(*keys, F.sort_array(F.transform(words(F.lower(text_col)), lambda w: F.xxhash64(w))).alias("_all"))
    starts = F.filter(F.transform("_all", lambda h, i: F.when((i == 0) | (h != F.get("_all", i - 1)), i)), lambda i: i.isNotNull())
    counted = hashes.withColumn("_first", starts)
    count = lambda at, i: F.coalesce(F.get("_first", i + 1), F.size("_all")) - at
    counted = counted.select(*keys, F.explode_outer(F.transform("_first", lambda at, i: F.struct(F.get("_all", at).alias("word"), count(at, i).alias("n")))).alias("_w"))
    counted = counted.select(*keys, F.col("_w.word").alias("word"), F.log(F.col("_w.n")).alias("weight"))
    best = counted.groupBy(*keys).agg(*[F.min(_sample(k)).alias(f"_{k}") for k in range(SAMPLES)])
    kept = F.array(*[F.col(f"_{k}").bitwiseAND(F.lit(KEPT)).cast("int") for k in range(SAMPLES)])
    return best.select(*keys, F.when(F.col("_0").isNotNull(), kept).otherwise(F.array().cast("array<int>")).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of the samples in which two fingerprints agree; 1 if both are empty."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(equal / SAMPLES)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")
