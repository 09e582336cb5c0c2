"""Score documents for toxicity with a weighted lexicon.

The lexicon is learned from labelled documents: whole words, and beginnings of words
shared by many inflected forms, that are far more frequent in toxic than in clean texts.
Texts are folded first (case, look-alike letters of other alphabets, digits written for
letters), so disguised spellings match too. One Aho-Corasick pass finds all entries;
those inside an exception phrase don't count. The summed weights are taken per character,
as any long text has some entries by chance, and turned into a probability by a logistic
curve fitted on the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import materialise, read

# Letters of other alphabets that look like Latin ones, and signs written for letters.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁɡαεικνορτυχ", "abeikmhopctyxsjdgaeiknoptux"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOKALIKES | SUBSTITUTES)
# Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser rule")

WORD = regex.compile(r"\w+")
PREFIXES = (4, 5, 6)
# Added to each text's length, so that one entry in a few words doesn't outweigh all else.
SHORT = 400


def fold(text: str) -> str:
    """Lower case with look-alikes and digits read as the letters they stand for."""
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """Weights of words and of word beginnings (written with a final ``*``), and the curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        entries = {}
        for term, weight in self.weights.items():
            entries.setdefault(term.rstrip("*"), [0.0, 0.0])[term.endswith("*")] = weight
        for phrase in self.exceptions:
            entries[fold(phrase)] = None
        for text, weight in entries.items():
            found.add_word(text, (len(text), weight))
        found.make_automaton()
        return found


def abuse(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the lexicon's entries in ``text`` for each 100 characters.

    Each word counts once, with its heaviest entry. 0 for NULL, for an empty text and
    for one without entries.
    """
    folded = fold(text or "")
    words: dict[int, float] = {}
    spared = []
    for last, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = last + 1 - length
        if start and folded[start - 1].isalnum():
            continue
        whole = last + 1 == len(folded) or not folded[last + 1].isalnum()
        if weight is None:
            spared.append((start, last + 1))
        else:
            words[start] = max(words.get(start, 0.0), weight[1], weight[0] if whole else 0.0)
    total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in spared))
    return 100 * total / (SHORT + len(folded))


def _terms(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        found = []
        for text in batch:
            words = set(WORD.findall(fold(text or "")))
            found.append([*words, *{w[:n] + "*" for w in words for n in PREFIXES if len(w) > n}])
        yield pd.Series(found)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, sample: int = 12_000, entries: int = 5_000, least: int = 4, ratio: float = 12.0,
) -> Lexicon:
    """Lexicon and curve learned from the texts of at most ``sample`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). The sample takes
    the smallest seeded hashes of the id. An entry occurs in at least ``least`` toxic
    texts and ``ratio`` times as often in toxic as in clean ones; the ``entries`` most
    frequent ones are kept. Rows without label or text are left out. Without any toxic
    text the lexicon is empty and every score is low.
    """
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(6)), "doc_id").limit(sample)
    rows = docs.select("doc_id", F.col("text").alias("_text")).where("_text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = materialise(rows.select("_text", "_label"), "labelled")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0))).first()
    clean = total - toxic
    terms = F.pandas_udf(_terms, "array<string>")
    share = lambda n, of: (n + 0.5) / (of + 1.0)
    in_toxic, in_clean = F.col("n_toxic"), F.col("n") - F.col("n_toxic")
    odds = F.log(share(in_toxic, toxic) / share(in_clean, clean))
    counts = rows.select("_label", F.explode(terms("_text")).alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("_label").alias("n_toxic"))
    best = counts.select("term", "n_toxic", odds.alias("weight")).where((F.col("n_toxic") >= least) & (F.col("weight") >= math.log(ratio)))
    lexicon = Lexicon({r["term"]: r["weight"] for r in best.orderBy(F.desc("n_toxic"), "term").limit(entries).collect()})
    if toxic and clean:
        points = rows.select("_label", abuse_of(F.col("_text"), lexicon).alias("x")).toPandas()
        lexicon.slope, lexicon.offset = _curve(points["x"].to_numpy(), points["_label"].to_numpy())
    return lexicon


def _curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    rows, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-rows @ beta))
        slope = rows.T @ (y - p) - 0.01 * beta
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def abuse_of(text: Column, lexicon: Lexicon) -> Column:
    """Normalised weight of the lexicon's entries for a text column."""

    @F.pandas_udf("double")
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in texts:
            yield pd.Series([abuse(t, automaton) for t in batch], dtype="float64")

    return batches(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability, 0 to 1, that a text is toxic; NULL and empty texts get the lowest."""
    return 1 / (1 + F.exp(-(F.lit(lexicon.offset) + F.lit(lexicon.slope) * abuse_of(text, lexicon))))


def held_out() -> Column:
    """True for the quarter of documents that are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _learned(docs: DataFrame, labels: DataFrame) -> Lexicon:
    return learn_lexicon(docs, labels.where(~held_out()))


def score_toxicity(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from the labels not held out."""
    docs = read(spark, tables, "documents")
    score = toxicity(F.col("text"), _learned(docs, read(spark, tables, "labels")))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return docs.where(toxicity(F.col("text"), _learned(docs, labels)) < threshold)
