"""Score documents for quality by pairwise ranking.

A Bradley-Terry model gives each document a strength that is linear in features of its
text; the chance that one document is preferred to another is the logistic function of
the difference. It is fitted on pairs of a good and a bad labelled document. The threshold
is the quantile of the labelled documents' strengths that leaves out as many as are labelled bad.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import materialise, read, scratch

BYTES = np.arange(256)
KINDS = np.stack([
    (BYTES >= 65) & (BYTES <= 90), (BYTES >= 48) & (BYTES <= 57), np.isin(BYTES, list(b".,;:")), np.isin(BYTES, list(b"!?")),
    np.isin(BYTES, list(b"#$%&*+/<=>@\\^_`{|}~[]()")), BYTES == 10, (BYTES == 32) | (BYTES == 9), BYTES >= 128]).astype(float)
N_FEATURES = len(KINDS) + 6
CUTS = 8
#: Documents that are paired with one another.
GROUP = 4096
#: The score at which a document counts as good.
THRESHOLD = 0.3


def features(text: str | None) -> list[float]:
    """Numbers that describe a text; those of an empty text for NULL."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    lines = [x for x in raw.split(b"\n") if x]
    shares = KINDS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / size
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    return [*shares.tolist(), math.log1p(len(words)), len(set(words)) / n ** 0.9, float(lengths.mean()), float(lengths.max()), repeats, len(set(lines)) / max(1, len(lines))]


@dataclass
class Ranking:
    """Cuts of each feature, a weight for each piece between cuts, and the threshold."""

    cuts: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def pieces(self, rows: np.ndarray) -> np.ndarray:
        """1 for each cut that a feature exceeds."""
        return (rows[:, :, None] > self.cuts[None]).reshape(len(rows), -1).astype(float)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return self.pieces(rows) @ self.weights


def _described(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([features(t) for t in batch])

    return batches(text)


def _groups(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Rows of about ``GROUP`` documents each, good and bad ones: ``key``, ``good`` and their features ``x``, end to end.

    Documents with the rarer label go to several groups if there are too few for all.
    """
    groups = max(1, (n_good + n_bad) // GROUP)
    copies = min(groups, math.ceil(32 * groups / min(n_good, n_bad)))
    times = F.when(F.col("good") == (n_good <= n_bad), copies).otherwise(1)
    spread = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    key = F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)).alias("key")
    return spread.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("doc_id", "good", "x"))).alias("members")).select(
        "key", F.col("members.good").alias("good"), F.flatten("members.x").alias("x"))


def _slope(groups: DataFrame, ranking: Ranking, rounds: int, seed: int) -> np.ndarray:
    """Slope and curvature of the likelihood, summed over pairs from all ``groups``, and the number of pairs."""
    size = len(ranking.weights)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + size * size + 1)
        for key, good, x in (row for batch in batches for row in zip(batch["key"], batch["good"], batch["x"])):
            good, pieces, random = np.array(good, bool), ranking.pieces(np.array(x).reshape(-1, N_FEATURES)), np.random.default_rng([seed, key])
            sides = np.flatnonzero(good), np.flatnonzero(~good)
            if min(map(len, sides)):
                for _ in range(rounds):
                    better, worse = (np.resize(random.permutation(side), max(map(len, sides))) for side in sides)
                    gaps = pieces[better] - pieces[worse]
                    lost = 1 / (1 + np.exp(np.clip(gaps @ ranking.weights, -30, 30)))
                    total += np.concatenate([gaps.T @ lost, ((gaps * (lost * (1 - lost))[:, None]).T @ gaps).ravel(), [len(gaps)]])
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    found = groups.mapInPandas(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()


def learn_ranking(docs: DataFrame, labels: DataFrame, pairs: int = 60_000, seed: int = 9) -> Ranking:
    """Ranking learned from all labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). Every document
    is in at least one pair, and in more where there would be fewer than ``pairs``. If either
    label is missing, all documents are equally strong.
    """
    chosen = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    size = N_FEATURES * CUTS
    with scratch(docs.sparkSession, "ranking") as folder:
        rows = materialise(docs.select("doc_id", _described(F.col("text")).alias("x")).join(chosen, "doc_id"), "features", folder)
        shares = {False: np.linspace(0.1, 0.9, CUTS // 2).tolist(), True: [0.01, 0.1, 0.9, 0.99]}
        spread = lambda i, good: F.percentile_approx(F.when(F.col("good") == good, F.col("x")[i]), shares[good], 10_000)
        found = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *[spread(i, good) for i in range(N_FEATURES) for good in shares]).first()
        n_good, n_bad, cuts = found[0], found[1], found[2:]
        if not n_good or not n_bad:
            return Ranking(np.zeros((N_FEATURES, CUTS)), np.zeros(size))
        ranking = Ranking(np.sort(np.array(cuts, float).reshape(N_FEATURES, CUTS), axis=1), np.zeros(size))
        groups = materialise(_groups(rows, n_good, n_bad), "groups", folder)
        for _ in range(12):
            sums = _slope(groups, ranking, math.ceil(pairs / (n_good + n_bad)), seed)
            ridge = 0.001 * sums[-1] / 100 * np.eye(size)
            step = np.linalg.solve(sums[size:-1].reshape(size, size) + ridge, sums[:size] - ridge @ ranking.weights)
            ranking.weights = ranking.weights + step
            if np.abs(step).max() < 1e-6:
                break

        @F.pandas_udf("double")
        def strength(x: pd.Series) -> pd.Series:
            return pd.Series(ranking.strength(np.array(x.tolist()).reshape(-1, N_FEATURES)))

        # Halfway between the strongest document left out and the next.
        share, one = n_bad / (n_good + n_bad), 1 / (n_good + n_bad)
        ranking.threshold = float(np.mean(rows.agg(F.percentile_approx(strength("x"), [share, min(1.0, share + one)], 100_000)).first()[0]))
    return ranking


def quality(text: Column, ranking: Ranking) -> Column:
    """Quality of a text column, 0 to 1; the ranking's threshold lies at 0.3."""

    @F.pandas_udf("double")
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            above = ranking.strength(np.array([features(t) for t in batch]).reshape(-1, N_FEATURES)) - ranking.threshold
            yield pd.Series(1 / (1 + np.exp(-np.clip(above, -30, 30)) * (1 / THRESHOLD - 1)))

    return batches(text)


def held_out() -> Column:
    """True for the fifth of documents that are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, with a ranking learned from the labels not held out."""
    docs = read(spark, tables, "documents")
    ranking = learn_ranking(docs, read(spark, tables, "labels").where(~held_out()))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality(F.col("text"), ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
