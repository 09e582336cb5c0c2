"""Mine hard negatives: rows of another label almost as close to an anchor as its positives.

Rows are searched through an inverted multi-index. Each half of the vectors has its own
codebook, and a row lies in the cell of its two nearest codes. For an anchor, a code's half
score plus the code's radius bounds what any half vector near it can score, and the sum of
two such bounds holds for a cell. A heap yields the cells by falling bound. The search ends
once no further cell can change any of the score windows asked for, so results are exact.

The index is kept in shards of a bounded size, one row each. Anchors are searched for in
blocks of a bounded size, each in one pass over the shards; what the shards find is merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.common import fresh_folder, materialise

CODES = 16
SAMPLE = 20_000
SHARD_ROWS = 1 << 15
BLOCK_ANCHORS = 20_000
#: Cells scored at once.
STRIDE = 32
#: Allowance for rounding in the bounds, in units of the score.
SLACK = 1e-3
FOUND = "anchor long, positive long, positive_score long, id long, score long"


class Shard(NamedTuple):
    """Rows of one shard by cell: ``starts`` has each cell's first row, ``radii`` are by half and code."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    radii: np.ndarray


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] - 2 * points @ codes.T + (codes ** 2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


def learn_codes(points: np.ndarray, codes: int = CODES, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means, from evenly spaced first ones."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def build_shard(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> Shard:
    nearest, radii = [], []
    for half, codes in zip(_halves(vectors), books):
        distances = _distances(half, codes)
        nearest.append(distances.argmin(1))
        reach = np.zeros(len(codes))
        np.maximum.at(reach, nearest[-1], distances.min(1))
        radii.append(reach)
    cells = nearest[0] * len(books[1]) + nearest[1]
    order = np.argsort(cells, kind="stable")
    starts = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1))
    return Shard(ids[order], labels[order], vectors[order], starts, np.array(radii))


def visit_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """Bound and number of every cell by falling bound, given the codes' bounds in each half."""
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    first, second, width = first.tolist(), second.tolist(), len(second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i] * width + b[j]
        # A cell is reached along its row only, and each row's first cell from the row before.
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def search_shard(
    shard: Shard, books: list[np.ndarray], anchor: int, label: int, vector: np.ndarray, same: bool, windows: list[tuple[float, float]], most: int
) -> list[list[tuple[int, int]]]:
    """For each window of scores (ends included) the ``most`` best rows: score and id.

    Rows have the anchor's label if ``same``, else another; the anchor itself is left out.
    """
    bounds = [codes @ half[0] + radii * np.sqrt((half[0] ** 2).sum()) for half, codes, radii in zip(_halves(vector[None]), books, shard.radii)]
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    least = lambda: min((-hits[-1][0] if len(hits) == most else low for hits, (low, high) in zip(found, windows) if low <= high), default=np.inf)
    cells = visit_cells(*bounds)
    for bound, cell in cells:
        if bound + SLACK < least():
            break
        run = [cell, *(c for _, c in zip(range(STRIDE - 1), (c for _, c in cells)))]
        rows = np.concatenate([np.arange(shard.starts[c], shard.starts[c + 1]) for c in run])
        rows = rows[((shard.labels[rows] == label) == same) & (shard.ids[rows] != anchor)]
        scores = shard.vectors[rows] @ vector
        for k, (low, high) in enumerate(windows):
            floor = max(low, -found[k][-1][0]) if len(found[k]) == most else low
            hits = np.flatnonzero((scores >= floor) & (scores <= high))
            if len(hits):
                hits = hits[np.lexsort((shard.ids[rows[hits]], -scores[hits]))[:most]]
                found[k] = sorted([*found[k], *zip((-scores[hits]).astype(int).tolist(), shard.ids[rows[hits]].tolist())])[:most]
    return [[(-score, row) for score, row in hits] for hits in found]


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def build_index(vectors: DataFrame, books: list[np.ndarray], shards: int) -> DataFrame:
    """One row per shard with its arrays as bytes."""
    names = Shard._fields

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        shard = build_shard(rows["id"].to_numpy(), rows["label"].to_numpy(), _stack(rows["vector"]), books)
        return pd.DataFrame([[a.tobytes() for a in shard]], columns=list(names))

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    return materialise(dealt.groupBy("shard").applyInPandas(pack, ", ".join(f"{n} binary" for n in names)), "index")


def _search(index: DataFrame, anchors: DataFrame, n_anchors: int, books: list[np.ndarray], same: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and each of its ``windows`` (positive, positive_score, low, high)."""
    folder = fresh_folder(index.sparkSession, "found")
    blocks = n_anchors // BLOCK_ANCHORS + 1
    for block in range(blocks):
        asked = anchors.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == block).toPandas()

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for packed in (row for batch in batches for row in batch.itertuples(index=False)):
                ids, labels, vectors, starts, radii = packed
                ids = np.frombuffer(ids, np.int64)
                shard = Shard(ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors).reshape(len(ids), -1), np.frombuffer(starts, np.int64), np.frombuffer(radii).reshape(2, -1))
                out = []
                for anchor in asked.itertuples(index=False):
                    windows = [(w["low"], w["high"]) for w in anchor.windows]
                    hits = search_shard(shard, books, anchor.id, anchor.label, np.array(anchor.vector, float), same, windows, most)
                    out += [(anchor.id, w["positive"], w["positive_score"], row, score) for w, rows in zip(anchor.windows, hits) for score, row in rows]
                yield pd.DataFrame(out, columns=["anchor", "positive", "positive_score", "id", "score"])

        index.mapInPandas(search, FOUND).write.parquet(f"{folder}/block={block}")
    found = index.sparkSession.read.schema(FOUND).parquet(folder)
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256, sample: int = SAMPLE, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    Scores are inner products of the vectors' components times ``scale``, rounded down;
    ties go to the smaller id. An anchor's positives are the ``positives`` best other rows of
    its label, and a positive's negatives the ``negatives`` best rows of another label that
    score at least ``least_percent`` of the positive's score and at most as much.

    Rows with a NULL id, label, vector or component, or with one that isn't finite, take no
    part. Of several rows with one id the least by label and vector counts. Vectors have one
    length, and scaled components less than 2 to the 22nd, so that scores are exact. The
    codebooks are learned from ``sample`` rows; every row is in the index. An empty table
    has no rows.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    used = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 1))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    used = used.select(F.col(id_col).cast("long").alias("id"), is_anchor.alias("is_anchor"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    vectors = materialise(used.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor")).select("id", "is_anchor", "row.*"), "vectors")
    counts = vectors.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not counts.n:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    drawn = _stack(vectors.orderBy(F.xxhash64("id")).limit(sample).select("vector").toPandas()["vector"])
    books = [learn_codes(half) for half in _halves(drawn)]
    index = build_index(vectors.drop("is_anchor"), books, counts.n // shard_rows + 1)

    anchors = vectors.where("is_anchor").drop("is_anchor")
    window = lambda positive, score, low, high: F.struct(
        positive.cast("long").alias("positive"), score.cast("long").alias("positive_score"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    anywhere = F.array(window(F.lit(None), F.lit(None), F.lit(float("-inf")), F.lit(float("inf"))))
    near = _search(index, anchors.withColumn("windows", anywhere), counts.anchors, books, True, positives)
    low = F.ceil(F.col("score") * least_percent / 100)
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window(F.col("id"), F.col("score"), low, F.col("score"))).alias("windows"))
    found = _search(index, anchors.join(windows, "id"), counts.anchors, books, False, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).select(names)
