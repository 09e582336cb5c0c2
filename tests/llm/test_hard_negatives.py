"""Hard negatives against a search through all rows."""

import numpy as np
from pyspark.sql import functions as F

from lotlens.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, id string, shard int"
OUT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, is_anchor):
    """Rows as the operator returns them, by scoring every pair."""
    rows = sorted(r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]))
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = []
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(fits[:5])]
    return sorted(tuple(map(int, r)) for r in out)


def clustered(rng, n, dims=8):
    """Vectors around a few centres, with ties among them."""
    centres = rng.normal(size=(6, dims))
    vectors = centres[rng.integers(6, size=n)] + rng.normal(size=(n, dims)) / 8
    vectors[n // 2:n // 2 + 20] = vectors[0]
    return [(i, (v / np.linalg.norm(v)).tolist(), int(rng.integers(3)), "", 0) for i, v in enumerate(vectors)]


def test_all_hard_negatives_are_found(spark):
    rows = clustered(np.random.default_rng(3), 900)
    table = spark.createDataFrame(rows, SCHEMA)
    for shard_rows in (200, 5000):
        found = h.mine_hard_negatives(table, F.col("vec_id") % 25 == 0, shard_rows=shard_rows, sample=300)
        assert found.columns == OUT and sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 25 == 0)


def test_odd_rows(spark):
    rows = clustered(np.random.default_rng(4), 60)
    odd = [(60, None, 1, "", 0), (61, [float("nan")] * 8, 1, "", 0), (62, [None] * 8, 1, "", 0), (63, [float("inf")] * 8, 1, "", 0), (64, [1.0] * 8, None, "", 0), (65, [], 1, "", 0)]
    table = spark.createDataFrame(rows + odd + rows[:9] + [(None, [1.0] * 8, 1, "", 0)], SCHEMA)
    found = h.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 5 == 0)
    assert h.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert h.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_the_search_ends_early_and_bounds_hold():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * np.array([r[1] for r in clustered(rng, 4000)]))
    books = [h.learn_codes(half) for half in h._halves(vectors)]
    shard = h.build_shard(np.arange(4000), np.zeros(4000, int), vectors, books)
    query = vectors[7]
    bounds = [codes @ half[0] + radii * np.linalg.norm(half) for half, codes, radii in zip(h._halves(query[None]), books, shard.radii)]
    visited = list(h.visit_cells(*bounds))
    assert sorted(c for _, c in visited) == list(range(h.CODES ** 2)) and [b for b, _ in visited] == sorted((b for b, _ in visited), reverse=True)
    scores = shard.vectors @ query
    for bound, cell in visited:
        assert (scores[shard.starts[cell]:shard.starts[cell + 1]] <= bound + h.SLACK).all()
    fifth = np.sort(scores)[-5]
    assert sum(b >= fifth for b, _ in visited) < len(visited) / 2
