"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import vector_search
from tessera.llm.vector_search import nearest

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, vector STRING, rank INT"


def _brute(rows, asked, k):
    usable = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array([i for i, _ in usable])
    points = np.array([v for _, v in usable], np.float32).astype(float)
    for at in np.flatnonzero([asked(i) for i in ids]):
        away = np.sqrt(((points - points[at]) ** 2).sum(1))
        order = [o for o in np.lexsort((ids, away)) if ids[o] != ids[at]][:k]
        for rank, other in enumerate(order, 1):
            yield int(ids[at]), rank, int(ids[other]), round(float(away[other]), 9)


def _clusters(rng, n, dims=6):
    centres = rng.normal(size=(12, dims)) * 8
    return (centres[rng.integers(12, size=n)] + rng.normal(size=(n, dims))).astype(np.float32)


def _rows(n=900):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(_clusters(rng, n))]
    # A third of the rows are copies of one vector.
    rows += [(n + i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], "x", 1) for i in range(n // 2)]
    bad = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf"), 1.0, 1.0, 1.0, 1.0, 1.0]]
    return rows + [(5000 + 10 * i, v, "x", 1) for i, v in enumerate(bad)] + [rows[0], (None, [1.0] * 6, "x", 1)]


def _got(df):
    return sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in df.collect())


def test_factor_one_is_exact_over_many_cells(spark, monkeypatch):
    for name, value in {"SHARD_ROWS": 90, "LEAF_ROWS": 8, "QUERY_ROWS": 7}.items():
        monkeypatch.setattr(vector_search, name, value)
    vectors = spark.createDataFrame(_rows(), VECTORS)
    got = _got(nearest(vectors, F.col("id") % 10 == 0, k=5, factor=1.0))
    assert got == sorted(_brute(_rows(), lambda i: i % 10 == 0, 5))


def test_relaxed_search_finds_nine_of_ten(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    got = {r[:1] + r[2:3] for r in _got(nearest(spark.createDataFrame(_rows(), VECTORS), F.col("id") % 10 == 0))}
    true = {r[:1] + r[2:3] for r in _brute(_rows(), lambda i: i % 10 == 0, 10)}
    assert len(got & true) >= 0.9 * len(true)


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 1.0], "x", 1), (1, [1.0], "x", 1), (2, None, "x", 1)], VECTORS)
    assert _got(nearest(vectors, F.col("id") == 0)) == [(0, 1, 1, 1.0)]
    assert nearest(vectors.limit(0), F.col("id") == 0).count() == 0
    assert nearest(vectors.where("vec_id = 0"), F.col("id") == 0).count() == 0
