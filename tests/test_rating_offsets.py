"""Fair ratings against a dense solve, and predictions of held-out ratings."""

import os
import random

import numpy as np
import pytest

from tessera.plans import rating_offsets
from tessera.plans.factorization import with_int_ids

RATINGS = "user_id BIGINT, movie_id BIGINT, rating INT, rated_at BIGINT"


def _ratings(seed=1):
    """Made-up ratings, with repeated rows, re-ratings, missing values, and ids beyond 32 bits."""
    rng = random.Random(seed)
    rows = [(u + 2**40 * (u % 2), rng.randint(1, 12), rng.randint(1, 5), rng.randint(1, 99)) for u in range(40) for _ in range(rng.randint(1, 9))]
    return [*rows, rows[0], (1, 77, None, 5), (900, 50, 4, 1)]


def _current(rows):
    found = {}
    for user, movie, rating, at in rows:
        best = found.get((user, movie))
        if best is None or (at, rating is not None, rating or 0) > (best[1], best[0] is not None, best[0] or 0):
            found[user, movie] = (rating, at)
    return {pair: r for pair, r in found.items() if r[0] is not None}


def test_fair_ratings_match_a_dense_solve(spark, tables):
    folder, write = tables
    write("ratings", _ratings(), RATINGS)
    write("movie_titles", [(1, "One (1999)"), (1, "ONE (1999)")], "movie_id BIGINT, title STRING")
    pairs = _current(_ratings())
    users, movies = sorted({u for u, _ in pairs}), sorted({m for _, m in pairs})
    design = np.zeros((len(pairs), len(users) + len(movies)))
    for row, (user, movie) in enumerate(pairs):
        design[row, users.index(user)] = design[row, len(users) + movies.index(movie)] = 1
    values = np.array([r for r, _ in pairs.values()], float)
    solved = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (values - values.mean()))
    expected = dict(zip(movies, values.mean() + solved[len(users) :]))
    got = {r.movie_id: r for r in rating_offsets.movie_fair_ratings(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[m].fair_rating / expected[m] - 1) for m in got) < 1e-3
    assert got[1].title == "ONE (1999)" and got[2].title is None


def test_held_out_ratings_change_no_prediction(spark, tables, tmp_path):
    folder, write = tables
    write("ratings", _ratings(), RATINGS)
    first = {(r.user_id, r.movie_id): r for r in rating_offsets.rating_holdout_check(spark, folder).collect()}
    last = {}
    for (user, movie), (_, at) in _current(_ratings()).items():
        last.setdefault(user, []).append((at, movie))
    assert first.keys() == {(user, max(rows)[1]) for user, rows in last.items() if len(rows) > 1}
    others = [(u, m, 6 - r if (u, m) in first and r else r, at) for u, m, r, at in _ratings()]
    spark.createDataFrame(others, RATINGS).coalesce(1).write.parquet(f"{tmp_path}/other/ratings.parquet")
    second = {(r.user_id, r.movie_id): r for r in rating_offsets.rating_holdout_check(spark, f"{tmp_path}/other").collect()}
    assert {k: r.prediction for k, r in second.items()} == pytest.approx({k: r.prediction for k, r in first.items()})


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_predictions_beat_the_mean_of_the_movie(spark, data_dir, scale):
    rows = rating_offsets.rating_holdout_check(spark, os.path.join(data_dir, scale)).toPandas()
    assert np.isfinite(rows.prediction).all()
    assert ((rows.prediction - rows.rating) ** 2).mean() <= ((rows.movie_mean - rows.rating) ** 2).mean()


def test_large_ids_keep_their_numbers(spark, tmp_path):
    rated = spark.createDataFrame([(2**40 + i, i, 1) for i in range(50)], "user_id BIGINT, movie_id BIGINT, rating INT")
    numbered, users, movies = with_int_ids(rated, str(tmp_path / "ids"))
    assert movies is None
    ids = {r.user_id: r.uid for r in users.collect()}
    assert sorted(ids.values()) == list(range(50))
    assert {r.user_id: r.uid for r in numbered.collect()} == ids
