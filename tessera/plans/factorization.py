"""Low-rank rating model (alternating least squares) and its recommendations.

The model is fitted on current ratings (the latest rating of each user for
each movie).  MLlib's ALS solves user and item factors block by block across
the cluster and checkpoints its iterations to the session's checkpoint
folder.  Ids are 64-bit while ALS takes 32-bit ids; ids that do not fit are
mapped to dense indexes with a distributed ``zipWithIndex``.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import checkpointed, top_per_group, with_titles
from tessera.plans.ratings import latest_per_pair
from tessera.sources import read_table, write_table
from tessera.storage import checkpoint_root, work_dir

INT_MAX = 2**31 - 1


def labels(spark: SparkSession, tables: str) -> DataFrame:
    """Current ratings with a rating: the training labels."""
    current = latest_per_pair(read_table(spark, tables, "ratings"))
    return current.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")


def _dense_index(df: DataFrame, col: str, name: str, path: str) -> DataFrame:
    """``(col, name)``: each distinct value of ``col`` numbered from 0, computed in parallel.

    Stored at ``path``: computed again, distinct values could come in another order.
    """
    distinct = df.select(col).distinct()
    indexed = distinct.rdd.map(lambda r: r[0]).zipWithIndex().toDF([col, name])
    return write_table(indexed.select(col, F.col(name).cast("int").alias(name)), f"{path}/{name}")


def with_int_ids(rated: DataFrame, path: str) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Ratings with ``uid``/``iid`` 32-bit ids, plus the id maps, stored under ``path``, when indexes were needed."""
    bounds = rated.agg(
        F.min("user_id").alias("u0"), F.max("user_id").alias("u1"), F.min("movie_id").alias("i0"), F.max("movie_id").alias("i1")
    ).first()
    users = items = None
    if bounds.u0 is not None and 0 <= bounds.u0 and bounds.u1 <= INT_MAX:
        out = rated.withColumn("uid", F.col("user_id").cast("int"))
    else:
        users = _dense_index(rated, "user_id", "uid", path)
        out = rated.join(users, "user_id")
    if bounds.i0 is not None and 0 <= bounds.i0 and bounds.i1 <= INT_MAX:
        out = out.withColumn("iid", F.col("movie_id").cast("int"))
    else:
        items = _dense_index(rated, "movie_id", "iid", path)
        out = out.join(items, "movie_id")
    return out, users, items


def fit(rated: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.08, seed: int = 7) -> ALSModel:
    """Fit ALS on ``(uid, iid, rating)``."""
    checkpoint_root(rated.sparkSession)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="uid",
        itemCol="iid",
        ratingCol="rating",
        coldStartStrategy="nan",
        nonnegative=False,
        checkpointInterval=4,
        seed=seed,
    )
    return als.fit(rated.withColumn("rating", F.col("rating").cast("float")))


def rating_factorization(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Fit the rating model, save it for scoring, and predict every current rating.

    Returns ``(user_id, movie_id, prediction)`` for each (user, movie) with a
    current rating.  The model is saved at ``model_path``.
    """
    model_path = model_path or work_dir(spark, "rating_model")
    rated, _, _ = with_int_ids(labels(spark, tables), work_dir(spark, "rating_ids"))
    rated = checkpointed(rated)
    model = fit(rated)
    model.write().save(model_path)
    scored = ALSModel.load(model_path).transform(rated)
    return scored.select("user_id", "movie_id", F.col("prediction").cast("double").alias("prediction"))


def factorized_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Top ``k`` movies each user has not rated, by predicted rating, with titles.

    Users are grouped by how many movies they rated; each group asks the
    model for ``k`` plus that many candidates (rounded up to a power of four),
    so after removing rated movies ``k`` remain whenever the catalog allows.
    The number of groups grows with the logarithm of the largest count, and
    MLlib scores each group's users against the items in blocks.
    """
    rated, users, items = with_int_ids(labels(spark, tables), work_dir(spark, "rating_ids"))
    rated = checkpointed(rated)
    model = fit(rated)
    per_user = rated.groupBy("uid").agg(F.count(F.lit(1)).alias("n_rated"))
    # Bucket b holds users with fewer than 4**b rated movies; few buckets, so few model calls.
    per_user = per_user.withColumn("bucket", F.ceil(F.log2(F.col("n_rated") + 1) / 2).cast("int"))
    buckets = sorted(r.bucket for r in per_user.select("bucket").distinct().collect())
    recs = None
    for b in buckets:
        subset = per_user.where(F.col("bucket") == b).select("uid")
        part = model.recommendForUserSubset(subset, k + 4**b)
        recs = part if recs is None else recs.unionByName(part)
    cand = recs.select("uid", F.inline("recommendations")).select(
        "uid", "iid", F.col("rating").cast("double").alias("predicted_rating")
    )
    unseen = cand.join(rated.select("uid", "iid"), ["uid", "iid"], "left_anti")
    ranked = top_per_group(unseen, ["uid"], [F.col("predicted_rating").desc(), F.col("iid")], n=k, rank_col="rank")
    if users is not None:
        ranked = ranked.join(users, "uid")
    else:
        ranked = ranked.withColumn("user_id", F.col("uid").cast("bigint"))
    if items is not None:
        ranked = ranked.join(items, "iid")
    else:
        ranked = ranked.withColumn("movie_id", F.col("iid").cast("bigint"))
    titled = with_titles(ranked, read_table(spark, tables, "movie_titles"), "movie_id")
    return titled.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "predicted_rating")


def rmse(df: DataFrame, pred: str, label: str) -> float:
    """Root mean squared error of ``pred`` against ``label``."""
    v = df.agg(F.avg((F.col(pred) - F.col(label)) ** 2).alias("mse")).first().mse
    return math.sqrt(v) if v is not None else float("nan")
