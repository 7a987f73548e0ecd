"""How generous users are and how good movies are, apart from each other, and a test of rating predictions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import with_titles
from tessera.plans.factorization import fit, labels, with_int_ids
from tessera.plans.ratings import latest_per_pair
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

SHRINK = 5.0
# Largest error of an offset.
PRECISION = 5e-4
# The factors explain little beyond the offsets, so they are held back more than those of whole ratings.
FACTOR_SHRINK = 0.2


def offsets(rated: DataFrame, path: str, shrink: float = SHRINK, precision: float = PRECISION) -> tuple[float, DataFrame, DataFrame]:
    """The mean rating, ``(user_id, user_offset)`` and ``(movie_id, movie_offset)``.

    ``rated (user_id, movie_id, rating)`` is a stored table.  The offsets minimise the
    squared error of mean plus both offsets, plus ``shrink`` times their
    squares, so few ratings move an offset little.

    Movies and users are solved in turn, each from the other's offsets.  A change shrinks with every
    round at least by ``n / (shrink + n)`` for the largest number of ratings of
    a user, and likewise of a movie.  That bounds the error left, and rounds
    go on until it is below ``precision``.
    """
    counts = [rated.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0 for key in ("user_id", "movie_id")]
    kept = counts[0] / (shrink + counts[0]) * counts[1] / (shrink + counts[1])
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0

    def solved(key: str, other: DataFrame, name: str) -> DataFrame:
        rest = F.col("rating") - F.lit(mean) - F.col("offset")
        known = other.toDF(other.columns[0], "offset")
        return rated.join(known, other.columns[0]).groupBy(key).agg((F.sum(rest) / (F.count(F.lit(1)) + F.lit(shrink))).alias(name))

    users = write_table(rated.select("user_id").distinct().withColumn("user_offset", F.lit(0.0)), f"{path}/round=0")
    turn = 0
    while True:
        turn += 1
        seen = Observation(f"offsets-{uuid.uuid4().hex[:8]}")
        found = solved("user_id", solved("movie_id", users, "movie_offset"), "next").join(users, "user_id")
        found = found.observe(seen, F.max(F.abs(F.col("next") - F.col("user_offset"))).alias("change"))
        users = write_table(found.select("user_id", F.col("next").alias("user_offset")), f"{path}/round={turn}")
        if (seen.get["change"] or 0.0) * kept / (1 - kept) <= precision:
            return mean, users, write_table(solved("movie_id", users, "movie_offset"), f"{path}/movies")


def movie_fair_ratings(spark: SparkSession, tables: str, shrink: float = SHRINK) -> DataFrame:
    """Each movie's rating, corrected for how generous its raters are and for having few ratings."""
    work = work_dir(spark, "fair-ratings")
    rated = write_table(labels(spark, tables), f"{work}/rated")
    mean, _, movies = offsets(rated, work, shrink)
    plain = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    fair = plain.join(movies, "movie_id").withColumn("fair_rating", F.lit(mean) + F.col("movie_offset"))
    titled = with_titles(fair, read_table(spark, tables, "movie_titles"))
    return titled.select("movie_id", "title", "n_ratings", "mean_rating", "fair_rating")


def split_last(rated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(held, training)``: the last rating of every user with more than one, and all other rows."""
    last = F.max(F.struct("rated_at", "movie_id", "rating")).alias("last")
    held = rated.groupBy("user_id").agg(last, F.count(F.lit(1)).alias("n")).where("n > 1").select("user_id", "last.movie_id", "last.rating")
    return held, rated.join(held, ["user_id", "movie_id"], "left_anti").select("user_id", "movie_id", "rating")


def predict(training: DataFrame, asked: DataFrame, path: str, factor_shrink: float = FACTOR_SHRINK) -> DataFrame:
    """``asked (user_id, movie_id, ...)`` with ``prediction``, learned from the stored table ``training`` alone.

    Mean and offsets come first; a low-rank model then fits what they leave.
    Users and movies without training rows have no offset, and their pairs no low-rank part.
    """
    mean, users, movies = offsets(training, path)

    def based(rows: DataFrame) -> DataFrame:
        known = rows.join(users, "user_id", "left").join(movies, "movie_id", "left")
        base = F.lit(mean) + F.coalesce("user_offset", F.lit(0.0)) + F.coalesce("movie_offset", F.lit(0.0))
        return known.withColumn("base", base).drop("user_offset", "movie_offset")

    rest = based(training).select("user_id", "movie_id", (F.col("rating") - F.col("base")).alias("rating"))
    numbered, user_ids, movie_ids = with_int_ids(write_table(rest, f"{path}/rest"), f"{path}/ids")
    model = fit(numbered, reg=factor_shrink)

    def vectors(factors: DataFrame, ids: DataFrame | None, key: str, number: str) -> DataFrame:
        found = factors.select(F.col("id").alias(number), F.col("features").cast("array<double>").alias(f"{key}_factors"))
        return found.join(ids, number).drop(number) if ids is not None else found.withColumnRenamed(number, key)

    rows = based(asked).join(vectors(model.userFactors, user_ids, "user_id", "uid"), "user_id", "left")
    rows = rows.join(vectors(model.itemFactors, movie_ids, "movie_id", "iid"), "movie_id", "left")
    product: Column = F.aggregate(F.zip_with("user_id_factors", "movie_id_factors", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return rows.withColumn("prediction", F.col("base") + F.coalesce(product, F.lit(0.0)))


def rating_holdout_check(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each user's last rating from all the others, beside the movie's mean rating."""
    work = work_dir(spark, "holdout")
    current = latest_per_pair(read_table(spark, tables, "ratings")).where(F.col("rating").isNotNull())
    rated = write_table(current.select("user_id", "movie_id", "rating", "rated_at"), f"{work}/rated")
    held, training = split_last(rated)
    training = write_table(training, f"{work}/training")
    means = training.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    overall = training.agg(F.avg("rating")).first()[0]
    asked = held.join(means, "movie_id", "left").withColumn("movie_mean", F.coalesce("movie_mean", F.lit(overall).cast("double")))
    return predict(training, asked, work).select("user_id", "movie_id", "rating", "movie_mean", "prediction")
