"""Joins: the co-rating self-join, catalog lookups and key-set lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_title(titles: DataFrame, key: str = "movie_id", title: str = "title") -> DataFrame:
    """One title per id: the least in code-point order, exactly as stored."""
    return titles.groupBy(key).agg(F.min(title).alias(title))


def with_titles(
    df: DataFrame,
    titles: DataFrame,
    key: str = "movie_id",
    title: str = "title",
    *,
    bounded: bool = False,
) -> DataFrame:
    """Label every row of ``df`` with the least title of its ``key``; NULL when unknown.

    Unknown ids never fail.  With ``bounded=True`` the caller promises that
    ``df`` is small (a top-k result with distinct rows): it is broadcast to
    the catalog scan in a right outer join and the few matches are reduced
    to the least title per row, so the catalog is read once, nothing large is
    shuffled and ``df`` is computed once.  Otherwise Spark plans the join,
    and adaptive execution switches to a broadcast when the reduced catalog
    proves small.
    """
    cat = titles.select(key, title)
    if bounded:
        cols = df.columns
        joined = cat.join(F.broadcast(df), key, "right")
        return joined.groupBy(*cols).agg(F.min(title).alias(title)).select(*cols, title)
    return df.join(least_title(cat, key, title), key, "left")


def salt_counts(split: DataFrame, key: str, hot_rows: int = 2000) -> DataFrame:
    """``(key, _salts)`` for every key with over ``hot_rows`` rows: one salt per ``hot_rows`` of them."""
    counts = split.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
    return counts.select(key, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_salts"))


def salted_join(split: DataFrame, copy: DataFrame, key: str, *, hot_rows: int = 2000) -> DataFrame:
    """Inner equi-join on ``key`` that spreads hot keys over several tasks.

    Keys with over ``hot_rows`` rows on the ``split`` side get ``s = ceil(rows
    / hot_rows)`` buckets: each of their ``split`` rows goes to one of them,
    chosen by a hash of the row, and their ``copy`` rows are copied into every
    one.  Each ``split`` row therefore still meets each ``copy`` row exactly
    once.  Other keys join as usual.  The hot keys are a table of any length,
    joined on the key; adaptive execution picks the join and splits skewed
    partitions.  Put the larger side first.
    """
    split_cols = [c for c in split.columns if c != key]
    s = split.join(salt_counts(split, key, hot_rows), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*split_cols), F.coalesce(F.col("_salts"), F.lit(1))).cast("int")
    )
    c = copy.join(salt_counts(split, key, hot_rows), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    )
    return s.drop("_salts").join(c.drop("_salts"), [key, "_salt"]).drop("_salt")


def co_rated_pairs(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    *,
    hot_rows: int = 2000,
) -> DataFrame:
    """Every pair of one user's ratings of two different items, smaller item first.

    Returns ``(user_id, item1, item2, rating1, rating2)`` with one row per
    combination of rows: repeated rows and re-ratings are not merged.  Rows
    with a NULL rating take no part.

    The self-join is an equi-join on the user with the residual ``item1 <
    item2``.  A user with ``n`` rows yields about ``n*n/2`` pairs, so heavy
    users are salted (``salted_join``) and their pairs come from many tasks.
    """
    r = ratings.where(F.col(rating).isNotNull())
    left = r.select(F.col(user).alias("user_id"), F.col(item).alias("item1"), F.col(rating).alias("rating1"))
    right = r.select(F.col(user).alias("user_id"), F.col(item).alias("item2"), F.col(rating).alias("rating2"))
    joined = salted_join(left, right, "user_id", hot_rows=hot_rows)
    return joined.where(F.col("item1") < F.col("item2")).select("user_id", "item1", "item2", "rating1", "rating2")


def pair_moments(pairs: DataFrame) -> DataFrame:
    """Per item pair: exact integer sums of x*x, y*y, x*y and the number of co-ratings.

    Built-in sums are combined on the map side, right after the join, so the
    pairs themselves are never shuffled.
    """
    x = F.col("rating1").cast("bigint")
    y = F.col("rating2").cast("bigint")
    return pairs.groupBy("item1", "item2").agg(
        F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"),
        F.sum(x * y).alias("sum_xy"),
        F.count(F.lit(1)).alias("num_pairs"),
    )


def rating_moments(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating", *, hot_rows: int = 2000
) -> DataFrame:
    """The result of ``pair_moments(co_rated_pairs(ratings))`` without pairing repeated rows.

    Each user's rows of an item are first reduced to their number, sum and
    sum of squares; the sums over all row combinations follow from these.
    """
    x = F.col(rating).cast("bigint")
    per_item = ratings.where(F.col(rating).isNotNull()).groupBy(F.col(user).alias("user_id"), F.col(item).alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("s"), F.sum(x * x).alias("q")
    )
    left, right = (per_item.select("user_id", *[F.col(c).alias(f"{c}{i}") for c in ("item", "n", "s", "q")]) for i in (1, 2))
    pairs = salted_join(left, right, "user_id", hot_rows=hot_rows).where(F.col("item1") < F.col("item2"))
    return pairs.groupBy("item1", "item2").agg(
        F.sum(F.col("q1") * F.col("n2")).alias("sum_xx"),
        F.sum(F.col("q2") * F.col("n1")).alias("sum_yy"),
        F.sum(F.col("s1") * F.col("s2")).alias("sum_xy"),
        F.sum(F.col("n1") * F.col("n2")).alias("num_pairs"),
    )
