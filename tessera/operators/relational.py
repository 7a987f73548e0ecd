"""Projections, filters, SQL over named DataFrames, and keyed aggregates.

Every aggregate here is a built-in Spark aggregate, so Spark combines rows on
the map side before the shuffle (partial aggregation): a key holding a third
of all rows still sends one partial row per map task over the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, *cols: str | Column, **renames: str | Column) -> DataFrame:
    """Keep and reorder ``cols``, then add ``new_name=source`` columns.

    ``project(df, user_id="user.id")`` reads a struct member.
    """
    return df.select(*[_col(c) for c in cols], *[_col(src).alias(name) for name, src in renames.items()])


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace computed columns (``age_plus_ten=col("age") + 10``)."""
    return df.withColumns(exprs)


def where_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def where_range(df: DataFrame, col: str, lo=None, hi=None, closed: str = "both") -> DataFrame:
    """Rows with ``lo <= col <= hi``; ``closed`` is ``both``, ``left``, ``right`` or ``neither``.

    A missing bound is open; NULL values never match.
    """
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if closed in ("both", "left") else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if closed in ("both", "right") else (c < hi))
    return df.where(cond & c.isNotNull())


def where_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names.

    The result is a DataFrame; register it again to chain further SQL.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Row count per key (NULL keys form their own group), as BIGINT ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def histogram(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Row count per exact value of ``col`` (no bins; NULL is one value)."""
    return count_by(df, col, name=name)


def sum_by(df: DataFrame, key: str | Sequence[str], col: str | Column, name: str = "total") -> DataFrame:
    """Sum of ``col`` per key; NULLs are ignored, NULL when a group has only NULLs."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(_col(col)).alias(name))


def mean_by(df: DataFrame, key: str, col: str, digits: int | None = None, name: str = "mean") -> DataFrame:
    """Arithmetic mean of the non-NULL ``col`` per key, optionally rounded half away from zero.

    The mean is a sum and a count combined across partitions, so it does not
    depend on row order or partitioning.
    """
    mean = F.avg(F.col(col).cast("double"))
    if digits is not None:
        mean = F.round(mean, digits)
    return df.groupBy(key).agg(mean.alias(name))


def min_by_key(df: DataFrame, key: str, col: str, name: str = "min_value") -> DataFrame:
    """Smallest non-NULL ``col`` per key."""
    return df.groupBy(key).agg(F.min(col).alias(name))


def kind_range(
    df: DataFrame,
    key: str | Sequence[str],
    kind: str,
    value: str,
    low_kind: str = "TMIN",
    high_kind: str = "TMAX",
) -> DataFrame:
    """Per key: the smallest ``value`` of ``low_kind`` rows and the largest of ``high_kind`` rows.

    One aggregate pass; a key with neither kind has no row, and a missing kind
    gives NULL.  Values are compared as numbers.
    """
    k = F.col(kind)
    v = F.col(value).cast("double")
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.where(k.isin(low_kind, high_kind))
        .groupBy(*keys)
        .agg(
            F.min(F.when(k == low_kind, v)).alias("min_reading"),
            F.max(F.when(k == high_kind, v)).alias("max_reading"),
        )
    )


def activity(df: DataFrame, keys: Sequence[str | Column], event: str | Column, user: str | Column) -> DataFrame:
    """Per key: count of non-NULL ``event`` and exact count of distinct non-NULL ``user``."""
    return df.groupBy(*keys).agg(
        F.count(_col(event)).alias("event_counts"),
        F.count_distinct(_col(user)).alias("user_counts"),
    )


def with_group_count(df: DataFrame, keys: Sequence[str], col: str, name: str = "group_count") -> DataFrame:
    """Every row plus the non-NULL count of ``col`` over its whole key group (NULL keys form a group).

    The counts are a map-side-combined aggregate joined back on the keys, not
    a window, so a group holding a large share of the rows is not gathered
    into one task.
    """
    tags = {k: f"_key{i}" for i, k in enumerate(keys)}
    counts = df.groupBy(*[F.col(k).alias(t) for k, t in tags.items()]).agg(F.count(F.col(col)).alias(name))
    cond = [F.col(k).eqNullSafe(F.col(t)) for k, t in tags.items()]
    return df.join(counts, cond, "left").drop(*tags.values())
