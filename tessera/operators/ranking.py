"""Sorting, top-k, first row per group and arg-extremes.

Top-k uses ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge (``TakeOrderedAndProject``), never a full sort.  Ranked
rows per group use ``row_number`` with a rank filter, which Spark turns into
a partial group limit before the shuffle (``WindowGroupLimit``).  The first
row per group is a plain aggregate of a struct ordering, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_by(df: DataFrame, *cols: str | Column, descending: bool = False) -> DataFrame:
    """Global order by ``cols`` (a range-partitioned sort)."""
    order = [(_col(c).desc() if descending else _col(c).asc()) if isinstance(c, str) else c for c in cols]
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; list a unique last key to make ties deterministic."""
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each key group in ``order``, optionally numbered.

    ``order`` should end with a unique column so ranks are deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """For each key group, the values of ``cols`` from its first row in ``order``.

    ``order`` holds ascending sort keys (negate numbers for descending); NULLs
    sort first within each key.  The choice is an aggregate of
    ``min(struct(order..., cols...))``, so it is combined on the map side and
    a hot key costs no more than any other.
    """
    names = [f"_o{i}" for i in range(len(order))]
    best = F.min(F.struct(*[o.alias(nm) for o, nm in zip(order, names)], *[F.col(c).alias(c) for c in cols]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def extremes(df: DataFrame, key: str, measure: str, names: tuple[str, str] = ("most", "least")) -> DataFrame:
    """The row with the highest ``measure`` and the row with the lowest, ties to the smaller ``key``.

    Returns ``(kind, key, measure)`` with ``kind`` from ``names``.  One global
    aggregate, no sort.
    """
    m = F.col(measure)
    k = F.col(key)
    hi = F.min(F.struct((-m).alias("o"), k.alias("k"), m.alias("m")))
    lo = F.min(F.struct(m.alias("o"), k.alias("k"), m.alias("m")))
    agg = df.where(m.isNotNull()).agg(hi.alias("hi"), lo.alias("lo"))
    rows = F.array(
        F.struct(F.lit(names[0]).alias("kind"), F.col("hi.k").alias(key), F.col("hi.m").alias(measure)),
        F.struct(F.lit(names[1]).alias("kind"), F.col("lo.k").alias(key), F.col("lo.m").alias(measure)),
    )
    return agg.where(F.col("hi").isNotNull()).select(F.inline(rows))


def preview(df: DataFrame, n: int = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a bounded top-k)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)
