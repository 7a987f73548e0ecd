"""Rows numbered in a global order, and facts about groups that may be very large.

Both work on ranges of the sorted rows, so that a group that holds a large
part of a table is spread over as many tasks as its rows fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources import write_table


def numbered(df: DataFrame, order: list[Column], path: str, without: tuple[str, ...] = ()) -> DataFrame:
    """``df`` sorted by ``order`` and stored at ``path``, with two columns more.

    ``row`` counts the rows from 0 without gaps and ``part`` numbers the sorted
    ranges.  Equal rows are numbered in any order.  ``df`` is read twice, once
    to choose the ranges, so it should be a stored table.  The columns
    ``without`` serve the order only and are not stored.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).drop(*without)
    stored = write_table(ranges.withColumn("_at", F.monotonically_increasing_id()), path)
    # The upper bits of the generated id are the range, the lower 33 the place in it.
    placed = stored.withColumn("part", F.shiftright("_at", 33).cast("int"))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so it has as many rows as the sort had tasks.
    starts = sizes.select("part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), "part").withColumn("row", F.col("_start") + within).drop("_at", "_start")


def with_group_facts(rows: DataFrame, group: str, facts: DataFrame) -> DataFrame:
    """``rows`` (from ``numbered``) joined with ``facts``, which has at most one row per ``group``.

    The facts are copied to every range that holds the group and joined there,
    so no task gets more rows than a range has.  Rows without facts get NULLs.
    """
    pieces = rows.select(group, "part").distinct().join(facts, group)
    return rows.join(pieces, [group, "part"], "left")
