"""Looking back in time: the greatest value among earlier rows, without a task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_before(
    df: DataFrame, keys: Sequence[str], at: str, value: Column, name: str, span: int
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows with the same ``keys`` and a smaller ``at``.

    ``at`` is a BIGINT; rows with an equal ``at`` never count for each other.
    With a struct that starts with the time as ``value``, the result is the latest earlier row
    (an as-of join).  NULL keys match nothing but rows of their own range.

    Time is cut into ranges of ``span``.  Rows are compared within their range
    only, and one row per range carries the greatest value on, so neither a key with
    many rows nor a table without keys ends up in one task.  ``df`` is read
    twice; store it first if it is costly to compute.
    """
    ranged = df.withColumn("_range", F.floor(F.col(at) / span)).withColumn("_value", value)
    per_range = ranged.groupBy(*keys, "_range").agg(F.max("_value").alias("_most"))
    ranges_before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(*keys, "_range", F.max("_most").over(ranges_before).alias("_carried"))
    rows_before = Window.partitionBy(*keys, "_range").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.max("_value").over(rows_before))
    joined = within.join(carried, [*keys, "_range"], "left").withColumn(name, F.greatest("_within", "_carried"))
    return joined.select(*df.columns, name)
