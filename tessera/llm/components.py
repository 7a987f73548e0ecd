"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.storage import work_dir


def _star(pairs: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each vertex to the least of them (large-star when ``both_ways``).

    ``pairs`` are ``(a, b)`` with ``a > b``.  The least neighbour is a
    map-side-combined ``min``, so a hub is not gathered into one task.
    """
    if both_ways:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = around.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        out = pairs.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b"))
        )))
    return out.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """``(node, component)`` for every linked node: the least node its links reach.

    ``links`` has two columns of node ids.  Every step is written to the
    shared work folder, which cuts the lineage and survives lost executors;
    the steps end when the stars no longer change.
    """
    spark = links.sparkSession
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col("a") > F.col("b")).distinct()
    folder, before = work_dir(spark, "components"), None
    for step in range(max_steps):
        seen = Observation(f"pairs_{uuid.uuid4().hex}")
        pairs.observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")
        ).write.parquet(f"{folder}/step={step}")
        now = (seen.get["n"], seen.get["sum"])
        pairs = spark.read.schema("a BIGINT, b BIGINT").parquet(f"{folder}/step={step}")
        if now == before or not now[0]:
            least = pairs.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(least)
        before = now
        pairs = _star(_star(pairs, True), False)
    raise RuntimeError(f"components did not settle in {max_steps} steps")
