"""Nearest neighbours of many query vectors, by vantage-point trees over shards of the vectors.

A small tree grown from a bounded sample divides the space into cells, and
every vector goes to its cell.  Large cells are split into shards, each with a
vantage-point tree of its own.  A query first searches its own cell; the
distance of its k-th neighbour there tells which other cells it has to visit.
Both steps prune by the triangle inequality, relaxed by a factor: at 1 the
search is exact, larger factors skip more and may miss neighbours.

Equal vectors are indexed once, with their smallest ids, so that copies cost
nothing however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.vantage_tree import VantageTree, search
from tessera.operators import top_per_group
from tessera.operators.joins import salted_join
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

NEIGHBOURS = 10
# Branches are skipped unless twice the least distance that they can have is within reach.
RELAXED = 2.0
# The cells are chosen from this many vectors at most, and there are this many cells at most.
SAMPLE_ROWS = 16_384
MOST_CELLS = 1024
SHARD_ROWS = 4096
LEAF_ROWS = 128
QUERY_ROWS = 4096
FOUND = "query BINARY, away DOUBLE, ids ARRAY<BIGINT>"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _distinct(vectors: DataFrame, asks: Column, k: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors with their ``k`` smallest ids, and ``(vector, query_id)`` of every query."""
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    numbers = F.col("embedding").cast("array<double>")
    same = F.unhex(F.md5(F.array_join(numbers.cast("array<string>"), ",")))
    rows = write_table(usable.select(F.col("vec_id").cast("bigint").alias("id"), same.alias("vector"), numbers.alias("at")), f"{path}/rows")
    ids = top_per_group(rows.select("vector", "id").distinct(), ["vector"], [F.col("id")], n=k)
    ids = ids.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    queries = rows.where(asks).select("vector", F.col("id").alias("query_id")).distinct()
    asked = queries.select("vector").distinct().withColumn("asked", F.lit(True))
    kinds = rows.groupBy("vector").agg(F.any_value("at").alias("at")).join(ids, "vector").join(asked, "vector", "left")
    return write_table(kinds.withColumn("asked", F.coalesce("asked", F.lit(False))), f"{path}/distinct"), queries


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _search_shard(points: pa.Table, queries: pa.Table, k: int, factor: float) -> pa.Table:
    """The nearest distinct vectors of one shard to each query that visits it."""
    empty = {"query": pa.array([], pa.binary()), "away": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))}
    if not len(points) or not len(queries):
        return pa.table(empty)
    at, ids = _matrix(points["at"]), points["ids"].combine_chunks()
    first = np.array([i[0] for i in ids.to_pylist()])
    within = queries["within"].to_numpy()
    away, rows = search(VantageTree(at, LEAF_ROWS), at, first, _matrix(queries["at"]), within, k, factor)
    query, place = np.nonzero(np.isfinite(away))
    return pa.table(
        {"query": queries["vector"].take(pa.array(query)), "away": away[query, place], "ids": ids.take(pa.array(rows[query, place]))}
    )


def _spread(rows: DataFrame, counts: DataFrame, own: str, other: str) -> DataFrame:
    """Rows of a cell dealt into its ``own`` number of parts, each copied for every part of the ``other`` side."""
    dealt = rows.join(F.broadcast(counts), "cell").withColumn(own, F.pmod(F.xxhash64("vector"), F.col(own)))
    copied = dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
    # New column identities: both sides come from the same table.
    return copied.select(*[F.col(c).alias(c) for c in copied.columns])


def _visit(placed: DataFrame, visits: DataFrame, k: int, factor: float) -> DataFrame:
    """Search every visited cell, in parts of bounded size on both sides; one row per cell fits a broadcast."""
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shard"))
    guests = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("block"))
    counts = sizes.join(F.broadcast(guests), "cell")
    keys = ["cell", "shard", "block"]
    points = _spread(placed.select("cell", "vector", "at", "ids"), counts, "shard", "block").groupBy(*keys)
    queries = _spread(visits, counts, "block", "shard").groupBy(*keys)
    return points.cogroup(queries).applyInArrow(lambda p, q: _search_shard(p, q, k, factor), FOUND)


def _nearest_ids(found: DataFrame, k: int) -> DataFrame:
    """``(query, neighbours)``: the ``k`` nearest ids over all shards, ties to the smaller id."""
    rows = found.select("query", "away", F.explode("ids").alias("id"))
    best = top_per_group(rows, ["query"], [F.col("away"), F.col("id")], n=k)
    return best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("away", "id"))).alias("neighbours"))


def nearest(vectors: DataFrame, asks: Column, k: int = NEIGHBOURS, factor: float = RELAXED) -> DataFrame:
    """The ``k`` nearest other rows of every row of ``vectors (vec_id, embedding)`` that ``asks`` (over ``id``) selects.

    Returns ``(query_id, rank, vec_id, score)`` with the Euclidean distance as
    score, ties to the smaller id; fewer rows where there are fewer
    candidates.  Vectors that are NULL, empty, zero or hold a NULL or
    non-finite component take no part, nor do rows without id.  Repeated rows
    count once, and no row finds its own id.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    work = work_dir(spark, "vectors")
    # One more than asked for, as a query finds itself.
    kinds, queries = _distinct(vectors, asks, k + 1, work)
    totals = kinds.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("at")).alias("most"), F.min(F.size("at")).alias("least")).first()
    if totals.n and totals.most > totals.least:
        filled = F.concat("at", F.array_repeat(F.lit(0.0), F.lit(totals.most) - F.size("at")))
        kinds = kinds.withColumn("at", filled)
    sample = kinds.select("vector", "at").orderBy("vector").limit(SAMPLE_ROWS).toArrow()
    cells = min(MOST_CELLS, -(-totals.n // SHARD_ROWS)) or 1
    routes = VantageTree(_matrix(sample["at"]).reshape(len(sample), totals.most or 0), -(-len(sample) // cells))

    def place(batches):
        for batch in batches:
            cell = routes.leaf_of(_matrix(batch["at"]).reshape(len(batch), -1))
            yield batch.append_column("cell", pa.array(cell, pa.int64()))

    def other_cells(batches):
        for batch in batches:
            least = factor * routes.least_distances(_matrix(batch["at"]).reshape(len(batch), -1))
            query, cell = np.nonzero(least <= batch["within"].to_numpy()[:, None] * (1 + 1e-9))
            away = cell != batch["cell"].to_numpy()[query]
            visits = batch.select(["vector", "at", "within"]).take(pa.array(query[away]))
            yield visits.append_column("cell", pa.array(cell[away], pa.int64()))

    vector = "vector BINARY, at ARRAY<DOUBLE>"
    placed = kinds.mapInArrow(place, f"{vector}, ids ARRAY<BIGINT>, asked BOOLEAN, cell BIGINT")
    placed = write_table(placed, f"{work}/placed")
    asking = placed.where("asked").select("vector", "at", "cell")
    home = write_table(_visit(placed, asking.withColumn("within", F.lit(float("inf"))), k + 1, factor), f"{work}/home")
    # The distance to the last neighbour at home; without enough of them, every cell is within reach.
    full = F.when(F.count(F.lit(1)) > k, F.max("away")).otherwise(F.lit(float("inf")))
    reach = home.groupBy(F.col("query").alias("vector")).agg(full.alias("within"))
    visits = asking.join(reach, "vector").mapInArrow(other_cells, f"{vector}, within DOUBLE, cell BIGINT")
    abroad = _visit(placed, write_table(visits, f"{work}/visits"), k + 1, factor)
    best = write_table(_nearest_ids(home.unionByName(abroad), k + 1), f"{work}/best").withColumnRenamed("query", "vector")

    answers = salted_join(queries, best, "vector")
    others = F.slice(F.filter("neighbours", lambda n: n["id"] != F.col("query_id")), 1, k)
    ranked = answers.select("query_id", F.posexplode(others).alias("place", "other"))
    return ranked.select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("other.id").alias("vec_id"), F.col("other.away").alias("score")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("id") % 100 == 0)
