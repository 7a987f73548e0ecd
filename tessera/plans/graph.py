"""Graph analytics over adjacency text: edges, degrees, extremes and breadth-first search.

Each adjacency line holds a vertex id followed by ids of its neighbours,
separated by runs of white space; a vertex may span several lines and
neighbours may repeat.  Edges are directed as listed and repeats are kept.

The search persists every finished round as a table in a work folder: the
lineage never grows, a lost executor costs at most the current round, and a
stopped search resumes after its last finished round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions import non_space_tokens
from tessera.operators import count_by, extremes
from tessera.sources import read_csv, read_lines, read_table
from tessera.storage import is_committed, list_dirs, work_dir

MAX_DEPTH = 10


def edges_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(src, dst)`` per neighbour token; a line holding only its vertex gives ``dst`` NULL.

    Blank lines give nothing.  Tokens are read as integers.
    """
    tokens = non_space_tokens(col)
    parsed = lines.select(tokens.alias("t")).where(F.size("t") > 0)
    return parsed.select(
        F.get("t", 0).try_cast("bigint").alias("src"),
        F.explode_outer(F.slice("t", 2, F.size("t"))).alias("dst"),
    ).select("src", F.col("dst").try_cast("bigint").alias("dst"))


def adjacency_edges(spark: SparkSession, adjacency_text: str) -> DataFrame:
    """The edge table of adjacency text read as plain lines."""
    return edges_from_lines(read_lines(spark, adjacency_text))


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "adjacency_lines")


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return edges_from_lines(_lines(spark, tables)).where(F.col("dst").isNotNull())


def degrees(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(vertex_id, degree)``: neighbour tokens over all lines of each listed vertex.

    Computed per line as the token count minus one and summed per vertex, so
    a hub's lines are combined on the map side.
    """
    t = non_space_tokens(col)
    per_line = lines.select(t.alias("t")).where(F.size("t") > 0)
    return per_line.groupBy(F.get("t", 0).try_cast("bigint").alias("vertex_id")).agg(
        F.sum(F.size("t") - 1).cast("bigint").alias("degree")
    )


def vertex_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Number of listed connections per vertex that starts a non-blank line."""
    return degrees(_lines(spark, tables))


# Adjacency parsing in SQL: tokens are the runs of non-white-space characters.
ADJACENCY_SQL = """
WITH toks AS (SELECT regexp_extract_all(value, '\\S+') AS t FROM adjacency_lines),
lines AS (SELECT t FROM toks WHERE len(t) > 0)
"""

VERTEX_DEGREE_SQL = ADJACENCY_SQL + """
SELECT t[1]::BIGINT AS vertex_id, sum(len(t) - 1)::BIGINT AS degree FROM lines GROUP BY 1
"""


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Number of vertices per degree value."""
    return count_by(vertex_degree(spark, tables).select("degree"), "degree", name="n_vertices")


DEGREE_DISTRIBUTION_SQL = (
    "WITH d AS (" + VERTEX_DEGREE_SQL + ") SELECT degree, count(*) AS n_vertices FROM d GROUP BY degree"
)

NAMES_SCHEMA = "vertex_id BIGINT, name STRING"


def degree_extremes(spark: SparkSession, tables: str, names_text: str) -> DataFrame:
    """The most and the least connected vertex (ties to the smaller id), with names.

    Names are read as space-separated text ``id "name"``.  The two winners are
    found in one aggregate, and only their two ids are broadcast to the names.
    """
    ext = extremes(vertex_degree(spark, tables), "vertex_id", "degree")
    names = read_csv(spark, names_text, NAMES_SCHEMA, sep=" ", quote='"', escape='"')
    # The two winners are broadcast into the names scan; an id may in principle
    # be listed twice, so keep its least name.
    joined = names.join(F.broadcast(ext), "vertex_id", "right")
    named = joined.groupBy("kind", "vertex_id", "degree").agg(F.min("name").alias("name"))
    return named.select("kind", "vertex_id", "name", "degree").orderBy(F.col("kind").desc())


def _reached(reached: DataFrame) -> DataFrame:
    return reached.groupBy(F.col("dst").alias("vertex_id")).agg(
        (F.min("distance") + 1).cast("int").alias("distance"), F.count(F.lit(1)).alias("hits")
    )


def expand(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """One breadth-first step from ``frontier (vertex_id, distance)`` over ``edges (src, dst)``.

    Returns ``(vertex_id, distance, hits)`` for every target of an edge leaving
    the frontier: one more than the least source distance, and the number of
    such edges.  The frontier has one row per vertex, so adaptive execution
    can broadcast it when it is small and split a hub's edges when it is not.
    """
    f = frontier.select(F.col("vertex_id").alias("src"), "distance")
    return _reached(edges.where(F.col("dst").isNotNull()).join(f, "src"))


def bfs_frontier_expand(spark: SparkSession, tables: str, frontier: Iterable[int] = range(1, 13)) -> DataFrame:
    """One step from the given vertices, all at distance 0."""
    start = spark.createDataFrame([(int(v), 0) for v in frontier], "vertex_id BIGINT, distance INT")
    return expand(start, _edges(spark, tables))


BFS_FRONTIER_EXPAND_SQL = ADJACENCY_SQL + """
, edges AS (SELECT t[1]::BIGINT AS src, unnest(t[2:])::BIGINT AS dst FROM lines)
SELECT dst AS vertex_id, 1::INT AS distance, count(*) AS hits
FROM edges WHERE src BETWEEN 1 AND 12 GROUP BY dst
"""


ROUND_SCHEMA = "vertex_id BIGINT, distance INT, hits BIGINT"


class Search:
    """A breadth-first search whose rounds are tables under ``work``.

    ``work/edges`` holds the edge table and ``work/source=s/round=r`` the
    vertices first reached from ``s`` in round ``r`` (round 0 is the source),
    so searches from several sources can share a folder.  Every
    write goes to a new attempt folder and counts once Spark has committed it,
    so an interrupted write is simply ignored and nothing is ever overwritten.
    Each round is one Spark job: its size and whether it reached the target
    are observed while it is written.
    """

    def __init__(self, spark: SparkSession, edges: DataFrame, source: int, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.source = int(source)
        edges_path = self._committed(f"{self.work}/edges")
        if edges_path is None:
            edges_path = self._attempt(f"{self.work}/edges")
            edges.where(F.col("dst").isNotNull()).select("src", "dst").write.parquet(edges_path)
        self.edges = spark.read.parquet(edges_path)
        self.rounds = self._finished_rounds()

    def _attempt(self, folder: str) -> str:
        return f"{folder}/attempt={uuid.uuid4().hex[:12]}"

    def _committed(self, folder: str) -> str | None:
        for d in list_dirs(self.spark, folder):
            if d.startswith("attempt=") and is_committed(self.spark, f"{folder}/{d}"):
                return f"{folder}/{d}"
        return None

    def _finished_rounds(self) -> dict[int, str]:
        done = {}
        for d in list_dirs(self.spark, f"{self.work}/source={self.source}"):
            if d.startswith("round="):
                path = self._committed(f"{self.work}/source={self.source}/{d}")
                if path:
                    done[int(d[6:])] = path
        return done

    def round(self, r: int) -> DataFrame:
        return self.spark.read.schema(ROUND_SCHEMA).parquet(self.rounds[r])

    def visited(self) -> DataFrame:
        return self.spark.read.schema(ROUND_SCHEMA).parquet(*[self.rounds[r] for r in sorted(self.rounds)])

    def _stats(self, df: DataFrame, target: int | None) -> tuple[int, bool]:
        hit = F.lit(0) if target is None else F.when(F.col("vertex_id") == target, 1).otherwise(0)
        row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(hit), F.lit(0)).alias("hit")).first()
        return int(row.n), bool(row.hit)

    def _write_round(self, r: int, df: DataFrame, target: int | None) -> tuple[int, bool]:
        obs = Observation(f"round_{r}_{uuid.uuid4().hex[:8]}")
        hit = F.lit(0) if target is None else F.when(F.col("vertex_id") == target, 1).otherwise(0)
        observed = df.observe(obs, F.count(F.lit(1)).alias("n"), F.coalesce(F.max(hit), F.lit(0)).alias("hit"))
        path = self._attempt(f"{self.work}/source={self.source}/round={r}")
        observed.write.parquet(path)
        self.rounds[r] = path
        stats = obs.get
        return int(stats["n"]), bool(stats["hit"])

    def run(self, max_depth: int = MAX_DEPTH, target: int | None = None) -> DataFrame:
        """Run rounds until the frontier is empty, ``max_depth`` rounds are done, or ``target`` is reached.

        Finished rounds are kept, so calling ``run`` again resumes.  Returns
        ``(vertex_id, distance)`` of every reached vertex.
        """
        if not self.rounds:
            seed = self.spark.createDataFrame([(self.source, 0, 0)], ROUND_SCHEMA)
            size, found = self._write_round(0, seed, target)
        else:
            size, found = self._stats(self.round(max(self.rounds)), target)
        last = max(self.rounds)
        while size > 0 and last < max_depth and not found:
            frontier = self.round(last)
            fresh = expand(frontier, self.edges).join(self.visited().select("vertex_id"), "vertex_id", "left_anti")
            last += 1
            size, found = self._write_round(last, fresh, target)
        return self.visited().where(F.col("distance") <= max_depth).select("vertex_id", "distance")


def bfs_distances(
    spark: SparkSession, tables: str, source: int = 1, max_depth: int = MAX_DEPTH, work: str | None = None
) -> DataFrame:
    """Distance of every vertex within ``max_depth`` hops of ``source`` (the source at 0).

    ``work`` names the folder of finished rounds; pass the same folder to
    resume a stopped search.
    """
    search = Search(spark, _edges(spark, tables), source, work or work_dir(spark, "bfs"))
    return search.run(max_depth)


def vertices_by_distance(spark: SparkSession, tables: str, source: int = 1, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Number of vertices at each distance from ``source``."""
    return count_by(bfs_distances(spark, tables, source, max_depth).select("distance"), "distance", name="n_vertices")


def bfs_rounds(spark: SparkSession, tables: str, source: int = 1, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Per round ``r``: the size of its frontier (distance ``r - 1``) and the edges leaving it."""
    search = Search(spark, _edges(spark, tables), source, work_dir(spark, "bfs"))
    dist = search.run(max_depth).where(F.col("distance") < max_depth)
    out_edges = count_by(search.edges.select(F.col("src").alias("vertex_id")), "vertex_id", name="out")
    per_vertex = dist.join(out_edges, "vertex_id", "left")
    return per_vertex.groupBy((F.col("distance") + 1).cast("int").alias("round")).agg(
        F.count(F.lit(1)).alias("frontier_size"), F.coalesce(F.sum("out"), F.lit(0)).cast("bigint").alias("edges_expanded")
    )


def degrees_of_separation(
    spark: SparkSession, tables: str, source: int = 1, target: int = 1030, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Hops from ``source`` to ``target`` and the edges reaching the target in that round.

    The search stops in the round that reaches the target.  Distance is NULL
    and hits 0 when the target is unreachable within ``max_depth``; a vertex
    is at distance 0 from itself with 0 hits.
    """
    schema = "source BIGINT, target BIGINT, distance INT, hits BIGINT"
    if source == target:
        return spark.createDataFrame([(source, target, 0, 0)], schema)
    search = Search(spark, _edges(spark, tables), source, work_dir(spark, "separation"))
    search.run(max_depth, target=target)
    found = search.visited().where(F.col("vertex_id") == target)
    base = spark.createDataFrame([(source, target)], "source BIGINT, target BIGINT")
    return base.join(F.broadcast(found), base.target == found.vertex_id, "left").select(
        "source", "target", "distance", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


# DuckDB SQL for the search from vertex 1: a recursive walk of up to 10
# steps, keeping the least distance of each vertex.
_SEARCH_SQL = (
    ADJACENCY_SQL.replace("WITH", "WITH RECURSIVE", 1)
    + """
, edges AS (SELECT t[1]::BIGINT AS src, unnest(t[2:])::BIGINT AS dst FROM lines WHERE len(t) > 1)
, walk(vertex_id, distance) AS (
    SELECT 1::BIGINT, 0
    UNION
    SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.vertex_id WHERE w.distance < 10)
, dist AS (SELECT vertex_id, min(distance)::INT AS distance FROM walk GROUP BY vertex_id)
"""
)

BFS_DISTANCES_SQL = _SEARCH_SQL + "SELECT vertex_id, distance FROM dist"

VERTICES_BY_DISTANCE_SQL = _SEARCH_SQL + "SELECT distance, count(*) AS n_vertices FROM dist GROUP BY distance"

BFS_ROUNDS_SQL = _SEARCH_SQL + """
, out_edges AS (SELECT src, count(*) AS n FROM edges GROUP BY src)
SELECT (distance + 1)::INT AS round, count(*) AS frontier_size, coalesce(sum(o.n), 0)::BIGINT AS edges_expanded
FROM dist LEFT JOIN out_edges o ON o.src = dist.vertex_id WHERE distance < 10 GROUP BY 1
"""

DEGREES_OF_SEPARATION_SQL = _SEARCH_SQL + """
, t AS (SELECT distance FROM dist WHERE vertex_id = 1030)
SELECT 1::BIGINT AS source, 1030::BIGINT AS target, (SELECT distance FROM t) AS distance,
       (SELECT count(*) FROM edges e JOIN dist d ON e.src = d.vertex_id
        WHERE e.dst = 1030 AND d.distance = (SELECT distance FROM t) - 1) AS hits
"""


def graph_link_reciprocity(spark: SparkSession, tables: str) -> DataFrame:
    """Per vertex: distinct out-links (self-links aside), how many are listed back, and their share.

    Links are distinct (source, target) pairs, so repeated tokens count once.
    A link is reciprocated when the target also lists the source.  The
    reversed links are joined on the whole pair, so hub vertices do not
    concentrate the join.
    """
    links = _edges(spark, tables).where(F.col("src") != F.col("dst")).distinct()
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    marked = links.join(back, ["src", "dst"], "left")
    return marked.groupBy(F.col("src").alias("vertex_id")).agg(
        F.count(F.lit(1)).alias("out_links"),
        F.count("back").alias("reciprocated"),
        (F.count("back") / F.count(F.lit(1))).alias("reciprocity"),
    )


GRAPH_LINK_RECIPROCITY_SQL = ADJACENCY_SQL + """
, e AS (SELECT t[1]::BIGINT AS src, unnest(t[2:])::BIGINT AS dst FROM lines WHERE len(t) > 1),
l AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst)
SELECT l.src AS vertex_id, count(*) AS out_links, count(r.src) AS reciprocated,
       count(r.src)::DOUBLE / count(*) AS reciprocity
FROM l LEFT JOIN l r ON r.src = l.dst AND r.dst = l.src GROUP BY l.src
"""
