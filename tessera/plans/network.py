"""Measures of a network's structure: importance, closeness of circles, connecting paths, suggested links.

All of them read adjacency text as ``tessera.plans.graph`` does.  Vertices are
all ids on any line, whether alone, first or listed as a neighbour.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import salted_join
from tessera.plans.common_neighbours import most_common_neighbours
from tessera.plans.graph import ADJACENCY_SQL, MAX_DEPTH, Search, edges_from_lines
from tessera.sources import read_table, write_table
from tessera.storage import work_dir

FOLLOWED = 0.85
# Largest relative error of an importance value.
TOLERANCE = 5e-4


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    """``(src, dst)`` of every line, with ``dst`` NULL for a vertex alone on its line."""
    return edges_from_lines(read_table(spark, tables, "adjacency_lines"))


def _ends(edges: DataFrame) -> DataFrame:
    """``(vertex_id, leaves)`` for both ends of every edge; ``leaves`` is 1 where an edge starts."""
    here = F.struct(F.col("src").alias("vertex_id"), F.col("dst").isNotNull().cast("int").alias("leaves"))
    there = F.struct(F.col("dst").alias("vertex_id"), F.lit(0).alias("leaves"))
    return edges.select(F.inline(F.array(here, there))).where(F.col("vertex_id").isNotNull())


def passed_on(links: DataFrame, state: DataFrame, followed: float) -> DataFrame:
    """What each vertex receives in one round: a row per link, in the columns of ``state`` and ``received``.

    A merge join, as broadcasts of every round's values would all pass through the driver.
    """
    senders = state.where(F.col("leaves") > 0).select(F.col("vertex_id").alias("src"), (F.lit(followed) * F.col("value") / F.col("leaves")).alias("sent"))
    none = F.lit(None)
    return links.join(senders.hint("merge"), "src").select(
        F.col("dst").alias("vertex_id"), none.cast("bigint").alias("leaves"), none.cast("double").alias("value"),
        none.cast("double").alias("before"), (F.col("n") * F.col("sent")).alias("received"),
    )


def importance(edges: DataFrame, path: str, followed: float = FOLLOWED, tolerance: float = TOLERANCE) -> DataFrame:
    """``(vertex_id, importance)``: the share of time that a random reader of the network spends at each vertex.

    At every step the reader follows one of the vertex's edges, chosen evenly,
    with probability ``followed``, and otherwise, or where no edge leaves, jumps to any vertex.

    Without the jumps from dead ends the values solve ``x = 1 + followed * flow(x)``,
    and dividing by their sum puts those jumps back, so no round needs a
    total.  If one more step changes every value by between ``a`` and
    ``b``, all values are between ``1 - b`` and ``1 - a`` times the solution;
    rounds go on until that range is within ``tolerance``.  Each round adds
    momentum from the one before, which needs half as many rounds.  Should
    it ever drive the values apart, as strongly one-way networks can, plain steps
    take over, which always converge.

    Every round is stored, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    links = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    links = write_table(links, f"{path}/links")
    vertices = _ends(edges).groupBy("vertex_id").agg(F.sum("leaves").alias("leaves"))
    start = F.lit(1.0)
    state = write_table(vertices.select("vertex_id", "leaves", start.alias("value"), start.alias("before")), f"{path}/round=0")
    momentum = 2 / (1 + math.sqrt(1 - followed**2))
    least, turn, steady = math.inf, 0, True
    while True:
        turn += 1
        received = passed_on(links, state, followed)
        # A vertex's own row brings the 1 of the equation, so one aggregate serves those without links, too.
        stepped = state.withColumn("received", F.lit(1.0)).unionByName(received).groupBy("vertex_id").agg(
            F.max("leaves").alias("leaves"), F.max("value").alias("value"), F.max("before").alias("before"), F.sum("received").alias("step")
        )
        seen = Observation(f"importance-{uuid.uuid4().hex[:8]}")
        change = F.col("step") - F.col("value")
        stepped = stepped.observe(seen, F.min(change).alias("a"), F.max(change).alias("b"), F.sum("value").alias("total"))
        pushed = F.col("before") + F.lit(momentum) * (F.col("step") - F.col("before")) if steady and turn > 1 else F.col("step")
        state = write_table(
            stepped.select("vertex_id", "leaves", pushed.alias("value"), F.col("value").alias("before")), f"{path}/round={turn}"
        )
        found = seen.get
        if found["total"] is None:
            return state.select("vertex_id", F.col("before").alias("importance"))
        spread = max(found["b"], 0.0) - min(found["a"], 0.0)
        if spread <= tolerance:
            return state.select("vertex_id", (F.col("before") / F.lit(found["total"])).alias("importance"))
        steady = steady and spread <= 4 * least
        least = min(least, spread)


def vertex_importance(spark: SparkSession, tables: str) -> DataFrame:
    """The importance of every vertex: high when important vertices link to it.  The values sum to 1."""
    return importance(_edges(spark, tables), work_dir(spark, "importance"))


def links_between(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b`` for every two different vertices of which at least one lists the other."""
    apart = edges.where(F.col("src") != F.col("dst"))
    return apart.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _neighbours(links: DataFrame) -> DataFrame:
    """``(vertex_id, neighbour)`` for both directions of every link."""
    ways = F.array(*[F.struct(F.col(x).alias("vertex_id"), F.col(y).alias("neighbour")) for x, y in ("ab", "ba")])
    return links.select(F.inline(ways))


def triangles(links: DataFrame) -> DataFrame:
    """``(x, y, z)`` for every three vertices that are all linked, once each.

    Every link points from its end with fewer neighbours to the other.  A
    vertex then points to few others, to no more than the square root of twice the number of
    links, however many neighbours it has, and each triangle has one corner
    that points to both others.  Only pairs at such corners are tried.
    """
    degree = _neighbours(links).groupBy("vertex_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = links
    for end in ("a", "b"):
        ranked = ranked.join(degree.select(F.col("vertex_id").alias(end), F.struct("n", "vertex_id").alias(f"rank_{end}")), end)
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    pointed = ranked.select(low["vertex_id"].alias("x"), high["vertex_id"].alias("to"))
    corners = salted_join(pointed.withColumnRenamed("to", "a"), pointed.withColumnRenamed("to", "b"), "x")
    return corners.where(F.col("a") < F.col("b")).join(links, ["a", "b"]).select("x", F.col("a").alias("y"), F.col("b").alias("z"))


def clustering(edges: DataFrame, path: str) -> DataFrame:
    """``(vertex_id, n_neighbors, n_triangles, clustering)`` for every vertex.

    ``clustering`` is the share of a vertex's neighbour pairs that are linked
    themselves, NULL with fewer than two neighbours.
    """
    links = write_table(links_between(edges), f"{path}/links")
    one, none = F.lit(1), F.lit(0)
    parts = [
        _ends(edges).select("vertex_id", none.alias("neighbours"), none.alias("triangles")).distinct(),
        _neighbours(links).select("vertex_id", one.alias("neighbours"), none.alias("triangles")),
        triangles(links).select(F.explode(F.array("x", "y", "z")).alias("vertex_id"), none.alias("neighbours"), one.alias("triangles")),
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("vertex_id").agg(
        F.sum("neighbours").alias("n_neighbors"), F.sum("triangles").alias("n_triangles")
    )
    pairs = F.col("n_neighbors") * (F.col("n_neighbors") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("n_neighbors") > 1, F.col("n_triangles") / pairs))


def vertex_clustering(spark: SparkSession, tables: str) -> DataFrame:
    """How closely knit each vertex's circle is."""
    return clustering(_edges(spark, tables), work_dir(spark, "clustering"))


LINKS_SQL = ADJACENCY_SQL + """
, e AS (SELECT t[1]::BIGINT AS src, unnest(t[2:])::BIGINT AS dst FROM lines WHERE len(t) > 1),
v AS (SELECT t[1]::BIGINT AS vertex_id FROM lines UNION SELECT dst FROM e),
l AS (SELECT src AS v, dst AS w FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst)
"""

VERTEX_CLUSTERING_SQL = LINKS_SQL + """
, n AS (SELECT v AS vertex_id, count(*) AS n_neighbors FROM l GROUP BY v),
t AS (SELECT p.v AS vertex_id, count(*) AS n_triangles
      FROM l p JOIN l q ON p.v = q.v AND p.w < q.w JOIN l r ON r.v = p.w AND r.w = q.w GROUP BY p.v)
SELECT vertex_id, coalesce(n_neighbors, 0) AS n_neighbors, coalesce(n_triangles, 0) AS n_triangles,
       CASE WHEN n_neighbors > 1 THEN coalesce(n_triangles, 0) / (n_neighbors * (n_neighbors - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (vertex_id) LEFT JOIN t USING (vertex_id)
"""


def shortest_path(search: Search, target: int, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(step, vertex_id)`` along a shortest path from the search's source to ``target``; no rows without one.

    Where several are shortest, the smaller id decides at the first step in
    which they differ.  The search runs until it reaches the target; then its
    stored rounds are walked back, keeping for every vertex that leads to
    the target the best way on.
    """
    spark = search.spark
    reached = search.run(max_depth, target=target).where(F.col("vertex_id") == target).first()
    ways = spark.createDataFrame([(target, [target])] if reached else [], "vertex_id BIGINT, way ARRAY<BIGINT>")
    for distance in range(reached.distance - 1 if reached else -1, -1, -1):
        before = search.round(distance).select(F.col("vertex_id").alias("src"))
        onward = search.edges.join(ways.withColumnRenamed("vertex_id", "dst"), "dst").join(before, "src", "left_semi")
        best = onward.groupBy("src").agg(F.min(F.struct("dst", "way")).alias("next"))
        ways = best.select(F.col("src").alias("vertex_id"), F.concat(F.array("src"), F.col("next.way")).alias("way"))
    return ways.select(F.posexplode("way").alias("step", "vertex_id"))


def separation_path(
    spark: SparkSession, tables: str, source: int = 1, target: int = 1030, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Through whom two vertices are connected: the vertices along a shortest path, with names."""
    search = Search(spark, _edges(spark, tables), source, work_dir(spark, "path"))
    steps = shortest_path(search, target, max_depth)
    # A path has at most max_depth + 1 vertices.
    named = read_table(spark, tables, "vertex_names").join(F.broadcast(steps), "vertex_id", "right")
    return named.select("step", "vertex_id", "name").orderBy("step")


SEPARATION_PATH_SQL = ADJACENCY_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, e AS (SELECT DISTINCT t[1]::BIGINT AS src, unnest(t[2:])::BIGINT AS dst FROM lines WHERE len(t) > 1),
back(vertex_id, hops) AS (
    SELECT 1030::BIGINT, 0 UNION SELECT e.src, b.hops + 1 FROM back b JOIN e ON e.dst = b.vertex_id WHERE b.hops < 10),
d AS (SELECT vertex_id, min(hops) AS hops FROM back GROUP BY vertex_id),
path(step, vertex_id, hops) AS (
    SELECT 0, vertex_id, hops FROM d WHERE vertex_id = 1
    UNION ALL
    SELECT p.step + 1, (SELECT min(e.dst) FROM e JOIN d ON d.vertex_id = e.dst WHERE e.src = p.vertex_id AND d.hops = p.hops - 1), p.hops - 1
    FROM path p WHERE p.hops > 0)
SELECT step, vertex_id, name FROM path LEFT JOIN vertex_names USING (vertex_id)
"""


def link_suggestions(edges: DataFrame, path: str, k: int = 10) -> DataFrame:
    """``(vertex_id, rank, suggested_id, n_shared)``: the unlinked vertices with most common neighbours.

    Ties go to the smaller id.  Pairs of vertices are counted where they are
    ranked, so what is shuffled grows with the links, not with the pairs of a hub's neighbours.
    """
    links = write_table(links_between(edges), f"{path}/links")
    ranked = most_common_neighbours(_neighbours(links), k)
    return ranked.select("vertex_id", F.col("rank").cast("int").alias("rank"), "suggested_id", "n_shared")


def vertex_link_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """For each vertex the ten unlinked vertices with which it shares the most neighbours."""
    return link_suggestions(_edges(spark, tables), work_dir(spark, "suggestions"))


VERTEX_LINK_SUGGESTIONS_SQL = LINKS_SQL + """
, s AS (SELECT p.w AS vertex_id, q.w AS suggested_id, count(*) AS n_shared FROM l p JOIN l q ON p.v = q.v AND p.w <> q.w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY vertex_id ORDER BY n_shared DESC, suggested_id)::INT AS rank
      FROM s WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.v = s.vertex_id AND l.w = s.suggested_id))
SELECT vertex_id, rank, suggested_id, n_shared FROM r WHERE rank <= 10
"""
