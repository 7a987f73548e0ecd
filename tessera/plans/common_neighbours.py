"""Vertices of a network that have many neighbours in common, found without sending every pair of them.

A vertex with ``n`` neighbours makes ``n * n / 2`` pairs.  Instead, vertices are
dealt into blocks, and every list of neighbours is sent once to each block
that holds one of the listed.  A block then knows all vertices within two steps
of its own, counts them in its task and returns only the best.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import top_per_group

# Blocks of vertices; no list of neighbours is sent more often.
BLOCKS = 64
# Aim of listed neighbours in one task; longer lists are split by their ids.
TASK_NEIGHBOURS = 8_000_000
# Candidates that a task compares at a time.
STEP = 4_000_000
FOUND = pa.schema([("vertex_id", pa.int64()), ("suggested_id", pa.int64()), ("n_shared", pa.int64())])


def lists_by_block(around: DataFrame, ranges: int) -> DataFrame:
    """``(vertex_id, range, block, members, others)``: each vertex's neighbours for every block that has some of them.

    ``members`` are the neighbours in the block, ``others`` the sorted neighbours in one of the ``ranges``, NULL for none.
    """
    block, span = (F.pmod(F.xxhash64("neighbour"), F.lit(n)).cast("int") for n in (BLOCKS, ranges))
    members = around.groupBy("vertex_id", block.alias("block")).agg(F.collect_list("neighbour").alias("members"))
    others = around.groupBy("vertex_id", span.alias("range")).agg(F.sort_array(F.collect_list("neighbour")).alias("others"))
    members = members.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    return members.join(others, ["vertex_id", "range"], "left")


def best_of_block(lists: pa.Table, k: int) -> pa.Table:
    """For each member of one block the ``k`` unlinked vertices of one range with most common neighbours.

    A vertex that only a member's longest list holds has one neighbour in
    common with it, so of these only the first ids can be among the best.  The rest of
    that list is just looked up.
    """
    middle, members, others = (lists[c].combine_chunks() for c in ("vertex_id", "members", "others"))
    middle, listed = middle.to_numpy(), others.flatten().to_numpy()
    size = pc.fill_null(pc.list_value_length(others), 0).to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(size)), pc.list_value_length(members).to_numpy())
    vertex = members.flatten().to_numpy()
    ids = np.unique(np.concatenate((vertex, middle, listed)))
    middle, listed = np.searchsorted(ids, middle), np.searchsorted(ids, listed)
    begin, in_list = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size) * len(ids) + listed

    order = np.lexsort((size[row], vertex))
    row, vertex = row[order], vertex[order]
    longest = np.concatenate((vertex[1:] != vertex[:-1], [True]))
    number = np.cumsum(longest) - longest
    own, longest_row = np.searchsorted(ids, vertex[longest]), row[longest]
    taken = np.where(longest, np.minimum(size[row], k + 1 + np.bincount(number)[number]), size[row])
    step = np.cumsum(np.bincount(number, taken)) // STEP
    ends = np.searchsorted(number, np.flatnonzero(np.diff(step, append=-1)), "right")

    found = []
    for lo, hi in zip([0, *ends[:-1]], ends):
        n, v, r = taken[lo:hi], number[lo:hi], row[lo:hi]
        at = np.arange(n.sum()) + np.repeat(begin[r] - np.cumsum(n) + n, n)
        pair, which = np.unique(np.repeat(v, n) * len(ids) + listed[at], return_inverse=True)
        shared = np.bincount(which, np.repeat(~longest[lo:hi], n), len(pair)).astype(np.int64)
        a, b = np.divmod(pair, len(ids))
        sought = longest_row[a] * len(ids) + b
        shared += in_list[np.minimum(np.searchsorted(in_list, sought), len(in_list) - 1)] == sought
        free = np.flatnonzero(~np.isin(pair, v * len(ids) + middle[r]) & (b != own[a]))
        best = free[np.lexsort((b[free], -shared[free], a[free]))]
        best = best[np.arange(len(best)) - np.searchsorted(a[best], a[best]) < k]
        found.append(pa.Table.from_arrays([pa.array(x) for x in (ids[own[a[best]]], ids[b[best]], shared[best])], schema=FOUND))
    return pa.concat_tables(found)


def most_common_neighbours(around: DataFrame, k: int) -> DataFrame:
    """``(vertex_id, suggested_id, n_shared, rank)``: each vertex's ``k`` unlinked vertices with most common neighbours.

    ``around`` has ``(vertex_id, neighbour)`` once for both directions of every link.  Ties go to the smaller id.
    """
    degree = around.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("n"))
    sent = degree.agg(F.sum(F.col("n") * F.least("n", F.lit(BLOCKS)))).first()[0] or 0
    lists = lists_by_block(around, max(1, math.ceil(sent / BLOCKS / TASK_NEIGHBOURS)))
    best = lists.groupBy("block", "range").applyInArrow(
        lambda group: best_of_block(group, k), "vertex_id BIGINT, suggested_id BIGINT, n_shared BIGINT"
    )
    return top_per_group(best, ["vertex_id"], [F.col("n_shared").desc(), F.col("suggested_id")], n=k, rank_col="rank")
