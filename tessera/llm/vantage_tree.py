"""A vantage-point tree: nearest vectors by Euclidean distance, pruned by the triangle inequality."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every query to every point, from their differences, in double precision."""
    apart = queries[:, None, :] - points[None, :, :]
    return np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))


@dataclass
class Node:
    """A leaf holds ``rows``; any other node splits its points by their distance to ``vantage``."""

    rows: np.ndarray | None = None
    leaf: int = -1
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


class VantageTree:
    """Splits points in halves, nearer to and farther from a vantage point, down to leaves of ``leaf_rows``."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.leaves: list[Node] = []
        self.root = self._grow(points, np.arange(len(points)), leaf_rows)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> Node:
        if len(rows) > leaf_rows:
            # A point at the edge of the others tells them apart best.
            edge = distances(points[rows[:1]], points[rows])[0].argmax()
            vantage = points[rows[edge]]
            away = distances(vantage[None], points[rows])[0]
            radius = float(np.partition(away, (len(rows) - 1) // 2)[(len(rows) - 1) // 2])
            near = away <= radius
            if not near.all():
                inner = self._grow(points, rows[near], leaf_rows)
                return Node(vantage=vantage, radius=radius, inner=inner, outer=self._grow(points, rows[~near], leaf_rows))
        leaf = Node(rows=rows, leaf=len(self.leaves))
        self.leaves.append(leaf)
        return leaf

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose region holds each point, whether or not the tree was grown from it."""
        found = np.zeros(len(points), np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node.vantage is None:
                found[rows] = node.leaf
            elif len(rows):
                near = distances(points[rows], node.vantage[None])[:, 0] <= node.radius
                todo += [(node.inner, rows[near]), (node.outer, rows[~near])]
        return found

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """For every query and leaf, a distance that no point in the leaf's region can be below."""
        out = np.zeros((len(queries), len(self.leaves)))
        todo = [(self.root, np.zeros(len(queries)))]
        while todo:
            node, least = todo.pop()
            if node.vantage is None:
                out[:, node.leaf] = least
            else:
                away = distances(queries, node.vantage[None])[:, 0] - node.radius
                todo += [(node.inner, np.maximum(least, away)), (node.outer, np.maximum(least, -away))]
        return out


def search(
    tree: VantageTree, points: np.ndarray, order: np.ndarray, queries: np.ndarray, within: np.ndarray, k: int, factor: float
) -> tuple[np.ndarray, np.ndarray]:
    """``(distances, rows)`` of the ``k`` points nearest to each query, ties by ``order``; infinity where there are fewer.

    A branch is left out when ``factor`` times the least distance that its
    points can have is above the distance of the k-th point found so far, or
    ``within``, which the caller knows from elsewhere.  Factor 1 leaves out
    only what cannot be among the nearest.
    """
    best = np.full((len(queries), k), np.inf)
    rows = np.full((len(queries), k), -1)
    # Rounding must not decide about points at exactly the limit.
    limit = within * (1 + 1e-9)
    query_squares, point_squares = (queries**2).sum(1), (points**2).sum(1)

    def visit(leaf: Node, who: np.ndarray) -> None:
        # A matrix product finds the points that may be near enough; only theirs are exact distances.
        squares = query_squares[who][:, None] + point_squares[leaf.rows]
        near = squares - 2 * queries[who] @ points[leaf.rows].T <= limit[who][:, None] ** 2 + 1e-9 * squares
        some = near.any(1)
        who, (query, point) = who[some], np.nonzero(near[some])
        exact = np.full((len(who), len(leaf.rows)), np.inf)
        exact[query, point] = np.sqrt(((queries[who[query]] - points[leaf.rows[point]]) ** 2).sum(1))
        away = np.hstack([best[who], exact])
        here = np.hstack([rows[who], np.broadcast_to(leaf.rows, (len(who), len(leaf.rows)))])
        first = np.lexsort((order[here], away), axis=-1)[:, :k]
        best[who], rows[who] = np.take_along_axis(away, first, 1), np.take_along_axis(here, first, 1)
        limit[who] = np.minimum(limit[who], best[who, -1] * (1 + 1e-9))

    home = tree.leaf_of(queries)
    for leaf in tree.leaves:
        if len(who := np.flatnonzero(home == leaf.leaf)):
            visit(leaf, who)
    todo = [(tree.root, np.arange(len(queries)), np.zeros(len(queries)))]
    while todo:
        node, who, least = todo.pop()
        open_ = factor * least <= limit[who]
        who, least = who[open_], least[open_]
        if node.vantage is None:
            who = who[home[who] != node.leaf]
            if len(who):
                visit(node, who)
        elif len(who):
            away = distances(queries[who], node.vantage[None])[:, 0] - node.radius
            todo += [(node.outer, who, np.maximum(least, -away)), (node.inner, who, np.maximum(least, away))]
    return best, rows
