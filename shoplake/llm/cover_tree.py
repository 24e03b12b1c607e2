"""Exact top-k inner products of two sets of vectors by a dual-tree search over cover trees. Runs inside Spark tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

FANOUT, LEAF = 16, 128


@dataclass
class Node:
    """Some rows around a centre row; no row is farther from it than ``radius``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def farthest_first(points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` centres, each the point farthest from those before, and every point's nearest centre.

    The centres lie at least as far from each other as any point lies from its own, which are a cover tree's rules
    for one level.
    """
    centres, nearest = [0], np.zeros(len(points), dtype=np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < n and distance.max() > 0:
        centres.append(int(distance.argmax()))
        new = np.linalg.norm(points - points[centres[-1]], axis=1)
        closer = new < distance
        nearest[closer], distance[closer] = len(centres) - 1, new[closer]
    return np.array(centres), nearest


def build(points: np.ndarray, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """The cover tree of some points, or of the given rows of them around one of those rows."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    node = Node(rows, points[rows[centre]], float(np.linalg.norm(own - points[rows[centre]], axis=1).max()))
    if len(rows) > LEAF and node.radius > 0:
        centres, nearest = farthest_first(own, FANOUT)
        for i, c in enumerate(centres):
            inside = np.flatnonzero(nearest == i)
            node.children.append(build(points, rows[inside], int(np.searchsorted(inside, c))))
    return node


def bound(a: np.ndarray, radius_a: float, b: np.ndarray, radius_b: float) -> float:
    """No inner product of a point near ``a`` and one near ``b`` is larger, rounding included."""
    size_a, size_b = np.linalg.norm(a), np.linalg.norm(b)
    return float(a @ b + size_a * radius_b + size_b * radius_a + radius_a * radius_b + 1e-9 * (1 + size_a + radius_a) * (1 + size_b + radius_b))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles hold them as long as they stay below 2**53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Search:
    """The ``k`` best candidates of each query, by score and then by smaller id; a query's own id is no candidate."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.worst = floors.astype(float).copy()  # a score below it can't be among the best k
        self.query, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self._visit(build(queries), build(points))

    def _visit(self, query: Node, data: Node) -> None:
        if bound(query.centre, query.radius, data.centre, data.radius) < self.worst[query.rows].min():
            return
        if not query.children and not data.children:
            self._compare(query.rows, data.rows)
        elif data.children and (not query.children or data.radius >= query.radius):
            # The most promising part first: it raises the worst score that prunes the others.
            for child in sorted(data.children, key=lambda x: -float(query.centre @ x.centre)):
                self._visit(query, child)
        else:
            for child in query.children:
                self._visit(child, data)

    def _compare(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        scores = inner_products(self.queries[rows], self.points[candidates])
        i, j = np.nonzero((scores >= self.worst[rows, None]) & (self.ids[candidates] != self.query_ids[rows, None]))
        if not len(i):
            return
        touched = np.isin(self.query, rows[np.unique(i)])
        query = np.append(self.query[touched], rows[i])
        found, score = np.append(self.found[touched], self.ids[candidates[j]]), np.append(self.score[touched], scores[i, j])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.worst[query[full]] = np.maximum(self.worst[query[full]], score[full])
        best = rank < self.k
        self.query = np.append(self.query[~touched], query[best])
        self.found, self.score = np.append(self.found[~touched], found[best]), np.append(self.score[~touched], score[best])
