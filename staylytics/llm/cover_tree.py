"""A cover tree over vectors that finds largest inner products without looking at all of them.

One more coordinate brings all vectors to the same length.  The inner product
with a query then only depends on the distance to it, so a ball around many
vectors bounds the products of all of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

#: Nodes of up to so many vectors are not split, and smaller groups don't become nodes of their own.
LEAF, LEAST = 64, 8


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - centre).sum(axis=1))


def build(vectors: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Order the vectors by the tree's leaves; returns that order and the nodes.

    Each level halves the radius that a node's children may have.  A node has a
    ``centre`` (a place in the new order), the ``radius`` that really covers its
    vectors, their places from ``start`` to ``stop``, and its children from
    node ``child`` on, ``children`` of them.  Vectors far from all others stay
    together in a leaf around their parent's centre.
    """
    lengths = np.square(vectors).sum(axis=1)
    longest = lengths.max(initial=0)
    points = np.column_stack([vectors, np.sqrt(longest - lengths)])
    order = np.arange(len(points))
    nodes, at = [[0, _distances(points, points[0]).max(), 0, len(points), 0, 0]], 0
    strays = set()
    while at < len(nodes):
        centre, radius, start, stop, _, _ = nodes[at]
        if stop - start > LEAF and radius > 0 and at not in strays:
            rest, groups, alone = order[start:stop], [], []
            nearest = centre
            while len(rest):
                # All points have the same length, so near ones are those with a large product.
                inside = points[rest] @ points[nearest] >= longest - radius ** 2 / 8
                inside[rest == nearest] = True
                members = rest[inside]
                if len(members) >= LEAST:
                    groups.append((nearest, members))
                else:
                    alone.append(members)
                rest = rest[~inside]
                nearest = rest[0] if len(rest) else centre
            if groups:
                nodes[at][4:] = len(nodes), len(groups) + bool(alone)
                if alone:
                    strays.add(len(nodes) + len(groups))
                    groups.append((centre, np.concatenate(alone)))
                for nearest, members in groups:
                    order[start:start + len(members)] = members
                    nodes.append([nearest, _distances(points[members], points[nearest]).max(), start, start + len(members), 0, 0])
                    start += len(members)
        at += 1
    place = np.argsort(order)
    columns = dict(zip(("centre", "radius", "start", "stop", "child", "children"), map(np.array, zip(*nodes))))
    return order, columns | {"centre": place[columns["centre"]]}


class CoverTree:
    """Search in a tree whose ``vectors``, ``ids`` and ``labels`` are in the order of its leaves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, nodes: dict[str, np.ndarray]) -> None:
        self.vectors, self.ids, self.labels, self.nodes = vectors, ids, labels, nodes
        self.longest = np.square(vectors).sum(axis=1).max(initial=0)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each query can have with a vector of each node."""
        both = np.square(queries).sum(axis=1)[:, None] + self.longest
        distance = np.sqrt(np.maximum(both - 2 * queries @ self.vectors[self.nodes["centre"]].T, 0))
        radius, slack = self.nodes["radius"], 1e-9 * both + 1e-6
        return ((both - np.square(distance + radius)) / 2 - slack,
                (both - np.square(np.maximum(distance - radius, 0))) / 2 + slack)

    def best(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, most: int,
             lower: np.ndarray, upper: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``: the first ``most`` wanted vectors in it, as (ids, products).

        Larger products come first, then smaller ids.  The most promising node
        is opened first; ``lower`` and ``upper`` are the query's bounds.
        """
        found = [(self.ids[:0], np.zeros(0))] * len(low)
        least = low.astype(float)  # what a vector must reach to count in each window
        heap = [(-upper[0], 0)]
        while heap and -heap[0][0] >= least.min(initial=np.inf):
            node = heapq.heappop(heap)[1]
            first, n = self.nodes["child"][node], self.nodes["children"][node]
            if n:
                for child in range(first, first + n):
                    if ((upper[child] >= least) & (lower[child] <= high)).any():
                        heapq.heappush(heap, (-upper[child], child))
                continue
            here = slice(self.nodes["start"][node], self.nodes["stop"][node])
            products = self.vectors[here] @ query
            for w in np.flatnonzero((upper[node] >= least) & (lower[node] <= high)):
                fits = np.flatnonzero(wanted[here] & (products >= least[w]) & (products <= high[w]))
                if len(fits):
                    ids = np.concatenate([found[w][0], self.ids[here][fits]])
                    scores = np.concatenate([found[w][1], products[fits]])
                    first_ones = np.lexsort((ids, -scores))[:most]
                    found[w] = ids[first_ones], scores[first_ones]
                    if len(first_ones) == most:
                        least[w] = scores[first_ones[-1]]
        return found


def to_row(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    """The tree over some vectors as one row of arrays, ``TREE_SCHEMA``."""
    order, nodes = build(vectors)
    return pd.DataFrame([{"ids": ids[order], "labels": labels[order], "vectors": vectors[order].ravel(), **nodes}])


def from_row(row: pd.Series) -> CoverTree:
    ids = np.asarray(row["ids"])
    return CoverTree(np.asarray(row["vectors"]).reshape(len(ids), -1), ids, np.asarray(row["labels"]),
                     {name: np.asarray(row[name]) for name in ("centre", "radius", "start", "stop", "child", "children")})


TREE_SCHEMA = ("ids array<long>, labels array<long>, vectors array<double>, centre array<long>, radius array<double>, "
               "start array<long>, stop array<long>, child array<long>, children array<long>")
