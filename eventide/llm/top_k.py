"""Exact top-k search by inner product with M-trees.

Vectors get one more coordinate that brings them all to the same length; the
vectors nearest to a query are then those with the largest inner products. An
M-tree keeps them in pages under pivots with covering radii. A query visits
pages in order of their least possible distance and stops when none can hold a
better match. Stored distances to the parent's pivot rule out most entries by
the triangle inequality before any distance is computed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LONG = 2**63 - 1


def inner_products(vectors: np.ndarray, query: np.ndarray, largest: float) -> list[int]:
    """Exact inner products of integer vectors; ``largest`` bounds their size.

    Products beyond 64 bits are worked out in Python's own integers, and take the nearest 64-bit value.
    """
    if largest < 2**62:
        return (vectors @ query).tolist()
    exact = vectors.astype(object) @ query.astype(object)
    return [min(max(score, -_LONG - 1), _LONG) for score in exact]


class _Node:
    """Entries of one page: pivots (or vectors in a leaf), their distance to the page's own pivot, radii, pages below."""

    __slots__ = ("points", "rows", "to_parent", "radii", "below")


class MTree:
    """An M-tree over integer vectors, built from the top down."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 48):
        self.page, self.random = page, np.random.default_rng(3)
        self.vectors = vectors
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        self.reach = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)]).astype(np.float64)
        self.ids = ids
        self.root = self._build(np.arange(len(ids)), self.points[0])

    def _build(self, rows: np.ndarray, pivot: np.ndarray) -> _Node:
        node = _Node()
        if len(rows) <= self.page:
            node.points, node.rows, node.radii, node.below = self.points[rows], rows, np.zeros(len(rows)), None
        else:
            pivots = self.points[self.random.choice(rows, self.page, replace=False)]
            apart = ((pivots**2).sum(1) - 2 * self.points[rows] @ pivots.T).argmin(1)
            if np.bincount(apart).max() > len(rows) * 0.9:  # mostly equal points: any even split is as good
                apart = np.arange(len(rows)) % self.page
            groups = [(p, rows[apart == i]) for i, p in enumerate(pivots) if (apart == i).any()]
            node.points, node.rows = np.array([p for p, _ in groups]), None
            node.radii = np.array([np.sqrt(((self.points[g] - p) ** 2).sum(1).max()) for p, g in groups])
            node.below = [self._build(g, p) for p, g in groups]
        node.to_parent = np.sqrt(((node.points - pivot) ** 2).sum(1))
        return node

    def search(self, query: np.ndarray, k: int, own: int) -> list[tuple[int, int]]:
        """The k best (score, id), highest score first, ties by smaller id; ``own`` is left out."""
        lifted = np.append(query, 0).astype(np.float64)
        length = float(lifted @ lifted)
        level = length + self.reach  # squared distance + 2 * score
        largest = np.sqrt(length) * np.sqrt(self.reach)
        # Room for rounding in distances, which are roots of differences of numbers up to ``level``.
        slack = 1e-6 + np.sqrt(len(lifted) * 16 * np.finfo(float).eps * level)
        found: list[tuple[int, int]] = []  # a heap with the worst match on top
        limit = np.inf
        queue = [(0.0, 0, np.sqrt(((lifted - self.points[0]) ** 2).sum()), self.root)]
        count = 1
        while queue and queue[0][0] <= limit + slack:
            _, _, to_pivot, node = heapq.heappop(queue)
            near = np.flatnonzero(np.abs(to_pivot - node.to_parent) - node.radii <= limit + slack)
            if node.below is None:
                rows = node.rows[near]
                for score, vec_id in zip(inner_products(self.vectors[rows], query, largest), self.ids[rows].tolist()):
                    if vec_id != own and (len(found) < k or (score, -vec_id) > found[0]):
                        (heapq.heappush if len(found) < k else heapq.heapreplace)(found, (score, -vec_id))
                if len(found) == k:
                    limit = np.sqrt(max(level - 2 * found[0][0], 0))
                continue
            squares = (node.points[near] ** 2).sum(1)
            apart = np.sqrt(np.maximum(length + squares - 2 * (node.points[near] @ lifted), 0))
            for i, distance in zip(near.tolist(), apart.tolist()):
                least = distance - node.radii[i]
                if least <= limit + slack:
                    heapq.heappush(queue, (least, count, distance, node.below[i]))
                    count += 1
        return [(score, -negative) for score, negative in sorted(found, reverse=True)]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_tree: int = 4096, queries_per_block: int = 65536) -> DataFrame:
    """The k rows with the highest inner product for every query: (query_id, rank, vec_id, score).

    Both tables have rows of (id bigint, vector array<int> or array<bigint>).
    Scores are exact; those beyond 64 bits count as the nearest 64-bit value. Ties go to the
    smaller id; a query's own id is no match for it; vectors match queries of
    the same length. Rows with a null id or vector take no part. Every row is a match of its
    own, also if it repeats another; a query that is repeated is answered once. Empty tables
    give no rows. Every block of queries meets every tree.
    """
    clean = vectors.dropna().where(F.size("vector") > 0).groupBy("id", "vector").agg(F.count(F.lit(1)).alias("copies"))
    # Of equal vectors only those with the smallest ids can be among the best,
    # one more than k as the query may be one of them, and k copies of each.
    first = Window.partitionBy("vector").orderBy("id")
    clean = clean.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    each_copy = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    clean = clean.withColumn("copy", each_copy).select("id", "vector").persist()
    asked = queries.dropna().where(F.size("vector") > 0).distinct().persist()
    try:
        trees, blocks = -(-max(clean.count(), 1) // rows_per_tree), -(-max(asked.count(), 1) // queries_per_block)

        def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            out = []
            for length, same in rows.groupby(rows["vector"].map(len)) if len(wanted) else ():
                tree = MTree(same["id"].to_numpy(), np.stack(same["vector"].to_numpy()))
                for query, vector in zip(wanted["id"], wanted["vector"]):
                    if len(vector) == length:
                        out += [(query, match, score) for score, match in tree.search(np.asarray(vector, np.int64), k, query)]
            return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

        def keys(tree, block):
            return [tree.alias("tree"), block.alias("block"), "id", "vector"]

        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        every_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
        rows = clean.select(*keys(F.pmod(F.xxhash64("id"), F.lit(trees)), every_block)).groupBy("tree", "block")
        wanted = asked.select(*keys(every_tree, F.pmod(F.xxhash64("id"), F.lit(blocks)))).groupBy("tree", "block")
        found = rows.cogroup(wanted).applyInPandas(search, "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score")
    finally:
        clean.unpersist()
        asked.unpersist()
