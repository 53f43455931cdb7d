"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.workspace import cut_lineage, free_shuffle_files


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest member.

    ``edges`` has orderable, non-null columns (a, b). Each round hangs the
    larger neighbours of every node, and then the smaller ones, on the smallest
    of them, so the number of rounds grows with the logarithm of the longest
    path. Aggregates combine before the shuffle; a node with very many edges
    does not meet them in one task. The end is seen by a digest of all pairs, which needs no shuffle of them.
    """
    pairs = cut_lineage(_ordered(edges))
    known = _digest(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        raised = _ordered(both.where("b > a").join(smallest, "a").select("b", F.col("least").alias("a")))
        smallest = raised.groupBy("b").agg(F.min("a").alias("least"))
        joined = raised.join(smallest, "b")
        after = cut_lineage(
            _ordered(joined.select("a", F.col("least").alias("b")).union(smallest.select("b", "least")))
        )
        found = _digest(after)
        if found == known:
            break
        pairs, known = after, found
        free_shuffle_files(pairs.sparkSession)
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        pairs.select("a", "a").distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    a, b = edges.columns
    return edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()


def _digest(pairs: DataFrame) -> tuple:
    """Equal for equal sets of distinct pairs, whatever their order; different sets differ in one of two sums of hashes."""
    sums = [F.sum(F.xxhash64(F.lit(salt), *pairs.columns).cast("decimal(20,0)")) for salt in (1, 2)]
    return tuple(pairs.agg(F.count("*"), *sums).first())
