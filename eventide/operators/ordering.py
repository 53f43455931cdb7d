"""Global positions (1..n) in a sort order, computed without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted (a distributed sort), each
row takes its partition id and an id that counts up inside the partition, the
result is checkpointed so both stay fixed, and a table with one row per
partition (bounded by the partition count, not the data) supplies each
partition's starting position.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.workspace import cut_lineage


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a bigint column ``name`` numbering the rows 1..n in ``order``.

    Rows equal in every sort key take consecutive positions in either order.
    """
    # The sort samples its input in a job of its own before the shuffle;
    # caching the input until the checkpoint is written computes it once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A random last key splits rows that tie on every sort key across range
        # partitions, so a huge group of ties never lands in one task; their
        # relative order is free anyway.
        sorted_rows = (
            source.orderBy(*order, F.rand(17))
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_seq", F.monotonically_increasing_id())
        )
        sorted_rows = cut_lineage(sorted_rows)
    finally:
        source.unpersist()
    per_part = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    positioned = sorted_rows.join(F.broadcast(starts), "_part")
    return positioned.withColumn(
        name, (F.col("_start") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_seq", "_first", "_start")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    ``orderBy().limit(k)`` plans as a per-task top-k and a merge of at most
    k rows per task, so only k rows ever meet in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
