"""Exact nearest-rank percentiles of a whole-number column, per group, at any scale.

``percentile_disc`` buffers every value of a group in one task, which fails
when a group holds a large share of the rows. Here two aggregation passes
with partial aggregation find the exact value instead:

1. count rows per (group, coarse bucket), where the bucket is the value with
   its low ``fine_bits`` bits dropped; a running sum over buckets (one row per
   distinct bucket, not per row) locates the bucket holding the wanted rank;
2. count rows per (group, percentile, value) inside that bucket only (at most
   2**fine_bits distinct values) and pick the value where the running count
   reaches the rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_counts(
    rows: DataFrame, groups: list[str], value: str, fine_bits: int = 20, extra: list[Column] | None = None
) -> DataFrame:
    """Rows per (group, coarse bucket) as ``_c``, plus any ``extra`` aggregates per bucket."""
    return rows.groupBy(*groups, F.shiftright(value, fine_bits).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), *(extra or [])
    )


def ranks_from_buckets(
    rows: DataFrame,
    buckets: DataFrame,
    groups: list[str],
    value: str,
    percents: dict[str, int],
    fine_bits: int = 20,
) -> DataFrame:
    """Per group, for each name -> p in ``percents``: the smallest value L such that
    at least p% of the group's values are at most L (``buckets`` from :func:`bucket_counts`).
    """
    running = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    located = buckets.select(
        *groups, "_b", "_c", F.sum("_c").over(running).alias("_hi"), F.sum("_c").over(whole).alias("_n")
    )
    wanted = F.explode(
        F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(p).alias("_p")) for name, p in percents.items()])
    )
    rank = F.ceil(F.col("_t._p") * F.col("_n") / F.lit(100)).cast("bigint")
    targets = (
        located.select("*", wanted.alias("_t"))
        .select("*", rank.alias("_rank"))
        .where((F.col("_hi") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_hi")))
        .select(*groups, "_b", F.col("_t._q").alias("_q"), (F.col("_rank") - (F.col("_hi") - F.col("_c"))).alias("_r"))
    )
    # One target row per (group, percentile); Spark broadcasts them if they are few.
    fine = (
        rows.select(*groups, F.col(value).alias("_v"), F.shiftright(value, fine_bits).alias("_b"))
        .join(targets, [*groups, "_b"])
        .groupBy(*groups, "_q", "_r", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    upto = Window.partitionBy(*groups, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        fine.select("*", F.sum("_c").over(upto).alias("_cum"))
        .where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
        .select(*groups, "_q", "_v")
    )
    return picked.groupBy(*groups).pivot("_q", list(percents)).agg(F.first("_v"))


def nearest_rank(
    df: DataFrame,
    groups: list[str],
    value: str,
    percents: dict[str, int],
    fine_bits: int = 20,
) -> DataFrame:
    """Exact nearest-rank percentiles of integral ``value`` per group (null values ignored)."""
    rows = df.select(*groups, F.col(value).cast("bigint").alias(value)).where(F.col(value).isNotNull())
    buckets = bucket_counts(rows, groups, value, fine_bits)
    return ranks_from_buckets(rows, buckets, groups, value, percents, fine_bits)
