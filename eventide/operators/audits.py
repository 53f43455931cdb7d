"""Checks on stored silver and gold: repeated rows, layout breaks, layer sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefn import duration_micros


def repeated_groups(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Groups of ``keys`` holding two or more rows, with rows and distinct_rows.

    distinct_rows counts different tuples of ``measures``; grouping treats
    null as equal to null and NaN as equal to NaN. Two aggregations with
    partial aggregation, so neither a hot key nor many copies collect in one
    task.
    """
    per_tuple = df.groupBy(*keys, *measures).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_tuple.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def silver_duplicates(silver: DataFrame) -> DataFrame:
    """Silver windows written more than once, by replayed batches or separate runs."""
    flat = silver.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "user_id",
        "avg_value",
        "event_count",
    )
    return repeated_groups(flat, ["window_start", "window_end", "user_id"], ["avg_value", "event_count"])


def gold_duplicate_users(gold: DataFrame) -> DataFrame:
    """Users stored more than once in gold, as when gold is written twice."""
    return repeated_groups(gold, ["user_id"], ["total_revenue", "total_events"])


SILVER_CHECKS = ["null_window", "bad_span", "unaligned", "bad_count", "nan_avg"]


def _layout_break(window: str) -> Column:
    """The first reason why a silver row breaks the layout of ``window``-sized windows; null if it does not."""
    size = duration_micros(window)
    start = F.col("window.start")
    end = F.col("window.end")
    start_us = F.unix_micros(start)
    return (
        F.when(F.col("window").isNull() | start.isNull() | end.isNull(), F.lit("null_window"))
        .when(F.unix_micros(end) - start_us != F.lit(size), F.lit("bad_span"))
        .when(F.pmod(start_us, F.lit(size)) != 0, F.lit("unaligned"))
        .when(F.col("event_count").isNull() | (F.col("event_count") < 1), F.lit("bad_count"))
        .when(F.isnan(F.col("avg_value")), F.lit("nan_avg"))
    )


def silver_violations(silver: DataFrame, window: str = "1 minute") -> DataFrame:
    """Silver rows that break the layout for ``window``-sized windows, with the first reason.

    Reasons in order: null_window (window, start or end null), bad_span (end
    minus start is not the size), unaligned (start not a multiple of the size
    since the epoch), bad_count (event_count null or below 1), nan_avg.
    A null user_id or avg_value is valid.
    """
    return (
        silver.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "user_id",
            "avg_value",
            "event_count",
            _layout_break(window).alias("reason"),
        ).where(F.col("reason").isNotNull())
    )


def clean_silver(silver: DataFrame, window: str = "1 minute") -> DataFrame:
    """Silver without the rows that break the layout, and without copies of rows.

    Rows for one window and user with different values come from separate runs; all are kept.
    """
    return silver.where(_layout_break(window).isNull()).distinct()


def counts_row(named_counts: dict[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named DataFrame, as bigint columns.

    Each count is a global aggregate with partial aggregation; the one-row
    results are unioned and folded into one row, so no join is planned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias("_name"), "_n")
        for name, df in named_counts.items()
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_n"))).cast("bigint").alias(name) for name in named_counts]
    )
