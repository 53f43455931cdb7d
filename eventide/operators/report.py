"""The report over gold: grand totals and the top-users ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.money import dollars
from eventide.operators.ordering import top_k, with_position


def kpi_totals(gold: DataFrame) -> DataFrame:
    """One row: total_revenue, revenue_text and total_events; no row for empty gold.

    total_revenue sums the figure skipping null and NaN (0.0 if nothing is
    left); revenue_text shows it as dollars. A single global aggregate with
    partial aggregation on every task.
    """
    totals = gold.agg(
        F.coalesce(F.sum(F.nanvl(F.col("total_revenue"), F.lit(None).cast("double"))), F.lit(0.0)).alias(
            "total_revenue"
        ),
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return totals.where(F.col("_rows") > 0).select(
        "total_revenue", dollars(F.col("total_revenue")).alias("revenue_text"), "total_events"
    )


def ranking_order(revenue: str = "total_revenue", key: str = "user_id") -> list[Column]:
    """Revenue descending, null and NaN last; ties by key ascending, null key last."""
    return [
        F.nanvl(F.col(revenue), F.lit(None).cast("double")).desc_nulls_last(),
        F.col(key).asc_nulls_last(),
    ]


def ranking(gold: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every gold row with its position in the report's ranking."""
    columns = columns or ["user_id", "total_revenue"]
    ranked = with_position(gold, ranking_order())
    return ranked.select("position", *columns)


def top_users(gold: DataFrame, k: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of the ranking, with positions."""
    columns = columns or ["user_id", "total_revenue"]
    return top_k(gold, ranking_order(), k).select("position", *columns)
