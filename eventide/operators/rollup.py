"""Gold: per-user rollups of silver, and true revenue from the events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import utc_date
from eventide.operators.decoding import distinct_events


def user_rollup(silver: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: total_revenue, the unweighted mean of the window means, and total_events.

    total_revenue keeps its historical name although it is a mean of means,
    not a sum: nulls are skipped, a NaN makes it NaN, all-null gives null.
    Every silver row counts, copies included. Only the key and the two
    measures are read, so the scan prunes the window column.
    """
    return silver.groupBy(key).agg(
        F.avg("avg_value").alias("total_revenue"),
        F.sum("event_count").cast("bigint").alias("total_events"),
    )


def user_rollup_with_revenue(silver_sums: DataFrame, key: str = "user_id") -> DataFrame:
    """The rollup plus true revenue from the additive silver columns.

    revenue sums value_sum, priced_events sums value_count, and weighted_mean
    is their ratio (null when nothing was priced). Unlike total_revenue these
    do not depend on the window size.
    """
    return (
        silver_sums.groupBy(key)
        .agg(
            F.avg("avg_value").alias("total_revenue"),
            F.sum("event_count").cast("bigint").alias("total_events"),
            F.sum("value_sum").alias("revenue"),
            F.sum("value_count").cast("bigint").alias("priced_events"),
        )
        .withColumn(
            "weighted_mean",
            F.when(F.col("priced_events") != 0, F.col("revenue") / F.col("priced_events")),
        )
    )


def user_revenue(events: DataFrame, key: str = "user_id", value: str = "value") -> DataFrame:
    """True revenue per key straight from the events, independent of any window.

    revenue sums the values that are neither null nor NaN (0.0 if none),
    priced_events counts them, events counts all rows, and mean_value is
    revenue / priced_events (null when nothing was priced).
    """
    usable = F.when(~F.isnan(F.col(value)), F.col(value))
    return (
        events.groupBy(key)
        .agg(
            F.coalesce(F.sum(usable), F.lit(0.0)).alias("revenue"),
            F.count(usable).alias("priced_events"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn(
            "mean_value",
            F.when(F.col("priced_events") != 0, F.col("revenue") / F.col("priced_events")),
        )
    )


def rollup_history(silver: DataFrame, key: str = "user_id") -> DataFrame:
    """Per day and key: what :func:`user_rollup` gives over all windows up to the end of that day.

    There is a row for every UTC day on which the key has a window. Daily sums and counts
    are made first; the running totals then go over one row per day and key.
    """
    daily = (
        silver.where(F.col("window.start").isNotNull())
        .groupBy(utc_date("window.start").alias("day"), key)
        .agg(F.sum("avg_value").alias("_sum"), F.count("avg_value").alias("_means"), F.sum("event_count").alias("_events"))
    )
    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    means = F.sum("_means").over(so_far)
    return daily.select(
        "day", key, F.when(means > 0, F.sum("_sum").over(so_far) / means).alias("total_revenue"),
        F.sum("_events").over(so_far).cast("bigint").alias("total_events"),
    )


def rollup_of_distinct_events(messages: DataFrame, window: str = "1 minute") -> DataFrame:
    """The rollup with every event counted once, however often its message arrived or was sent.

    ``repeated_events`` counts the messages left out per user. A user's figures do not
    change when messages are sent again.
    """
    silver = distinct_events(messages).groupBy(F.window("timestamp", window), "user_id").agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("event_count"), F.sum("repeats").alias("repeats")
    )
    return silver.groupBy("user_id").agg(
        F.avg("avg_value").alias("total_revenue"), F.sum("event_count").cast("bigint").alias("total_events"),
        F.sum("repeats").cast("bigint").alias("repeated_events"),
    )
