"""Silver: per tumbling event-time window and key, the mean value and the event count.

The same operator serves tables and streams. On a stream, a watermark delay
bounds the state and decides when a window is final; on a table the
watermark has no effect and every window is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefn import event_time


def window_metrics(
    events: DataFrame,
    window: str = "1 minute",
    delay: str | None = None,
    key: str = "user_id",
    value: str = "value",
    time: str = "timestamp",
    with_sums: bool = False,
) -> DataFrame:
    """Group events by (tumbling window, key): avg_value and event_count.

    Windows are epoch-aligned and half-open. avg_value is the mean of the
    non-null values (NaN if one is NaN, null if none); event_count counts rows,
    null values included; rows without a time are dropped. A null key is its
    own group. ``with_sums`` adds value_sum and value_count over the values
    that are neither null nor NaN, which, unlike the mean, add up across
    windows of any size.

    The aggregation is a partial (map-side) then final hash aggregate, so a
    hot key is combined on every task before the shuffle.
    """
    df = events
    if delay is not None:
        df = df.withWatermark(time, delay)
    aggs = [F.avg(value).alias("avg_value"), F.count(F.lit(1)).alias("event_count")]
    if with_sums:
        usable = F.when(~F.isnan(F.col(value)), F.col(value))
        aggs += [
            F.coalesce(F.sum(usable), F.lit(0.0)).alias("value_sum"),
            F.count(usable).alias("value_count"),
        ]
    return df.groupBy(F.window(F.col(time), window).alias("window"), F.col(key).alias(key)).agg(*aggs)


def flat_windows(silver: DataFrame) -> DataFrame:
    """Silver with the window struct flattened into window_start and window_end."""
    rest = [c for c in silver.columns if c != "window"]
    return silver.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def with_event_time(events: DataFrame, time: str = "timestamp") -> DataFrame:
    """``events`` with ``time`` converted to TIMESTAMP (text parsed, null when not a time)."""
    return events.withColumn(time, event_time(F.col(time), events.schema[time].dataType))
