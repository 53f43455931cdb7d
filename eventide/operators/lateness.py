"""How late events reach the topic, and which ones a watermark would drop."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import duration_micros
from eventide.operators.quantiles import bucket_counts, ranks_from_buckets
from eventide.workspace import cut_lineage

ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]


def arrival_lag_percentiles(valid: DataFrame) -> DataFrame:
    """Per topic partition: events, lag p50/p99/max in seconds, and lags over 60 s.

    The lag is the broker time minus the event time (negative when the event
    time is ahead). Percentiles are exact nearest-rank values, computed with
    the two-pass bucket method so a partition holding most of the rows is
    never gathered into one task.
    """
    # The two passes read a checkpoint of the narrow (partition, lag) rows, so
    # each payload is decoded once; the per-partition summary is folded out
    # of the same bucket counts the percentiles start from.
    lags = cut_lineage(
        valid.select("partition", (F.unix_micros("broker_ts") - F.unix_micros("timestamp")).alias("lag_us"))
    )
    buckets = bucket_counts(
        lags,
        ["partition"],
        "lag_us",
        extra=[F.max("lag_us").alias("_max"), F.count_if(F.col("lag_us") > 60_000_000).alias("_late")],
    )
    summary = buckets.groupBy("partition").agg(
        F.sum("_c").cast("bigint").alias("events"),
        F.max("_max").alias("_max"),
        F.sum("_late").cast("bigint").alias("late_over_60s"),
    )
    pct = ranks_from_buckets(lags, buckets, ["partition"], "lag_us", {"p50": 50, "p99": 99})
    return summary.join(pct, "partition").select(
        "partition",
        "events",
        (F.col("p50") / 1e6).alias("lag_p50_s"),
        (F.col("p99") / 1e6).alias("lag_p99_s"),
        (F.col("_max") / 1e6).alias("lag_max_s"),
        "late_over_60s",
    )


def prior_max(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """``df`` with ``out``: the largest ``value`` among all rows before each row in ``order``.

    A running maximum over the whole table, computed in parallel: rows are
    range-partitioned on the order (balanced by sampling) and checkpointed so
    partition ids stay fixed; a table with one row per partition gives the
    maximum of all earlier partitions; a window inside each partition adds the
    maximum of the earlier rows of that partition. Null when no row precedes.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Range partitioning samples its input in a job of its own before the
    # shuffle; caching the input until the checkpoint is written computes it once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A random last key spreads a large group of copies (equal in every
        # order column, hence equal in time) over several ranges.
        ranged = source.repartitionByRange(int(parts), *order, F.rand(17)).withColumn(
            "_chunk", F.spark_partition_id()
        )
        ranged = cut_lineage(ranged)
    finally:
        source.unpersist()
    chunk_max = ranged.groupBy("_chunk").agg(F.max(value).alias("_m"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: its size is bounded by the partition count.
    carried = chunk_max.select("_chunk", F.max("_m").over(before).alias("_carried"))
    inside = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(carried), "_chunk")
        .withColumn(out, F.greatest(F.col("_carried"), F.max(value).over(inside)))
        .drop("_chunk", "_carried")
    )


def late_rows(valid: DataFrame, window: str = "1 minute", delay: str = "1 minute") -> DataFrame:
    """Events a watermarked window stream drops when every message is its own micro-batch.

    In arrival order (broker time, partition, offset), a row's watermark is the
    latest event time among all earlier rows minus ``delay``; the row is late
    when the end of its epoch-aligned window is at or before that watermark.
    Rows with no earlier event are never late. This is the most any batching
    can drop: larger micro-batches see older watermarks, and a running stream
    judges lateness against the watermark one micro-batch older still.
    """
    size = duration_micros(window)
    delay_us = duration_micros(delay)
    rows = valid.withColumn("_et", F.unix_micros("timestamp"))
    rows = prior_max(rows, ARRIVAL_ORDER, "_et", "_prior")
    window_end_us = F.col("_et") - F.pmod(F.col("_et"), F.lit(size)) + F.lit(size)
    wm_us = F.col("_prior") - F.lit(delay_us)
    return rows.where(F.col("_prior").isNotNull() & (window_end_us <= wm_us)).select(
        "partition",
        "offset",
        "user_id",
        "timestamp",
        F.timestamp_micros(window_end_us).alias("window_end"),
        F.timestamp_micros(wm_us).alias("watermark"),
    )


# Candidate watermark delays compared by late_rows_by_delay.
CANDIDATE_DELAYS = ["30 seconds", "1 minute", "2 minutes", "5 minutes", "10 minutes", "30 minutes", "1 hour"]


def late_rows_by_delay(
    valid: DataFrame, window: str = "1 minute", delays: list[str] | None = None
) -> DataFrame:
    """For each candidate watermark delay, how many events a stream would drop as late.

    The same worst case as :func:`late_rows` (every message its own
    micro-batch), computed once for all delays: one running maximum, then one
    aggregation with a conditional count per delay. Counts never grow as the
    delay grows.
    """
    delays = delays or CANDIDATE_DELAYS
    size = duration_micros(window)
    rows = prior_max(valid.withColumn("_et", F.unix_micros("timestamp")), ARRIVAL_ORDER, "_et", "_prior")
    window_end_us = F.col("_et") - F.pmod(F.col("_et"), F.lit(size)) + F.lit(size)
    counts = rows.agg(
        F.count(F.lit(1)).alias("events"),
        *[
            F.count_if(F.col("_prior").isNotNull() & (window_end_us <= F.col("_prior") - F.lit(duration_micros(d)))).alias(
                f"_d{i}"
            )
            for i, d in enumerate(delays)
        ],
    )
    cells = F.array(
        *[
            F.struct(F.lit(duration_micros(d) / 1e6).alias("delay_s"), F.col(f"_d{i}").alias("late_rows"))
            for i, d in enumerate(delays)
        ]
    )
    return counts.select("events", F.explode(cells).alias("_c")).select(
        "_c.delay_s",
        "_c.late_rows",
        "events",
        F.when(F.col("events") > 0, F.col("_c.late_rows") / F.col("events")).alias("late_share"),
    )


def dropped_rows(
    valid: DataFrame,
    silver: DataFrame,
    final_watermark: Column,
    window: str = "1 minute",
    key: str = "user_id",
) -> DataFrame:
    """The exact input rows a finished silver stream dropped as late.

    The lateness threshold (a watermark) only rises, so once a window is
    behind it every later arrival for that window is dropped and every
    earlier one was kept: the
    kept rows of a (window, key) are a prefix in arrival order, as long as
    the emitted event_count. Rows of windows closed by the final watermark
    that rank after that count (all of them, if the window was never
    emitted) were dropped. Windows still open at the end dropped nothing.
    Needs only the stream's input and output, and partitions the ranking by
    (window, key), whose size is bounded by one window of traffic.
    """
    size = duration_micros(window)
    rows = valid.withColumn("_end_us", F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(size)) + F.lit(size))
    closed = rows.where(F.col("_end_us") <= F.unix_micros(final_watermark))
    emitted = silver.select(
        F.unix_micros(F.col("window.end")).alias("_end_us"), F.col(key).alias("_key"), F.col("event_count").alias("_kept")
    ).groupBy("_end_us", "_key").agg(F.sum("_kept").alias("_kept"))
    arrival = Window.partitionBy("_end_us", key).orderBy(*ARRIVAL_ORDER)
    joined = closed.join(
        emitted,
        (closed["_end_us"] == emitted["_end_us"]) & closed[key].eqNullSafe(emitted["_key"]),
        "left",
    ).drop(emitted["_end_us"])
    return (
        joined.withColumn("_rank", F.row_number().over(arrival))
        .where(F.col("_rank") > F.coalesce(F.col("_kept"), F.lit(0)))
        .select("partition", "offset", key, "timestamp", F.timestamp_micros("_end_us").alias("window_end"))
    )
