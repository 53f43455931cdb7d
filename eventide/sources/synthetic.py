"""Generated events with the demo producer's distribution, for load and soak runs.

Users are uniform on 1..100, values uniform on 0.10..50.00 in whole cents,
and events are one second apart from a start time. Every column is a hash of
(seed, row id), so the same seed gives the same rows whatever the number of
partitions, and any number of rows is generated in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranges of the producer's draws: user ids and values in cents.
USERS = (1, 100)
CENTS = (10, 5000)


def synthetic_events(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    step_seconds: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` events (event_id, user_id int, value double, timestamp), deterministic per seed."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    return _events_from_ids(ids, seed, start, step_seconds)


def synthetic_event_stream(
    spark: SparkSession,
    rows_per_second: int,
    seed: int = 0,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    step_seconds: int = 1,
) -> DataFrame:
    """The same events as a stream (Spark's rate source), for soak runs of the stream jobs.

    Row n of the stream equals row n of :func:`synthetic_events` with the same
    seed, start and step.
    """
    ids = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return _events_from_ids(ids.select(F.col("value").alias("id")), seed, start, step_seconds)


def _events_from_ids(ids: DataFrame, seed: int, start: dt.datetime, step_seconds: int) -> DataFrame:
    def draw(stream: int, low: int, high: int):
        return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(stream)), F.lit(high - low + 1)) + F.lit(low)

    start_us = int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    return ids.select(
        F.col("id").alias("event_id"),
        draw(1, *USERS).cast("int").alias("user_id"),
        (draw(2, *CENTS) / F.lit(100.0)).alias("value"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(step_seconds * 1_000_000)).alias("timestamp"),
    )
