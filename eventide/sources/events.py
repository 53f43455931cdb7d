"""The shared events table as typed events: (event_id, user_id, value, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefn import event_time


def typed_events(events: DataFrame) -> DataFrame:
    """Map the shared events table to the event layout.

    ``ts`` is read as a UTC wall clock whatever its zone-less type; user_id
    stays a bigint. Works on tables and streams alike.
    """
    timestamp = event_time(F.col("ts"), events.schema["ts"].dataType)
    return events.select(
        F.col("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("value").cast("double").alias("value"),
        timestamp.alias("timestamp"),
    )
