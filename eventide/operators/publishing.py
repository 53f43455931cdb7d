"""Publish events to the topic in the producer's wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.codec import decode_payload, encode_event


def encode_events(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One unkeyed message per event: (carried columns..., key null, value UTF-8 JSON).

    ``events`` has user_id, value and timestamp; ``carry`` names columns kept
    beside the message (such as event_id). Works on tables and streams.
    """
    carry = carry or []
    return events.select(
        *carry,
        F.lit(None).cast("binary").alias("key"),
        encode_event(F.col("user_id"), F.col("value"), F.col("timestamp")).alias("value"),
    )


def decode_events(messages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Decode messages written by :func:`encode_events` back into events."""
    carry = carry or []
    return messages.select(*carry, decode_payload(F.col("value")).alias("_e")).select(
        *carry, "_e.user_id", "_e.value", "_e.timestamp"
    )


def write_messages(messages: DataFrame, topic: str | None = None, folder: str | None = None, kafka: dict | None = None) -> int:
    """Write messages to a Kafka topic, or offline to a Parquet folder with the same value column.

    Returns how many were written.
    """
    seen = Observation("published")
    messages = messages.observe(seen, F.count(F.lit(1)).alias("rows"))
    if kafka is not None:
        messages.select("key", "value").write.format("kafka").options(**kafka).option("topic", topic).save()
    elif folder is not None:
        messages.write.mode("append").parquet(folder)
    else:
        raise ValueError("give a kafka option map and topic, or a folder")
    return int(seen.get["rows"])
