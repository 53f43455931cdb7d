"""Fixed schemas of every layer and the window/watermark profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The event payload, as the producers write it and the decoder reads it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A topic as a stream source delivers it (the Kafka source layout).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW_TYPE),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_events", T.LongType()),
    ]
)

# The shared events table: one typed event per row, time without a zone.
SHARED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# One row per micro-batch progress report of a streaming query.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("trigger_ts", T.TimestampType()),
        T.StructField("num_input_rows", T.LongType()),
        T.StructField("input_rows_per_second", T.DoubleType()),
        T.StructField("processed_rows_per_second", T.DoubleType()),
        T.StructField("trigger_ms", T.LongType()),
        T.StructField("add_batch_ms", T.LongType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("event_time_max", T.TimestampType()),
        T.StructField("state_rows", T.LongType()),
        T.StructField("rows_dropped_by_watermark", T.LongType()),
        T.StructField("sink_output_rows", T.LongType()),
        T.StructField("sources_json", T.StringType()),
    ]
)

# One row per run of a batch job.
JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("worker_count", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Profile:
    """Tumbling window size and watermark delay of the silver stream."""

    window: str
    delay: str


# Window sizes and watermark delays of the three deployment profiles.
DEFAULT = Profile(window="1 minute", delay="1 minute")
CONTAINER = Profile(window="30 seconds", delay="30 seconds")
CLOUD = Profile(window="5 minutes", delay="10 minutes")
PROFILES = {"default": DEFAULT, "container": CONTAINER, "cloud": CLOUD}
