"""Streaming jobs over whole tables replayed as streams, each run to the end.

A table folder stands in for the topic: the named table is read as a file
stream (one file, one micro-batch), decoded and windowed exactly as a live
Kafka stream would be, and the job stops once everything available has been
processed and a last no-data batch has closed the windows the watermark
allows. Output and checkpoint folders are new for every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.rollup import user_rollup
from eventide.plans.gold_job import refresh_gold, write_gold
from eventide.schemas import CLOUD, CONTAINER, DEFAULT, PROGRESS_SCHEMA, SHARED_EVENTS_SCHEMA, SILVER_SCHEMA, Profile
from eventide.sources.events import typed_events
from eventide.sources.tables import literal_rows, read_gold, read_layer, read_silver
from eventide.sources.topic import file_stream, table_stream
from eventide.streaming import jobs
from eventide.streaming.audit import audit_totals
from eventide.workspace import new_folder, parallelism


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "ad_messages", spread_keys=["partition", "offset"])


def _events_stream(spark: SparkSession, folder: str) -> DataFrame:
    return typed_events(table_stream(spark, folder, "events", schema=SHARED_EVENTS_SCHEMA))


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream checkpoint (fixed by its first run):
    one per core in local mode, the configured shuffle partitions (at least the
    registered cores) on a cluster."""
    return parallelism(spark)


def _topic_silver(spark: SparkSession, folder: str, profile: Profile, sink: str) -> tuple[str, str]:
    silver = new_folder(spark, "silver")
    audit = new_folder(spark, "stream_audit")
    jobs.bronze_to_silver(
        spark,
        _topic_stream(spark, folder),
        silver,
        new_folder(spark, "checkpoint"),
        profile,
        sink,
        audit_path=audit,
        partitions=state_partitions(spark),
        state_store="rocksdb",
    )
    return silver, audit


def topic_silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Topic to silver with one-minute windows and delay, appended per micro-batch."""
    silver, _ = _topic_silver(spark, folder, DEFAULT, "batch")
    return read_silver(spark, silver)


def topic_silver_stream_cloud(spark: SparkSession, folder: str) -> DataFrame:
    """Topic to silver with five-minute windows and a ten-minute delay, through the file sink."""
    silver, _ = _topic_silver(spark, folder, CLOUD, "file")
    return read_silver(spark, silver)


def topic_silver_stream_container(spark: SparkSession, folder: str) -> DataFrame:
    """Topic to silver with thirty-second windows and delay, appended per micro-batch."""
    silver, _ = _topic_silver(spark, folder, CONTAINER, "batch")
    return read_silver(spark, silver)


def topic_stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One run of the topic-to-silver stream: rows read, silver rows written, micro-batches."""
    _, audit = _topic_silver(spark, folder, DEFAULT, "batch")
    return audit_totals(read_layer(spark, audit, PROGRESS_SCHEMA))


def topic_stream_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: the topic streamed into silver, then gold over the emitted windows."""
    silver, _ = _topic_silver(spark, folder, DEFAULT, "batch")
    gold = new_folder(spark, "gold")
    refresh_gold(spark, silver, gold, new_folder(spark, "job_runs"))
    return read_gold(spark, gold)


def topic_stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The topic streamed into a folder of typed events (every message with a time)."""
    out = new_folder(spark, "events")
    jobs.stream_decode(spark, _topic_stream(spark, folder), out, new_folder(spark, "checkpoint"))
    schema = T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("user_id", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("timestamp", T.TimestampType()),
        ]
    )
    return read_layer(spark, out, schema)


def topic_stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stream and quarantine stream side by side on the topic; the quarantine folder."""
    quarantine = new_folder(spark, "quarantine")
    silver_query = jobs.start_silver(
        spark,
        jobs.decoded_events(_topic_stream(spark, folder)),
        new_folder(spark, "silver"),
        new_folder(spark, "checkpoint"),
        DEFAULT,
        "batch",
        partitions=state_partitions(spark),
        state_store="rocksdb",
    )
    quarantine_query = jobs.start_quarantine(
        spark, _topic_stream(spark, folder), quarantine, new_folder(spark, "checkpoint")
    )
    jobs.run(spark, quarantine_query)
    jobs.run(spark, silver_query)
    schema = T.StructType(
        [
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    return read_layer(spark, quarantine, schema)


def events_stream_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events streamed to a message folder in the wire format."""
    out = new_folder(spark, "messages")
    jobs.stream_publish(spark, _events_stream(spark, folder), new_folder(spark, "checkpoint"), folder=out)
    schema = T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
        ]
    )
    return read_layer(spark, out, schema)


EVENTS_SILVER_SCHEMA = T.StructType(
    [
        SILVER_SCHEMA["window"],
        T.StructField("user_id", T.LongType()),
        SILVER_SCHEMA["avg_value"],
        SILVER_SCHEMA["event_count"],
    ]
)


def _events_silver(spark: SparkSession, folder: str) -> tuple[str, str]:
    silver = new_folder(spark, "silver")
    audit = new_folder(spark, "stream_audit")
    query = jobs.start_silver(
        spark, _events_stream(spark, folder), silver, new_folder(spark, "checkpoint"), CLOUD, "file",
        partitions=state_partitions(spark),
        state_store="rocksdb",
    )
    jobs.run(spark, query, audit)
    return silver, audit


def events_silver_stream_cloud(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events streamed into silver with the cloud profile (file sink)."""
    silver, _ = _events_silver(spark, folder)
    return read_layer(spark, silver, EVENTS_SILVER_SCHEMA)


def events_stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One cloud-profile run over the shared events: rows read and silver rows written."""
    _, audit = _events_silver(spark, folder)
    return audit_totals(read_layer(spark, audit, PROGRESS_SCHEMA)).select("input_rows", "output_rows")


def events_stream_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events streamed into silver (cloud profile), then gold over it."""
    silver, _ = _events_silver(spark, folder)
    gold = new_folder(spark, "gold")
    write_gold(user_rollup(read_layer(spark, silver, EVENTS_SILVER_SCHEMA)), gold)
    return spark.read.parquet(gold).select("user_id", "total_revenue", "total_events")


PATH_ACCOUNTS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("published_rows", "input_rows", "silver_rows", "gold_rows", "gold_events")]
)


def events_published_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The whole path with its accounts: publish the shared events, stream them into silver, refresh gold.

    The silver stream reads the messages that were written, not the table. One row counts
    what was published, read and written at every stage.
    """
    messages, silver, gold = (new_folder(spark, name) for name in ("messages", "silver", "gold"))
    publish_audit, stream_audit = new_folder(spark, "publish_audit"), new_folder(spark, "stream_audit")
    jobs.stream_publish(
        spark, _events_stream(spark, folder), new_folder(spark, "checkpoint"), folder=messages, audit_path=publish_audit
    )
    jobs.bronze_to_silver(
        spark, file_stream(spark, messages, schema=T.StructType().add("value", T.BinaryType())), silver,
        new_folder(spark, "checkpoint"), DEFAULT, "batch", audit_path=stream_audit, partitions=state_partitions(spark),
        state_store="rocksdb",
    )
    gold_rows = refresh_gold(spark, silver, gold, new_folder(spark, "job_runs"))
    published, streamed = (
        audit_totals(read_layer(spark, audit, PROGRESS_SCHEMA)).first() for audit in (publish_audit, stream_audit)
    )
    gold_events = read_gold(spark, gold).agg(F.coalesce(F.sum("total_events"), F.lit(0))).first()[0]
    row = (published.output_rows, streamed.input_rows, streamed.output_rows, gold_rows, gold_events)
    return literal_rows(spark, [row], PATH_ACCOUNTS)


# Reference SQL (DuckDB, over views named like the tables) for the jobs above,
# exact when event times arrive in order: gold over the windows the final
# watermark closed.
EVENTS_STREAM_GOLD_SQL = """
WITH silver AS (
  SELECT epoch_us(ts) // 300000000 * 300000000 + 300000000 AS window_end_us, user_id,
         avg(value) AS avg_value, count(*) AS event_count
  FROM events WHERE ts IS NOT NULL GROUP BY ALL)
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events
FROM silver WHERE window_end_us <= (SELECT epoch_us(max(ts)) - 600000000 FROM events)
GROUP BY user_id"""
EVENTS_STREAM_AUDIT_SQL = """
WITH silver AS (
  SELECT epoch_us(ts) // 300000000 * 300000000 + 300000000 AS window_end_us, user_id
  FROM events WHERE ts IS NOT NULL GROUP BY ALL)
SELECT (SELECT count(*) FROM events) AS input_rows,
       (SELECT count(*) FROM silver
        WHERE window_end_us <= (SELECT epoch_us(max(ts)) - 600000000 FROM events)) AS output_rows"""
