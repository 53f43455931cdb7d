"""Streaming jobs: topic to silver, topic to events, quarantine, events to topic.

Each job takes a streaming DataFrame (Kafka or a folder of files), output
and checkpoint folders, and a trigger. With the default ``availableNow``
trigger a job processes what is there, runs a last no-data batch that lets
the watermark close windows, and stops; with a processing-time trigger it
runs until stopped.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.decoding import decode_windowable, quarantine
from eventide.operators.publishing import encode_events
from eventide.operators.windows import window_metrics
from eventide.schemas import DEFAULT, Profile
from eventide.sources.batches import file_system
from eventide.streaming.audit import observe_output, recorder, write_audit
from eventide.streaming.sinks import start_batch_sink, start_file_sink


def silver_stream(events: DataFrame, profile: Profile = DEFAULT, key: str = "user_id") -> DataFrame:
    """Watermarked tumbling-window metrics of an event stream, in silver layout.

    The watermark in force for a micro-batch is the latest event time of the
    earlier batches minus the delay. A window is emitted once, when that
    watermark reaches its end. Spark judges lateness one batch behind: a row
    is dropped when its window ended at or before the watermark of the
    previous micro-batch.
    """
    return window_metrics(events, window=profile.window, delay=profile.delay, key=key).select(
        "window", key, "avg_value", "event_count"
    )


def decoded_events(messages: DataFrame) -> DataFrame:
    """Topic messages decoded into events that carry a time."""
    return decode_windowable(messages, keep=[])


def run(spark: SparkSession, query, audit_path: str | None = None) -> list[tuple]:
    """Wait for a query started with an ``availableNow`` trigger; optionally write its audit rows."""
    rec = recorder(spark)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    rows = rec.wait(str(query.id))
    if audit_path is not None:
        write_audit(spark, rows, audit_path)
    return rows


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
BY_RENAMING = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def query_settings(
    spark: SparkSession, partitions: int | None = None, state_store: str | None = None, no_data_batches: bool | None = None,
    checkpoint: str | None = None,
):
    """Start queries with their own state settings, leaving the session as it was.

    A streaming query copies the session settings when it starts, and its
    first run fixes the number of state partitions in the checkpoint.
    ``state_store="rocksdb"`` keeps window state in RocksDB on local disk
    (with changelog checkpoints) instead of on the JVM heap, for large state.
    ``no_data_batches=False`` lets windows wait for the next messages to be closed.
    If the ``checkpoint`` lies on a local or mounted disk, its files are written through Hadoop's
    plain file system: Spark's default asks the shell about every file there, several times per micro-batch.
    A manager of checkpoint files that the session names itself is kept.
    """
    wanted = {}
    if checkpoint is not None and file_system(spark, checkpoint)[0].getScheme() == "file" and not spark.conf.get(CHECKPOINT_FILES, None):
        wanted[CHECKPOINT_FILES] = BY_RENAMING
    if partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    if state_store == "rocksdb":
        wanted["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
        wanted["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    if no_data_batches is not None:
        wanted["spark.sql.streaming.noDataMicroBatches.enabled"] = str(no_data_batches).lower()
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_silver(
    spark: SparkSession,
    events: DataFrame,
    silver_path: str,
    checkpoint: str,
    profile: Profile = DEFAULT,
    sink: str = "batch",
    trigger: dict | None = None,
    name: str | None = None,
    key: str = "user_id",
    partitions: int | None = None,
    state_store: str | None = None,
    **sink_options,
):
    """Start the silver stream of an event stream into ``silver_path``.

    ``sink="batch"`` appends per micro-batch through ``foreachBatch`` (replay
    safe by batch id); ``sink="file"`` uses the streaming file sink. The rows
    written per batch are observed for the audit. ``partitions`` sets the
    number of state partitions of a new checkpoint (default: the session's
    shuffle partitions); ``state_store="rocksdb"`` keeps the state in RocksDB. Further
    options go to the sink.
    """
    rec = recorder(spark)
    out = observe_output(silver_stream(events, profile, key=key))
    starter = start_batch_sink if sink == "batch" else start_file_sink
    with query_settings(spark, partitions, state_store, checkpoint=checkpoint), rec.following():
        query = starter(out, silver_path, checkpoint, trigger=trigger, name=name, **sink_options)
    return query


def bronze_to_silver(
    spark: SparkSession,
    messages: DataFrame,
    silver_path: str,
    checkpoint: str,
    profile: Profile = DEFAULT,
    sink: str = "batch",
    trigger: dict | None = None,
    audit_path: str | None = None,
    name: str | None = None,
    partitions: int | None = None,
    state_store: str | None = None,
) -> list[tuple]:
    """Decode a topic stream and append its closed windows to silver; run to the end."""
    query = start_silver(
        spark, decoded_events(messages), silver_path, checkpoint, profile, sink, trigger, name,
        partitions=partitions,
        state_store=state_store,
    )
    return run(spark, query, audit_path)


def start_quarantine(
    spark: SparkSession, messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
):
    """Start appending messages without a usable event time to a quarantine folder."""
    rec = recorder(spark)
    with rec.following():
        query = start_file_sink(quarantine(messages), path, checkpoint, trigger=trigger)
    return query


def stream_decode(
    spark: SparkSession, messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> list[tuple]:
    """Append every decoded message with an event time to a Parquet folder; run to the end.

    No aggregation and no watermark: late rows are kept.
    """
    rec = recorder(spark)
    events = decode_windowable(messages)
    with rec.following():
        query = start_file_sink(events, path, checkpoint, trigger=trigger)
    return run(spark, query)


def stream_publish(
    spark: SparkSession,
    events: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    kafka: dict | None = None,
    topic: str | None = None,
    trigger: dict | None = None,
    audit_path: str | None = None,
) -> list[tuple]:
    """Publish an event stream as unkeyed wire-format messages; run to the end.

    To a Kafka topic (at least once) or, offline, to a Parquet folder through
    the file sink (exactly once). ``event_id`` is carried beside the message
    in the folder. The audit rows count the messages published per micro-batch.
    """
    rec = recorder(spark)
    messages = observe_output(encode_events(events, carry=["event_id"]))
    if kafka is not None:
        writer = (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .options(**kafka)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
        )
        with rec.following():
            query = writer.start()
    else:
        with rec.following():
            query = start_file_sink(messages, folder, checkpoint, trigger=trigger)
    return run(spark, query, audit_path)

