"""Watermark, late rows, restart and sink behaviour of the silver stream.

Each input file is one micro-batch (one file per trigger, oldest file first),
so the batch boundaries and hence the watermarks are fixed.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.schemas import DEFAULT
from eventide.sources.tables import read_silver
from eventide.sources.topic import file_stream
from eventide.streaming import jobs
from eventide.streaming.sinks import batch_folder_sink
from tests.compare import assert_same

EVENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def t(text):
    return dt.datetime.fromisoformat(f"2026-01-01 {text}")


# Micro-batch inputs: (event time, user, value).
BATCHES = [
    [("10:00:00", 1, 10.0), ("10:00:30", 1, 20.0)],
    [("10:01:40", 1, 30.0)],
    [("10:01:50", 2, 5.0)],
    [("10:00:05", 1, 60.0), ("10:02:00", 2, 7.0)],
    [("10:00:50", 1, 30.0)],
    [("10:00:55", 1, 999.0), ("10:05:00", 3, 1.0)],
]


def _write_batch(folder, index, rows):
    table = pa.table(
        {
            "timestamp": pa.array([t(r[0]) for r in rows], pa.timestamp("us", tz="UTC")),
            "user_id": pa.array([r[1] for r in rows], pa.int32()),
            "value": pa.array([r[2] for r in rows], pa.float64()),
        }
    )
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _run(spark, staging, silver, checkpoint):
    events = file_stream(spark, staging, schema=EVENT_FILE_SCHEMA, max_files_per_trigger=1)
    query = jobs.start_silver(spark, events, silver, checkpoint, DEFAULT, "batch")
    return jobs.run(spark, query)


def _rows(spark, silver):
    return sorted(
        (r.window.start, r.user_id, r.avg_value, r.event_count) for r in read_silver(spark, silver).collect()
    )


def test_watermark_emits_closed_windows_and_drops_late_rows(spark, scratch):
    staging = os.path.join(scratch, "in")
    os.makedirs(staging)
    for i, rows in enumerate(BATCHES):
        _write_batch(staging, i, rows)
    silver = os.path.join(scratch, "silver")
    reports = _run(spark, staging, silver, os.path.join(scratch, "cp"))
    assert _rows(spark, silver) == [
        (t("10:00:00"), 1, 30.0, 4),
        (t("10:01:00"), 1, 30.0, 1),
        (t("10:01:00"), 2, 5.0, 1),
        (t("10:02:00"), 2, 7.0, 1),
    ]
    assert sum(r[5] for r in reports) == 9
    assert sum(r[13] for r in reports) == 1


def test_restart_resumes_without_repeating_rows(spark, scratch):
    staging = os.path.join(scratch, "in")
    os.makedirs(staging)
    silver = os.path.join(scratch, "silver")
    checkpoint = os.path.join(scratch, "cp")
    for i, rows in enumerate(BATCHES[:4]):
        _write_batch(staging, i, rows)
    _run(spark, staging, silver, checkpoint)
    assert _rows(spark, silver) == [(t("10:00:00"), 1, 30.0, 3)]
    for i, rows in enumerate(BATCHES[4:], start=4):
        _write_batch(staging, i, rows)
    _run(spark, staging, silver, checkpoint)
    assert _rows(spark, silver) == [
        (t("10:00:00"), 1, 30.0, 3),
        (t("10:01:00"), 1, 30.0, 1),
        (t("10:01:00"), 2, 5.0, 1),
        (t("10:02:00"), 2, 7.0, 1),
    ]


def test_batch_sink_skips_empty_batches_and_replays_once(spark, scratch):
    silver = os.path.join(scratch, "silver")
    sink = batch_folder_sink(silver)
    schema = "window struct<start:timestamp,end:timestamp>, user_id int, avg_value double, event_count bigint"
    sink(spark.createDataFrame([], schema), 0)
    assert not os.path.exists(silver)
    batch = spark.createDataFrame([((t("10:00:00"), t("10:01:00")), 1, 2.0, 3)], schema)
    sink(batch, 1)
    sink(batch, 1)
    assert read_silver(spark, silver).count() == 1
    assert [name.rpartition("-")[2] for name in os.listdir(silver)] == ["1"]


def test_stream_equals_batch_on_closed_windows(spark, data_dir):
    from eventide.plans import bronze, streams

    folder = f"{data_dir}/sf0.001"
    streamed = streams.topic_silver_stream(spark, folder)
    batch = bronze.topic_window_metrics_1m(spark, folder)
    last = bronze.windowable_events(spark, folder).agg(F.max("timestamp")).collect()[0][0]
    closed = batch.where(F.col("window_end") <= F.lit(last - dt.timedelta(minutes=1)))
    as_rows = [(r.window.start, r.user_id, r.avg_value, r.event_count) for r in streamed.collect()]
    expected = [(r.window_start, r.user_id, r.avg_value, r.event_count) for r in closed.collect()]
    assert_same(as_rows, expected)


def test_audit_rows_feed_the_run_summary(spark, scratch):
    from eventide.operators.progress import run_summary
    from eventide.schemas import PROGRESS_SCHEMA
    from eventide.sources.tables import read_layer

    staging = os.path.join(scratch, "in")
    os.makedirs(staging)
    for i, rows in enumerate(BATCHES):
        _write_batch(staging, i, rows)
    audit = os.path.join(scratch, "audit")
    events = file_stream(spark, staging, schema=EVENT_FILE_SCHEMA, max_files_per_trigger=1)
    query = jobs.start_silver(spark, events, os.path.join(scratch, "silver"), os.path.join(scratch, "cp"))
    jobs.run(spark, query, audit)
    summary = run_summary(read_layer(spark, audit, PROGRESS_SCHEMA)).collect()
    assert len(summary) == 1
    row = summary[0]
    assert (row.input_rows, row.output_rows, row.dropped_late) == (9, 4, 1)
    assert row.batches == 7 and row.no_data_batches == 1


def test_dropped_rows_are_exactly_the_late_arrivals(spark, scratch):
    from eventide.operators.lateness import dropped_rows
    from eventide.schemas import PROGRESS_SCHEMA
    from eventide.sources.tables import read_layer

    staging = os.path.join(scratch, "in")
    os.makedirs(staging)
    for i, rows in enumerate(BATCHES):
        _write_batch(staging, i, rows)
    silver, audit = os.path.join(scratch, "silver"), os.path.join(scratch, "audit")
    events = file_stream(spark, staging, schema=EVENT_FILE_SCHEMA, max_files_per_trigger=1)
    jobs.run(spark, jobs.start_silver(spark, events, silver, os.path.join(scratch, "cp")), audit)
    arrivals = [
        (t(f"11:00:0{batch}"), 0, batch * 10 + n, user, t(when), value)
        for batch, rows in enumerate(BATCHES)
        for n, (when, user, value) in enumerate(rows)
    ]
    valid = spark.createDataFrame(
        arrivals, "broker_ts timestamp, partition int, offset bigint, user_id int, timestamp timestamp, value double"
    )
    final = read_layer(spark, audit, PROGRESS_SCHEMA).agg(F.max("watermark")).first()[0]
    got = dropped_rows(valid, read_silver(spark, silver), F.lit(final).cast("timestamp")).collect()
    assert [(r.offset, r.user_id, r.timestamp) for r in got] == [(50, 1, t("10:00:55"))]


def _write_topic_file(folder, index, payloads):
    # Made-up topic messages for the test.
    table = pa.table(
        {
            "key": pa.array([None] * len(payloads), pa.binary()),
            "value": pa.array(payloads, pa.binary()),
            "topic": pa.array(["events"] * len(payloads)),
            "partition": pa.array([0] * len(payloads), pa.int32()),
            "offset": pa.array([index * 100 + i for i in range(len(payloads))], pa.int64()),
            "timestamp": pa.array([t("11:00:00")] * len(payloads), pa.timestamp("us", tz="UTC")),
            "timestamp_type": pa.array([0] * len(payloads), pa.int32()),
        }
    )
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def test_decode_and_publish_streams_write_each_row_once_across_a_restart(spark, scratch):
    from eventide.schemas import TOPIC_SCHEMA

    topic, decoded, checkpoint = (os.path.join(scratch, p) for p in ("topic", "decoded", "cp"))
    os.makedirs(topic)
    good = b'{"user_id": 1, "value": 2.5, "timestamp": "2026-01-01T10:00:00+00:00"}'
    _write_topic_file(topic, 0, [good, b"not json", good])
    jobs.stream_decode(spark, file_stream(spark, topic, schema=TOPIC_SCHEMA), decoded, checkpoint)
    _write_topic_file(topic, 1, [good, b"{}"])
    jobs.stream_decode(spark, file_stream(spark, topic, schema=TOPIC_SCHEMA), decoded, checkpoint)
    rows = spark.read.parquet(decoded).collect()
    assert sorted(r.offset for r in rows) == [0, 2, 100]

    events_dir, messages, publish_cp = (os.path.join(scratch, p) for p in ("events", "messages", "pcp"))
    os.makedirs(events_dir)
    schema = "event_id bigint, user_id bigint, value double, timestamp timestamp"
    spark.createDataFrame([(1, 1, 2.0, t("10:00:00"))], schema).write.parquet(f"{events_dir}/a")
    stream_schema = T.StructType.fromDDL(schema)
    jobs.stream_publish(spark, file_stream(spark, f"{events_dir}/*", schema=stream_schema), publish_cp, folder=messages)
    spark.createDataFrame([(2, None, float("nan"), None)], schema).write.parquet(f"{events_dir}/b")
    jobs.stream_publish(spark, file_stream(spark, f"{events_dir}/*", schema=stream_schema), publish_cp, folder=messages)
    published = {r.event_id: bytes(r.value).decode() for r in spark.read.parquet(messages).collect()}
    assert published == {
        1: '{"user_id":1,"value":2.0,"timestamp":"2026-01-01T10:00:00.000000+00:00"}',
        2: '{"value":"NaN"}',
    }


def test_checkpoints_on_a_disk_are_written_without_the_shell(spark, scratch):
    with jobs.query_settings(spark, checkpoint=scratch):
        assert spark.conf.get(jobs.CHECKPOINT_FILES) == jobs.BY_RENAMING
    assert spark.conf.get(jobs.CHECKPOINT_FILES, None) is None
    with jobs.query_settings(spark):
        assert spark.conf.get(jobs.CHECKPOINT_FILES, None) is None
    spark.conf.set(jobs.CHECKPOINT_FILES, "org.example.Own")  # a made-up class
    try:
        with jobs.query_settings(spark, checkpoint=scratch):
            assert spark.conf.get(jobs.CHECKPOINT_FILES) == "org.example.Own"
    finally:
        spark.conf.unset(jobs.CHECKPOINT_FILES)
