"""Readers, stream options and the event generator."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.publishing import encode_events
from eventide.sources.synthetic import synthetic_events
from eventide.sources.tables import read_gold, read_silver, spread
from eventide.sources.topic import kafka_options, object_store_conf


def test_generated_events_follow_the_producer_rules(spark):
    df = synthetic_events(spark, 5000, seed=42)
    stats = df.agg(
        F.min("user_id"), F.max("user_id"), F.min("value"), F.max("value"), F.count("*"), F.countDistinct("timestamp")
    ).collect()[0]
    assert stats[0] >= 1 and stats[1] <= 100
    assert stats[2] >= 0.1 and stats[3] <= 50.0
    assert stats[4] == 5000 and stats[5] == 5000
    assert df.where(F.round("value", 2) != F.col("value")).count() == 0


def test_generated_events_do_not_depend_on_partitions(spark):
    a = synthetic_events(spark, 2000, seed=7, partitions=3).collect()
    b = synthetic_events(spark, 2000, seed=7, partitions=11).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(synthetic_events(spark, 2000, seed=8).collect())


def test_generated_events_encode_to_the_wire_format(spark):
    for row in encode_events(synthetic_events(spark, 20, seed=1)).collect():
        body = json.loads(bytes(row.value))
        assert list(body) == ["user_id", "value", "timestamp"]
        assert isinstance(body["user_id"], int) and isinstance(body["value"], float)
        assert body["timestamp"].endswith("+00:00") and len(body["timestamp"]) == 32
        assert row.key is None


def test_missing_layer_folders_read_as_empty(spark, scratch):
    assert read_silver(spark, f"{scratch}/none").count() == 0
    assert read_gold(spark, f"{scratch}/none").schema.names == ["user_id", "total_revenue", "total_events"]


def test_spread_only_shuffles_small_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, cores * 2)
    assert spread(many) is many


def test_connector_options():
    assert kafka_options("b:9092", "t") == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "t",
        "startingOffsets": "latest",
    }
    # Made-up endpoint and credentials for the test.
    conf = object_store_conf("http://store:9000", "key", "secret")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"


def test_literal_rows_keep_types_nulls_and_instants(spark):
    import datetime as dt
    import math

    from eventide.schemas import JOB_RUNS_SCHEMA
    from eventide.sources.tables import literal_rows

    utc = dt.timezone.utc
    rows = [
        ("a", "job", dt.datetime(2026, 1, 1, 10, tzinfo=utc), None, "FAILED", None, 2, 'line "one"\nline two'),
        ("b", "job", dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=2))), None, "OK", 5, 1, None),
    ] * 150
    df = literal_rows(spark, rows, JOB_RUNS_SCHEMA)
    assert df.schema.simpleString() == JOB_RUNS_SCHEMA.simpleString()
    got = df.collect()
    assert len(got) == 300
    assert {r.started_at for r in got} == {dt.datetime(2026, 1, 1, 10)}
    assert got[0].error_message == 'line "one"\nline two' and got[1].rows_written == 5
    assert literal_rows(spark, [], JOB_RUNS_SCHEMA).count() == 0
    nan = literal_rows(spark, [(math.nan,)], T.StructType([T.StructField("x", T.DoubleType())])).first().x
    assert math.isnan(nan)


def test_publishing_a_table_offline_appends_wire_messages(spark, scratch):
    from eventide.operators.publishing import decode_events, write_messages

    events = synthetic_events(spark, 50, seed=3)
    folder = f"{scratch}/topic"
    write_messages(encode_events(events, carry=["event_id"]), folder=folder)
    write_messages(encode_events(events, carry=["event_id"]), folder=folder)
    back = decode_events(spark.read.parquet(folder), carry=["event_id"])
    assert back.count() == 100
    assert sorted(back.distinct().collect()) == sorted(events.collect())


def test_generated_stream_matches_the_generated_table(spark, scratch):
    from eventide.sources.synthetic import synthetic_event_stream

    query = (
        synthetic_event_stream(spark, rows_per_second=50, seed=9)
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/cp")
        .start()
    )
    try:
        query.processAllAvailable()
        deadline = 60
        while spark.read.parquet(f"{scratch}/out").count() < 20 and deadline > 0:
            query.processAllAvailable()
            deadline -= 1
    finally:
        query.stop()
    streamed = spark.read.parquet(f"{scratch}/out").collect()
    assert len(streamed) >= 20
    table = {r.event_id: r for r in synthetic_events(spark, max(r.event_id for r in streamed) + 1, seed=9).collect()}
    assert all(r == table[r.event_id] for r in streamed)
