"""Archive, distinct events, campaigns, gold history and clean silver, with hand-written results.

All messages here are made up for the tests.
"""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import archive, audits, campaigns, decoding, rollup
from eventide.plans import streams
from eventide.schemas import SHARED_EVENTS_SCHEMA, SILVER_SCHEMA, TOPIC_SCHEMA

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """Messages of (partition, offset, hours after the start of the first day, payload)."""
    full = [(None, p and p.encode(), "events", part, off, DAY + dt.timedelta(hours=h), 0) for part, off, h, p in rows]
    return spark.createDataFrame(full, TOPIC_SCHEMA)


def _event(user, value, minute, extra=""):
    return f'{{"user_id": {user}, "value": {value}, "timestamp": "2026-01-01T10:{minute:02}:00Z"{extra}}}'


@pytest.mark.parametrize("block", [1_000_000, 3])
def test_arrival_report_counts_copies_and_gaps(spark, block):
    messages = _messages(spark, [
        (0, 5, 1, "a"), (0, 5, 1, "a"), (0, 6, 2, None), (0, 9, 30, "b"), (0, 10, 3, "c"), (0, 20, 31, "b"), (1, 7, 1, "a"),
    ])
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert sorted(map(tuple, archive.arrival_report(messages, block).collect())) == [
        (first, 0, 3, 1, 5, 10, 0), (first, 1, 1, 0, 7, 7, 0), (second, 0, 2, 0, 9, 20, 2 + 9),
    ]


def test_archive_takes_every_message_once(spark, scratch):
    path = os.path.join(scratch, "archive")
    rows = [(0, 1, 1, "a"), (0, 1, 1, "a"), (0, 2, 1, None), (0, 3, 30, "not json"), (1, 1, 1, "a")]
    archive.archive_messages(_messages(spark, rows), path)
    archive.archive_messages(_messages(spark, rows), path)
    archive.archive_messages(_messages(spark, [*rows, (0, 4, 30, "b")]), path)
    stored = spark.read.parquet(path).select("partition", "offset", F.col("value").cast("string"), F.col("arrival_date").cast("string"))
    assert sorted(map(tuple, stored.collect())) == [
        (0, 1, "a", "2026-01-01"), (0, 2, None, "2026-01-01"), (0, 3, "not json", "2026-01-02"), (0, 4, "b", "2026-01-02"),
        (1, 1, "a", "2026-01-01"),
    ]


def test_events_count_once_however_often_they_are_sent(spark):
    one, spaced, other = _event(1, 4.0, 0), _event(1, 4.0, 0).replace(": ", ":"), _event(1, 10.0, 1)
    rows = [(0, 1, 1, one), (0, 2, 1, spaced), (0, 3, 1, other), (0, 4, 1, _event("null", "null", 1)), (0, 5, 1, "{}")]
    once = rollup.rollup_of_distinct_events(_messages(spark, rows)).collect()
    assert {tuple(r) for r in once} == {(1, 7.0, 3, 0), (None, None, 1, 0)}
    again = rollup.rollup_of_distinct_events(_messages(spark, [*rows, rows[0], (1, 9, 30, one), (1, 10, 30, other)])).collect()
    assert {tuple(r) for r in again} == {(1, 7.0, 3, 3), (None, None, 1, 0)}


def test_campaigns_are_compared_unescaped_and_otherwise_exactly(spark):
    rows = [
        _event(1, 2.0, 0, ', "campaign": "été"'), _event(1, 3.0, 1, ', "campaign": "\\u00e9t\\u00e9"'),
        _event(2, "null", 1, ', "\\u0063ampaign": "été"'), _event(2, 1.0, 1, ', "campaign": " été"'), _event(2, 1.5, 1),
        _event("null", '"NaN"', 1, ', "campaign": null'), _event(3, 1.0, 1, ', "meta": {"campaign": "inner"}'), '{"campaign": "été"}',
    ]
    got = campaigns.campaign_metrics(_messages(spark, [(0, n, 1, p) for n, p in enumerate(rows)])).collect()
    day = DAY.date()
    assert {tuple(r) for r in got} == {(day, "été", 3, 2, 5.0), (day, " été", 1, 1, 1.0), (day, None, 3, 2, 2.5)}


def _silver(spark, rows):
    """Silver of (days after the first, user, mean, count); a null day gives no window start."""
    window = lambda d: (None, None) if d is None else (DAY + dt.timedelta(days=d), DAY + dt.timedelta(days=d, minutes=1))
    return spark.createDataFrame([(window(d), *rest) for d, *rest in rows], SILVER_SCHEMA)


def test_history_gives_the_gold_of_every_day(spark):
    silver = _silver(spark, [
        (1, 1, 20.0, 2), (0, 1, 10.0, 1), (1, 1, 60.0, 1), (0, None, None, 4), (2, None, 8.0, 1), (None, 1, 99.0, 9),
        (0, 2, float("nan"), 1), (3, 2, 1.0, 1),
    ])
    got = {(r.day.day, r.user_id): (r.total_revenue, r.total_events) for r in rollup.rollup_history(silver).collect()}
    assert math.isnan(got.pop((1, 2))[0]) and math.isnan(got.pop((4, 2))[0])
    assert got == {(1, 1): (10.0, 1), (2, 1): (30.0, 4), (1, None): (None, 4), (3, None): (8.0, 5)}


def test_clean_silver_leaves_out_copies_and_broken_rows(spark):
    rows = [(0, 1, 2.0, 1), (0, 1, 2.0, 1), (0, 1, 4.0, 1), (1, None, None, 1), (1, None, None, 1), (0, 2, float("nan"), 1), (0, 3, 1.0, 0), (None, 4, 1.0, 1)]
    got = rollup.user_rollup(audits.clean_silver(_silver(spark, rows))).collect()
    assert {tuple(r) for r in got} == {(1, 3.0, 2), (None, None, 1)}


def test_published_events_are_counted_at_every_stage(spark, scratch):
    at = lambda minute: dt.datetime(2026, 1, 1, 10, minute)
    rows = [(1, at(0), 1, "x", 2.0, None), (2, at(0), 1, "x", 4.0, None), (2, at(0), 1, "x", 4.0, None), (3, None, 5, "x", 1.0, None),
            (4, at(1), 2**40, "x", None, None), (5, at(9), 7, "x", 1.0, None)]
    spark.createDataFrame(rows, SHARED_EVENTS_SCHEMA).write.parquet(f"{scratch}/events.parquet")
    assert tuple(streams.events_published_to_gold(spark, scratch).first()) == (6, 6, 2, 2, 4)


def test_only_one_object_alone_is_an_event(spark):
    event = _event(1, 2.0, 0)
    alone = event.replace('"user_id"', '"meta": {"a": {}}, "user_id"')
    payloads = [event, alone, event + ',"b":2', event + ',"event":' + _event(2, 3.0, 0), event + "}", event + " , \"complete\":1",
                '{"user_id": 1, "timestamp": "1767261600", "meta": {"timestamp": 1767261600}}', '{"user_id": 1, "timestamp": 1767261600}']
    rows = [(0, n, 1, p) for n, p in enumerate(payloads)]
    decoded = decoding.decode_messages(_messages(spark, rows)).orderBy("offset").collect()
    assert [r.user_id for r in decoded] == [1, 1, None, None, None, None, 1, 1]
    assert [r.timestamp is not None for r in decoded] == [True, True, False, False, False, False, False, True]
