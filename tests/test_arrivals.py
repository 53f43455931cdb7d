"""The topic replayed by arrival hour: late events, live counters, repairs and whole batches.

All messages here are made up for the tests.
"""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.operators.windows import window_metrics
from eventide.schemas import SILVER_SCHEMA, TOPIC_SCHEMA
from eventide.sources.batches import add_batch, replace_batches
from eventide.sources.tables import read_silver

UTC = dt.timezone.utc
MINUTE = dt.timedelta(minutes=1)
START = dt.datetime(2026, 1, 1, 22, tzinfo=UTC)


def _arrivals():
    """(arrival, event time or None, user, value): hours 0 to 5 without hour 3; a tenth of the events come hours late."""
    draw = random.Random(4)
    rows = []
    for _ in range(400):
        arrival = START + dt.timedelta(hours=draw.choice([0, 1, 2, 4, 5]), seconds=draw.randrange(3600))
        late = draw.choice([5, 30] * 9 + [5000, 12000])
        rows.append((arrival, arrival - dt.timedelta(seconds=late), draw.choice([1, 1, 2, None]), draw.choice([2.0, 3.5, None])))
    return [*rows, rows[0], (START, None, 1, 1.0)]


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    rows = _arrivals()
    folder = str(tmp_path_factory.mktemp("topic"))
    messages = []
    for n, (arrival, time, user, value) in enumerate(rows):
        fields = {"user_id": user, "value": value, "timestamp": time and time.isoformat()}
        payload = json.dumps({k: v for k, v in fields.items() if v is not None}).encode()
        messages.append((None, payload, "events", n % 2, n // 2, arrival, 0))
    spark.createDataFrame(messages, TOPIC_SCHEMA).write.parquet(f"{folder}/ad_messages.parquet")
    return folder, rows


def _window_end(time):
    return time.replace(second=0, microsecond=0) + MINUTE


def _simulate(rows, behind, hours=1):
    """Replay by the rule: an event is dropped if its window was closed ``behind`` periods with messages ago.

    Returns the kept values by (window end, user), the last watermark, and per period its start,
    input rows, late events and the watermark after it.
    """
    kept, latest, periods = defaultdict(list), START - dt.timedelta(days=1), []
    period = lambda row: int(row[0].timestamp()) // (3600 * hours)
    for number in sorted(set(map(period, rows))):
        batch = [row for row in rows if period(row) == number]
        closed = periods[-behind][3] if len(periods) >= behind else START - dt.timedelta(days=1)
        late = [row for row in batch if row[1] and _window_end(row[1]) <= closed]
        for _, time, user, value in batch:
            if time and _window_end(time) > closed:
                kept[_window_end(time), user].append(value)
        latest = max([latest, *[row[1] for row in batch if row[1]]])
        periods.append((number * 3600 * hours, len(batch), late, latest - MINUTE))
    return kept, latest - MINUTE, periods


def _silver(kept, last):
    rows = set()
    for (end, user), values in kept.items():
        if end <= last:
            known = [v for v in values if v is not None]
            rows.add((end, user, round(sum(known) / len(known), 9) if known else None, len(values)))
    return rows


def _stored(df):
    ends = df.select(F.unix_seconds("window.end").alias("end"), "user_id", F.round("avg_value", 9).alias("avg"), "event_count")
    rows = [(dt.datetime.fromtimestamp(r.end, UTC), r.user_id, r.avg, r.event_count) for r in ends.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _row(spark, user, n):
    start = dt.datetime(2026, 1, 1, 10)
    return spark.createDataFrame([((start, start + MINUTE), user, 1.0, n)], SILVER_SCHEMA)


def test_replaced_batches_leave_together(spark, scratch):
    silver = os.path.join(scratch, "silver")
    for user in (1, 2, 3):
        add_batch(_row(spark, user, user), silver, str(user))
    before = read_silver(spark, silver)
    replace_batches(_row(spark, 9, 9), silver, ["batch_id=1", "batch_id=2"])
    assert sorted(r.user_id for r in read_silver(spark, silver).collect()) == [3, 9]
    assert sorted(r.user_id for r in before.collect()) == [1, 2, 3]
