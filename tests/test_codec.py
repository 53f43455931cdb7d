"""Decoding and encoding of the wire format, against a plain-Python reading of the rules."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from eventide.functions.codec import decode_payload, defect_reason, encode_event
from eventide.operators.decoding import decode_messages, payload_defect_counts, quarantine

BASE = {"user_id": 1, "value": 2.5, "timestamp": "2026-01-01T10:00:00+00:00"}
TEN = dt.datetime(2026, 1, 1, 10, 0)


def python_decode(payload: bytes | None):
    """The decoding rules written directly in Python: (user_id, value, timestamp, reason)."""
    if payload is None or len(payload) == 0:
        return None, None, None, "empty"
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None, None, None, "not_object"
    if not isinstance(obj, dict):
        return None, None, None, "not_object"
    u = obj.get("user_id")
    user = u if isinstance(u, int) and not isinstance(u, bool) and -(2**31) <= u < 2**31 else None
    v = obj.get("value")
    if isinstance(v, bool):
        value = None
    elif isinstance(v, (int, float)):
        value = float(v)
    else:
        value = math.nan if v == "NaN" else None
    t = obj.get("timestamp")
    ts = None
    if isinstance(t, int) and not isinstance(t, bool):
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
    elif isinstance(t, str):
        try:
            parsed = dt.datetime.fromisoformat(t)
            if parsed.tzinfo is not None:
                parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
            ts = parsed
        except ValueError:
            ts = None
    return user, value, ts, None if ts is not None else "no_time"


def _payload(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body).encode()


# Each case changes one thing in BASE (made-up payloads for the test).
CASES = [
    (_payload(), (1, 2.5, TEN)),
    (_payload(campaign="x"), (1, 2.5, TEN)),
    (_payload(timestamp="2026-01-01T10:00:00.123456+00:00"), (1, 2.5, TEN.replace(microsecond=123456))),
    (_payload(timestamp="2026-01-01T12:00:00+02:00"), (1, 2.5, TEN)),
    (_payload(timestamp="2026-01-01 10:00:00"), (1, 2.5, TEN)),
    (_payload(timestamp=1767261600), (1, 2.5, TEN)),
    (_payload(value=2), (1, 2.0, TEN)),
    (_payload(value=KeyError), (1, None, TEN)),
    (_payload(value="2.5"), (1, None, TEN)),
    (_payload(value="NaN"), (1, math.nan, TEN)),
    (_payload(user_id="7"), (None, 2.5, TEN)),
    (_payload(user_id=3000000000), (None, 2.5, TEN)),
    (_payload(timestamp="junk"), (1, 2.5, None)),
    (b'{"user_id": 1, "value": 2.5, "timest', (None, None, None)),
    (_payload(timestamp=1767261600.5), (1, 2.5, TEN.replace(microsecond=500000))),
    (_payload(timestamp=1767261600.0), (1, 2.5, TEN)),
    (_payload(timestamp="12:30"), (1, 2.5, None)),
    (b"{'user_id': 1, 'value': 2.5}", (None, None, None)),
    (_payload() + b" more", (None, None, None)),
    (_payload() + _payload(), (None, None, None)),
    (_payload() + b"}", (None, None, None)),
    (b'{"user_id": 1, "value": NaN}', (1, math.nan, None)),
    (b"not json", (None, None, None)),
    (b"[1, 2.5, \"2026-01-01T10:00:00+00:00\"]", (None, None, None)),
    (b"{}", (None, None, None)),
    (b"", (None, None, None)),
    (None, (None, None, None)),
    (b"null", (None, None, None)),
    (b'{"user_id": 1, "value": 2.5, "timestamp": "2026-01-01T10:00:00", "c": "\xff"}', (None, None, None)),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_dirty_payload_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "i int, value binary")
    rows = df.select("i", decode_payload(F.col("value")).alias("e")).select("i", "e.*").orderBy("i").collect()
    for row, (payload, expected) in zip(rows, CASES):
        got = (row.user_id, row.value, row.timestamp)
        assert all(_same(g, e) for g, e in zip(got, expected)), (payload, got, expected)


def test_decoder_matches_python_rules_on_odd_table(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/odd/ad_messages.parquet")
    decoded = (
        messages.select(
            "value",
            decode_payload(F.col("value")).alias("e"),
        )
        .select("value", "e.*", defect_reason(F.col("value"), F.col("e.timestamp")).alias("reason"))
        .collect()
    )
    assert len(decoded) == messages.count()
    for row in decoded:
        user, value, ts, reason = python_decode(row["value"])
        assert row.user_id == user
        assert _same(row[2], value)
        assert row.timestamp == ts
        assert row.reason == reason


def test_quarantine_and_defect_counts_agree(spark, data_dir):
    messages = spark.read.parquet(f"{data_dir}/odd/ad_messages.parquet")
    counts = {r.defect: r.messages for r in payload_defect_counts(messages).collect()}
    assert set(counts) == {"empty", "not_object", "no_time", "null_user", "null_value", "nan_value", "clean"}
    quarantined = quarantine(messages)
    by_reason = {r.reason: r["count"] for r in quarantined.groupBy("reason").count().collect()}
    for reason in ("empty", "not_object", "no_time"):
        assert counts[reason] == by_reason.get(reason, 0)
    with_time = decode_messages(messages).where("timestamp IS NOT NULL").count()
    assert counts["empty"] + counts["not_object"] + counts["no_time"] + with_time == messages.count()


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_encode_decode_roundtrip(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = [
            (1, 2.5, dt.datetime(2026, 1, 1, 10, 0, 0, 123456)),
            (2, math.nan, None),
            (None, None, dt.datetime(2026, 1, 1)),
            (3000000000, 1e-7, dt.datetime(1999, 12, 31, 23, 59, 59, 999999)),
            (4, 123456789.125, dt.datetime(2026, 3, 8, 2, 30)),
        ]
        df = spark.createDataFrame(rows, "user_id long, value double, ts timestamp_ntz")
        from eventide.functions.timefn import ntz_as_utc

        typed = df.select("user_id", "value", ntz_as_utc(F.col("ts")).alias("timestamp"))
        wire = typed.select(encode_event(F.col("user_id"), F.col("value"), F.col("timestamp")).alias("value"))
        texts = [bytes(r.value).decode() for r in wire.collect()]
        assert texts[0] == '{"user_id":1,"value":2.5,"timestamp":"2026-01-01T10:00:00.123456+00:00"}'
        assert texts[1] == '{"user_id":2,"value":"NaN"}'
        back = wire.select(decode_payload(F.col("value")).alias("e")).select("e.*").collect()
        for (u, v, ts), got in zip(rows, back):
            assert got.user_id == (u if u is not None and u < 2**31 else None)
            assert _same(got.value, v)
            assert got.timestamp == ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_set_aside_writes_quarantine_and_passes_the_rest(spark, data_dir, scratch):
    from eventide.operators.decoding import set_aside

    messages = spark.read.parquet(f"{data_dir}/odd/ad_messages.parquet")
    kept = set_aside(messages, f"{scratch}/quarantine")
    set_aside_rows = spark.read.parquet(f"{scratch}/quarantine").count()
    assert kept.count() + set_aside_rows == messages.count()
    assert kept.where("timestamp IS NULL").count() == 0
