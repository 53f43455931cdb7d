"""Wire codec of the event topic: UTF-8 JSON objects with user_id, value, timestamp.

Decoding is permissive, as the stream decoder has always been: a field that is
missing, null or of the wrong type becomes null, extra keys are ignored, and a
payload that is not one JSON object decodes to three nulls. All of it runs in
the JVM (``from_json``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import EVENT_SCHEMA

# Text without a zone is read as UTC whatever the session time zone is.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC", "allowSingleQuotes": "false"}

# Microseconds and an explicit +00:00 offset, as the producer writes times.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ENCODE_OPTIONS = {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"}

# Reasons a message cannot be windowed, in the order they are tested.
EMPTY = "empty"
NOT_OBJECT = "not_object"
NO_TIME = "no_time"


def payload_text(value: Column) -> Column:
    """The payload bytes as text; null unless they are valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _wrapped(value: Column) -> Column:
    """The payload inside an object of its own, whose last key shows that the payload ended where it should."""
    return F.concat(F.lit('{"event":'), payload_text(value), F.lit(',"complete":1}'))


def _is_alone(value: Column) -> Column:
    """Whether no further fields follow the payload's object, as in ``{...},"b":2``.

    They would pass for fields of the wrapping object, so its keys are counted where that can be the case.
    """
    may_follow = payload_text(value).rlike(r'\}\s*,\s*"')
    return F.when(may_follow, F.size(F.json_object_keys(_wrapped(value))) == 2).otherwise(True)


def decode_payload(value: Column) -> Column:
    """Decode payload bytes into a struct<user_id int, value double, timestamp timestamp>.

    Only a payload that is exactly one JSON object counts: single quotes, or
    anything before or after the object, make it invalid. A bare NaN is
    accepted as a number. A time is text with a date, or a number of epoch
    seconds, whole or not. The struct itself may be null (null or invalid
    payload); its fields are then read as null too.
    """
    text = payload_text(value)
    # A time given as a number is read from a second copy of the payload, which other payloads do without.
    unquoted = F.when(text.rlike(r'"timestamp"\s*:\s*-?\d'), F.concat(F.lit(',"number":'), text)).otherwise("")
    whole = f"event {EVENT_SCHEMA.simpleString()}, number struct<timestamp: double>, complete int"
    parsed = F.from_json(F.concat(F.lit('{"event":'), text, unquoted, F.lit(',"complete":1}')), whole, DECODE_OPTIONS)
    # A time of day without a date is read as today's; only recent times need the test.
    dateless = F.coalesce(payload_text(value).rlike(r'"timestamp"\s*:\s*"\s*T?\d{1,2}:'), F.lit(False))

    def strict(row: Column) -> Column:
        time, seconds = row["event"]["timestamp"], row["number"]["timestamp"]
        from_number = F.when(F.abs(seconds) < 1e11, F.timestamp_micros(F.round(seconds * 1_000_000).cast("bigint")))
        time = F.when(time.isNull(), from_number).when((time > F.date_sub(F.current_date(), 2)) & dateless, F.lit(None)).otherwise(time)
        event = F.struct(row["event"]["user_id"].alias("user_id"), row["event"]["value"].alias("value"), time.alias("timestamp"))
        return F.when((row["complete"] == 1) & row["event"].isNotNull() & _is_alone(value), event)

    # Going through an array parses the payload once for all fields.
    return F.get(F.transform(F.array(parsed), strict), F.lit(0))


def _is_object(value: Column) -> Column:
    parsed = F.from_json(_wrapped(value), "event struct<user_id string>, complete int", DECODE_OPTIONS)
    return F.coalesce(parsed["event"].isNotNull() & (parsed["complete"] == 1) & _is_alone(value), F.lit(False))


def defect_reason(value: Column, decoded_time: Column) -> Column:
    """Why a message has no usable event time; null when it has one.

    ``empty``: null or zero bytes. ``not_object``: not one JSON object (not
    JSON, cut short, not UTF-8, an array or a bare literal). ``no_time``: an
    object whose timestamp is missing, null or not a time. The object test
    parses the payload again, but only for the rare rows without a time.
    """
    return (
        F.when(decoded_time.isNotNull(), F.lit(None).cast("string"))
        .when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY))
        .when(~_is_object(value), F.lit(NOT_OBJECT))
        .otherwise(F.lit(NO_TIME))
    )


def encode_event(user_id: Column, value: Column, timestamp: Column) -> Column:
    """Encode one event as the producer does: UTF-8 JSON bytes, null fields left out.

    NaN and infinite values are written as the strings "NaN", "Infinity" and
    "-Infinity", which the decoder reads back as the same doubles.
    """
    payload = F.struct(user_id.alias("user_id"), value.alias("value"), timestamp.alias("timestamp"))
    return F.encode(F.to_json(payload, ENCODE_OPTIONS), "UTF-8")
