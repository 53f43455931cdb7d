"""Event-time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a zone-less timestamp as a UTC wall clock and return the instant.

    The wall-clock fields (seconds with their microseconds) are taken apart
    and put together again in UTC, so the result does not depend on the
    session time zone, also across daylight-saving changes.
    """
    return F.make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(ts)


def duration_micros(text: str) -> int:
    """Length in microseconds of a fixed duration such as '5 minutes' or '30 seconds'.

    Month and year sizes are not fixed and are rejected, as the windowing
    rejects them.
    """
    amount, unit = text.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
        "week": 604_800_000_000,
    }
    if unit not in scale:
        raise ValueError(f"not a fixed duration: {text!r}")
    return int(float(amount) * scale[unit])


def event_time(column: Column, data_type) -> Column:
    """An event-time column as TIMESTAMP, whatever it arrives as.

    Text is parsed leniently (ISO-8601 with or without offset; zone-less text
    as UTC); text that is not a time with a date becomes null instead
    of failing the job. Zone-less timestamps are read as UTC wall clocks;
    timestamps pass through unchanged, so no conversion is planned for them.
    """
    from pyspark.sql import types as T

    if isinstance(data_type, T.TimestampType):
        return column
    if isinstance(data_type, T.TimestampNTZType):
        return ntz_as_utc(column)
    if isinstance(data_type, T.StringType):
        zoned = column.rlike(r"\d:\d{2}(:\d{2}(\.\d+)?)?\s*[A-Za-z+-]")
        time = F.when(zoned, F.try_to_timestamp(column)).otherwise(ntz_as_utc(column.try_cast("timestamp_ntz")))
        return F.when(column.rlike(r"^\s*[+-]?\d{4}"), time)
    return column.cast("timestamp")


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
