"""Bronze: decode topic messages, keep the windowable ones, set the rest aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.codec import EMPTY, NO_TIME, NOT_OBJECT, decode_payload, defect_reason


def _carried(keep: list[str]) -> list:
    """Topic columns to carry beside the decoded fields; the broker time becomes broker_ts."""
    return [F.col(c).alias("broker_ts") if c == "timestamp" else F.col(c) for c in keep]


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message with the payload decoded into user_id, value, timestamp.

    ``keep`` names topic columns to carry along (default: partition, offset).
    Works on a table or a stream. The broker time, if kept, is renamed
    ``broker_ts`` so it does not clash with the event time.
    """
    keep = ["partition", "offset"] if keep is None else keep
    decoded = messages.select(*_carried(keep), decode_payload(F.col("value")).alias("_event"))
    return decoded.select(
        *[c if c != "timestamp" else "broker_ts" for c in keep],
        F.col("_event.user_id").alias("user_id"),
        F.col("_event.value").alias("value"),
        F.col("_event.timestamp").alias("timestamp"),
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Already decoded messages that carry an event time."""
    return decoded.where(F.col("timestamp").isNotNull())


def decode_windowable(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode messages and keep those with an event time, parsing each payload once.

    A plain filter on the decoded time is pushed below the decoding
    projection by the optimizer, which then parses every payload twice.
    Emitting the decoded row from a generator over a zero-or-one element
    array keeps a single parse per message. Works on tables and streams.
    """
    keep = ["partition", "offset"] if keep is None else keep
    kept = F.filter(F.array(decode_payload(F.col("value"))), lambda e: e["timestamp"].isNotNull())
    return messages.select(*_carried(keep), F.inline(kept))


def distinct_events(messages: DataFrame) -> DataFrame:
    """Decoded events with a time, one row per different payload, and how many ``repeats`` were left out.

    Events carry no id, so the payload's SHA-256 digest stands for one: landed copies and
    producer retries have the same bytes, two alike events of other bytes stay apart.
    Digests and decoded fields are grouped, not payloads, and repeats are combined on every task.
    """
    digested = messages.withColumn("digest", F.unhex(F.sha2("value", 256)))
    return (
        decode_windowable(digested, keep=["digest"])
        .groupBy("digest", "user_id", "value", "timestamp")
        .agg((F.count(F.lit(1)) - 1).alias("repeats"))
        .drop("digest")
    )


def with_defect_reason(messages: DataFrame) -> DataFrame:
    """Messages with their decoded fields and, for those without a time, a reason."""
    decoded = messages.select(
        "partition", "offset", "value", decode_payload(F.col("value")).alias("_event")
    )
    return decoded.select(
        "partition",
        "offset",
        "value",
        F.col("_event.user_id").alias("user_id"),
        F.col("_event.value").alias("event_value"),
        F.col("_event.timestamp").alias("timestamp"),
        defect_reason(F.col("value"), F.col("_event.timestamp")).alias("reason"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages the windowing would drop silently: (partition, offset, reason, value).

    The payload bytes are kept unchanged so the message can be replayed once
    the producer is fixed. As in :func:`decode_windowable`, the selection is a
    generator so each payload is parsed once; the reason is worked out only
    for the rows set aside.
    """
    untimed = F.filter(
        F.array(F.struct(decode_payload(F.col("value"))["timestamp"].alias("t"))),
        lambda r: r["t"].isNull(),
    )
    rows = messages.select("partition", "offset", "value", F.inline(untimed))
    return rows.select(
        "partition", "offset", defect_reason(F.col("value"), F.col("t")).alias("reason"), "value"
    )


def set_aside(messages: DataFrame, quarantine_path: str, keep: list[str] | None = None) -> DataFrame:
    """Append the messages without a usable time to ``quarantine_path``; return the others decoded.

    The windowable messages pass on unchanged (as :func:`decode_windowable`),
    so nothing the windowing would have dropped is lost silently.
    """
    quarantine(messages).write.mode("append").parquet(quarantine_path)
    return decode_windowable(messages, keep)


DEFECT_KINDS = [EMPTY, NOT_OBJECT, NO_TIME, "null_user", "null_value", "nan_value", "clean"]


def payload_defect_counts(messages: DataFrame) -> DataFrame:
    """How many messages show each defect kind; all seven kinds, zero if none.

    One pass with conditional counts (partial aggregation on every task), then
    the single result row is unpivoted into one row per kind.
    """
    rows = with_defect_reason(messages)
    has_time = F.col("timestamp").isNotNull()
    null_user = has_time & F.col("user_id").isNull()
    null_value = has_time & F.col("event_value").isNull()
    nan_value = has_time & F.isnan(F.col("event_value"))
    clean = has_time & F.col("user_id").isNotNull() & F.col("event_value").isNotNull() & ~F.isnan(
        F.col("event_value")
    )
    counts = rows.agg(
        F.count_if(F.col("reason") == EMPTY).alias(EMPTY),
        F.count_if(F.col("reason") == NOT_OBJECT).alias(NOT_OBJECT),
        F.count_if(F.col("reason") == NO_TIME).alias(NO_TIME),
        F.count_if(null_user).alias("null_user"),
        F.count_if(null_value).alias("null_value"),
        F.count_if(F.coalesce(nan_value, F.lit(False))).alias("nan_value"),
        F.count_if(F.coalesce(clean, F.lit(False))).alias("clean"),
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("defect"), F.col(k).alias("messages")) for k in DEFECT_KINDS])
        ).alias("_kind")
    ).select("_kind.defect", "_kind.messages")


def resent_messages(messages: DataFrame) -> DataFrame:
    """Identical non-empty payloads found at two or more topic positions.

    Payloads compare byte for byte. To avoid shuffling every payload, a
    first pass groups narrow rows (a 64-bit hash of the payload, partition,
    offset) and keeps the hashes seen at two or more positions; only the
    messages with such a hash (retries and collisions, a small share) are
    then grouped by their exact bytes. Both passes combine partially on every
    task, so a payload repeated at many positions never sits whole in one
    task, and a hash collision only adds a candidate, never a wrong row.
    """
    nonempty = messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    hashed = nonempty.select(F.xxhash64("value").alias("_h"), "partition", "offset")
    candidates = (
        hashed.distinct()
        .groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_positions"))
        .where(F.col("_positions") >= 2)
        .select("_h")
    )
    repeated = nonempty.withColumn("_h", F.xxhash64("value")).join(candidates, "_h", "left_semi")
    positions = repeated.groupBy("value", "partition", "offset").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return (
        positions.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
    )
