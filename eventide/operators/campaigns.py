"""Campaign metrics from the campaign that messages carry beside the event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.codec import DECODE_OPTIONS, payload_text
from eventide.functions.timefn import utc_date
from eventide.operators.decoding import decode_windowable


def campaign_of(value: Column) -> Column:
    """The payload's top-level ``campaign`` text, unescaped and otherwise unchanged; null if missing.

    A campaign that is not a string appears as its JSON text. Only payloads that can hold
    the field, spelled plainly or with escapes, are parsed for it.
    """
    text = payload_text(value)
    may_hold = F.contains(text, F.lit("campaign")) | F.contains(text, F.lit("\\u"))
    return F.when(may_hold, F.from_json(text, "campaign string", DECODE_OPTIONS)["campaign"])


def campaign_metrics(messages: DataFrame) -> DataFrame:
    """Per UTC day of the event and campaign: events, distinct users and revenue.

    Events are counted per user first and users after that, so the many events without a
    campaign are combined on every task and distinct users stay exact.
    """
    events = decode_windowable(messages.withColumn("campaign", campaign_of(F.col("value"))), keep=["campaign"])
    usable = F.when(~F.isnan("value"), F.col("value"))
    per_user = events.groupBy(utc_date("timestamp").alias("day"), "campaign", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum(usable).alias("revenue")
    )
    return per_user.groupBy("day", "campaign").agg(
        F.sum("events").cast("bigint").alias("events"), F.count("user_id").alias("users"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
