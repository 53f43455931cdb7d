"""Batch jobs over the shared events table: silver, gold, report, wire codec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import publishing, report, rollup, windows
from eventide.operators.audits import counts_row
from eventide.sources.events import typed_events
from eventide.sources.tables import read_table
from eventide.workspace import new_folder


def events_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")


def shared_typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events as (event_id, user_id bigint, value, timestamp UTC)."""
    return typed_events(events_table(spark, folder))


def _silver(spark: SparkSession, folder: str, size: str) -> DataFrame:
    return windows.window_metrics(shared_typed_events(spark, folder), window=size)


def events_silver_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Silver on the shared events: one-minute windows."""
    return windows.flat_windows(_silver(spark, folder, "1 minute"))


def events_silver_30s(spark: SparkSession, folder: str) -> DataFrame:
    """Silver on the shared events: thirty-second windows."""
    return windows.flat_windows(_silver(spark, folder, "30 seconds"))


def events_silver_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Silver on the shared events: five-minute windows."""
    return windows.flat_windows(_silver(spark, folder, "5 minutes"))


def events_silver_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Silver on the shared events: one-day (UTC) windows."""
    return windows.flat_windows(_silver(spark, folder, "1 day"))


def events_daily_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold on the shared events with one-day windows."""
    return rollup.user_rollup(_silver(spark, folder, "1 day"))


def events_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold on the shared events with one-minute windows (the report's gold)."""
    return rollup.user_rollup(_silver(spark, folder, "1 minute"))


def events_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Which users bring the most revenue: every gold row with its position."""
    return report.ranking(events_gold(spark, folder), ["user_id", "total_revenue", "total_events"])


def events_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report totals over the gold of the shared events."""
    return report.kpi_totals(events_gold(spark, folder))


def events_layer_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts: input events, one-minute silver rows and gold rows."""
    silver = _silver(spark, folder, "1 minute")
    return counts_row(
        {
            "events": events_table(spark, folder),
            "silver_rows": silver,
            "gold_rows": shared_typed_events(spark, folder)
            .where(F.col("timestamp").isNotNull())
            .select("user_id")
            .distinct(),
        }
    )


def _encoded_events(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.encode_events(shared_typed_events(spark, folder), carry=["event_id"])


def events_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every shared event as an unkeyed wire-format message to a folder; the stored messages.

    ``event_id`` is kept beside each message.
    """
    messages, out = _encoded_events(spark, folder), new_folder(spark, "messages")
    publishing.write_messages(messages, folder=out)
    return spark.read.schema(messages.schema).parquet(out)


def events_codec_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Events encoded as messages and decoded again."""
    return publishing.decode_events(_encoded_events(spark, folder), carry=["event_id"])


# Reference SQL (DuckDB, over views named like the tables) for the jobs above.
def _silver_sql(size_us: int) -> str:
    return f"""
SELECT make_timestamp(epoch_us(ts) // {size_us} * {size_us}) AS window_start,
       make_timestamp(epoch_us(ts) // {size_us} * {size_us} + {size_us}) AS window_end,
       user_id, avg(value) AS avg_value, count(*) AS event_count
FROM events WHERE ts IS NOT NULL GROUP BY ALL"""


def _gold_sql(size_us: int) -> str:
    return f"""
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events
FROM ({_silver_sql(size_us)}) GROUP BY user_id"""


EVENTS_SILVER_1M_SQL = _silver_sql(60_000_000)
EVENTS_SILVER_30S_SQL = _silver_sql(30_000_000)
EVENTS_SILVER_5M_SQL = _silver_sql(300_000_000)
EVENTS_SILVER_1D_SQL = _silver_sql(86_400_000_000)
EVENTS_DAILY_GOLD_SQL = _gold_sql(86_400_000_000)
EVENTS_GOLD_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END
                          DESC NULLS LAST, user_id ASC NULLS LAST) AS position,
       user_id, total_revenue, total_events
FROM ({_gold_sql(60_000_000)})"""
EVENTS_TOTALS_SQL = f"""
SELECT coalesce(sum(CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END), 0.0) AS total_revenue,
       '$' || printf('%.2f', coalesce(sum(CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END), 0.0))
           AS revenue_text,
       CAST(sum(total_events) AS BIGINT) AS total_events
FROM ({_gold_sql(60_000_000)}) HAVING count(*) > 0"""
EVENTS_LAYER_SIZES_SQL = f"""
SELECT (SELECT count(*) FROM events) AS events,
       (SELECT count(*) FROM ({EVENTS_SILVER_1M_SQL})) AS silver_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM events WHERE ts IS NOT NULL)) AS gold_rows"""
EVENTS_CODEC_ROUNDTRIP_SQL = """
SELECT event_id,
       CASE WHEN user_id BETWEEN -2147483648 AND 2147483647 THEN CAST(user_id AS INTEGER) END AS user_id,
       value, ts AS timestamp
FROM events"""
EVENTS_AS_MESSAGES_SQL = """
SELECT event_id, CAST(NULL AS BLOB) AS "key",
       encode('{' || concat_ws(',',
         CASE WHEN user_id IS NOT NULL THEN '"user_id":' || CAST(user_id AS VARCHAR) END,
         CASE WHEN value IS NULL THEN NULL
              WHEN isnan(value) THEN '"value":"NaN"'
              WHEN value = 'Infinity'::DOUBLE THEN '"value":"Infinity"'
              WHEN value = '-Infinity'::DOUBLE THEN '"value":"-Infinity"'
              ELSE '"value":' || CAST(value AS VARCHAR) END,
         CASE WHEN ts IS NOT NULL THEN '"timestamp":"' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00"' END)
       || '}') AS value
FROM events"""
