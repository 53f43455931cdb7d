"""Batch jobs over the topic table (bronze): decoding, validation, silver and gold.

Every job reads the whole ``ad_messages`` table of the given folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import archive, campaigns, decoding, lateness, report, rollup, windows
from eventide.operators.audits import counts_row
from eventide.sources.tables import read_table, spread
from eventide.workspace import new_folder

TOPIC = "ad_messages"


def topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The topic table, spread over the cores when stored in too few pieces."""
    return spread(read_table(spark, folder, TOPIC), ["partition", "offset"])


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded permissively: (partition, offset, user_id, value, timestamp)."""
    return decoding.decode_messages(topic_table(spark, folder))


def windowable_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages that carry an event time."""
    return decoding.decode_windowable(topic_table(spark, folder))


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages without a usable time to their own table, and return it.

    The table keeps partition, offset, a reason (empty, not_object, no_time)
    and the raw payload. The windowable rows pass on unchanged through
    :func:`windowable_events`.
    """
    path = new_folder(spark, "quarantine")
    decoding.set_aside(topic_table(spark, folder), path)
    return spark.read.parquet(path)


def payload_defects(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages show each of the seven payload defect kinds."""
    return decoding.payload_defect_counts(topic_table(spark, folder))


def producer_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Identical payloads that reached the topic at two or more positions."""
    return decoding.resent_messages(topic_table(spark, folder))


def arrival_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, how late events reach the topic (exact p50, p99, max)."""
    valid = decoding.decode_windowable(topic_table(spark, folder), keep=["partition", "offset", "timestamp"])
    return lateness.arrival_lag_percentiles(valid)


def late_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Events the default silver stream drops as late with one message per micro-batch."""
    valid = decoding.decode_windowable(topic_table(spark, folder), keep=["partition", "offset", "timestamp"])
    return lateness.late_rows(valid, window="1 minute", delay="1 minute")


def late_rows_per_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How many events each candidate watermark delay would drop with one-minute windows."""
    valid = decoding.decode_windowable(topic_table(spark, folder), keep=["partition", "offset", "timestamp"])
    return lateness.late_rows_by_delay(valid, window="1 minute")


def _topic_windows(spark: SparkSession, folder: str, size: str, with_sums: bool = False) -> DataFrame:
    return windows.flat_windows(
        windows.window_metrics(windowable_events(spark, folder), window=size, with_sums=with_sums)
    )


def topic_window_metrics_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Batch silver over the decoded topic, one-minute windows."""
    return _topic_windows(spark, folder, "1 minute")


def topic_window_metrics_30s(spark: SparkSession, folder: str) -> DataFrame:
    """Batch silver over the decoded topic, thirty-second windows."""
    return _topic_windows(spark, folder, "30 seconds")


def topic_window_metrics_5m(spark: SparkSession, folder: str) -> DataFrame:
    """Batch silver over the decoded topic, five-minute windows."""
    return _topic_windows(spark, folder, "5 minutes")


def topic_window_metrics_1d(spark: SparkSession, folder: str) -> DataFrame:
    """Batch silver over the decoded topic, one-day (UTC) windows."""
    return _topic_windows(spark, folder, "1 day")


def topic_window_value_sums_1m(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute silver with the additive value_sum and value_count beside the mean."""
    return _topic_windows(spark, folder, "1 minute", with_sums=True)


def topic_gold_with_true_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gold with true revenue (sum, priced count, weighted mean) beside the legacy figure."""
    return rollup.user_rollup_with_revenue(topic_window_value_sums_1m(spark, folder))


def topic_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """True revenue per user straight from the events, independent of window size."""
    return rollup.user_revenue(windowable_events(spark, folder)).select(
        "user_id", "revenue", "priced_events", "events", "mean_value"
    )


def topic_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Batch gold straight from the topic: one-minute silver over all events, rolled up."""
    return rollup.user_rollup(topic_window_metrics_1m(spark, folder))


def topic_kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report totals over the topic's batch gold."""
    return report.kpi_totals(topic_gold(spark, folder))


def topic_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best users of the topic's batch gold, ranked as the report ranks them."""
    return report.top_users(topic_gold(spark, folder), 10, ["user_id", "total_revenue", "total_events"])


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every layer: messages, windowable events, silver and gold rows."""
    return counts_row(
        {
            "messages": topic_table(spark, folder),
            "events": windowable_events(spark, folder),
            "silver_rows": read_table(spark, folder, "silver_windows"),
            "gold_rows": read_table(spark, folder, "gold_users"),
        }
    )



def archived_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic by arrival date, each message once, and report copies and gaps per day and partition."""
    messages = topic_table(spark, folder)
    archive.archive_messages(messages, new_folder(spark, "archive"))
    return archive.arrival_report(messages)


def topic_gold_of_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Gold straight from the topic with landed copies and producer retries counted once."""
    return rollup.rollup_of_distinct_events(topic_table(spark, folder))


def topic_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and revenue per campaign and day."""
    return campaigns.campaign_metrics(topic_table(spark, folder))



# Reference SQL (DuckDB, over views named like the tables) for the jobs above.
# The topic decoded the permissive way: fields of the wrong type are null, a
# payload that is not one UTF-8 JSON object gives three nulls, zone-less time
# text is UTC and a JSON integer time is epoch seconds.
TOPIC_DECODED_SQL = """
WITH raw AS (
  SELECT "partition", "offset", "timestamp" AS broker_ts, value AS payload, TRY(decode(value)) AS txt
  FROM ad_messages),
obj AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM raw)
SELECT "partition", "offset", timezone('UTC', broker_ts) AS broker_ts, payload,
  CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT')
        AND TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.user_id') AS INTEGER) END AS user_id,
  CASE WHEN json_type(j, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(j, '$.value') AS DOUBLE)
       WHEN json_type(j, '$.value') = 'VARCHAR' AND json_extract_string(j, '$.value') = 'NaN'
       THEN CAST('NaN' AS DOUBLE) END AS value,
  CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN
         CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
              THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ))
              ELSE TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP) END
       WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN make_timestamp(CAST(json_extract_string(j, '$.timestamp') AS BIGINT) * 1000000) END AS "timestamp",
  CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
       WHEN j IS NULL THEN 'not_object' ELSE 'no_time' END AS defect
FROM obj"""
DECODED_MESSAGES_SQL = f'SELECT "partition", "offset", user_id, value, "timestamp" FROM ({TOPIC_DECODED_SQL})'
WINDOWABLE_EVENTS_SQL = f'{DECODED_MESSAGES_SQL} WHERE "timestamp" IS NOT NULL'
QUARANTINED_MESSAGES_SQL = f"""
SELECT "partition", "offset", defect AS reason, payload AS value FROM ({TOPIC_DECODED_SQL})
WHERE "timestamp" IS NULL"""
PAYLOAD_DEFECTS_SQL = f"""
WITH d AS ({TOPIC_DECODED_SQL}), t AS (SELECT * FROM d WHERE "timestamp" IS NOT NULL)
SELECT 'empty' AS defect, (SELECT count(*) FROM d WHERE "timestamp" IS NULL AND defect = 'empty') AS messages
UNION ALL SELECT 'not_object', (SELECT count(*) FROM d WHERE "timestamp" IS NULL AND defect = 'not_object')
UNION ALL SELECT 'no_time', (SELECT count(*) FROM d WHERE "timestamp" IS NULL AND defect = 'no_time')
UNION ALL SELECT 'null_user', (SELECT count(*) FROM t WHERE user_id IS NULL)
UNION ALL SELECT 'null_value', (SELECT count(*) FROM t WHERE value IS NULL)
UNION ALL SELECT 'nan_value', (SELECT count(*) FROM t WHERE isnan(value))
UNION ALL SELECT 'clean', (SELECT count(*) FROM t WHERE user_id IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))"""
PRODUCER_RETRIES_SQL = """
SELECT value, count(*) AS copies, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT value, "partition", "offset", min(timezone('UTC', "timestamp")) AS ts FROM ad_messages
      WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY ALL)
GROUP BY value HAVING count(*) >= 2"""
ARRIVAL_LAGS_SQL = f"""
WITH l AS (SELECT "partition", epoch_us(broker_ts) - epoch_us("timestamp") AS lag_us
           FROM ({TOPIC_DECODED_SQL}) WHERE "timestamp" IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY lag_us) AS rn,
             count(*) OVER (PARTITION BY "partition") AS n FROM l)
SELECT "partition", count(*) AS events,
       min(lag_us) FILTER (WHERE rn * 100 >= 50 * n) / 1e6 AS lag_p50_s,
       min(lag_us) FILTER (WHERE rn * 100 >= 99 * n) / 1e6 AS lag_p99_s,
       max(lag_us) / 1e6 AS lag_max_s,
       count(*) FILTER (WHERE lag_us > 60000000) AS late_over_60s
FROM r GROUP BY "partition" """
LATE_ROWS_PER_DELAY_SQL = f"""
WITH v AS (SELECT *, epoch_us("timestamp") AS et FROM ({TOPIC_DECODED_SQL}) WHERE "timestamp" IS NOT NULL),
w AS (SELECT et // 60000000 * 60000000 + 60000000 AS wend,
             max(et) OVER (ORDER BY broker_ts, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM v),
d AS (SELECT * FROM (VALUES (30), (60), (120), (300), (600), (1800), (3600)) AS t(s))
SELECT CAST(d.s AS DOUBLE) AS delay_s,
       (SELECT count(*) FROM w WHERE prior IS NOT NULL AND wend <= prior - d.s * CAST(1000000 AS BIGINT)) AS late_rows,
       (SELECT count(*) FROM w) AS events,
       CASE WHEN (SELECT count(*) FROM w) > 0
            THEN (SELECT count(*) FROM w WHERE prior IS NOT NULL AND wend <= prior - d.s * CAST(1000000 AS BIGINT))
                 / (SELECT count(*) FROM w) END AS late_share
FROM d"""
LATE_DROPPED_ROWS_SQL = f"""
WITH v AS (SELECT *, epoch_us("timestamp") AS et FROM ({TOPIC_DECODED_SQL}) WHERE "timestamp" IS NOT NULL),
w AS (SELECT *, max(et) OVER (ORDER BY broker_ts, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM v)
SELECT "partition", "offset", user_id, "timestamp",
       make_timestamp(et // 60000000 * 60000000 + 60000000) AS window_end,
       make_timestamp(prior - 60000000) AS watermark
FROM w WHERE prior IS NOT NULL AND et // 60000000 * 60000000 + 60000000 <= prior - 60000000"""


def _topic_silver_sql(size_us: int, sums: bool = False) -> str:
    extra = (
        ", coalesce(sum(value) FILTER (WHERE NOT isnan(value)), 0.0) AS value_sum,"
        " count(value) FILTER (WHERE NOT isnan(value)) AS value_count"
        if sums
        else ""
    )
    return f"""
SELECT make_timestamp(epoch_us("timestamp") // {size_us} * {size_us}) AS window_start,
       make_timestamp(epoch_us("timestamp") // {size_us} * {size_us} + {size_us}) AS window_end,
       user_id, avg(value) AS avg_value, count(*) AS event_count{extra}
FROM ({WINDOWABLE_EVENTS_SQL}) GROUP BY ALL"""


TOPIC_SILVER_1M_SQL = _topic_silver_sql(60_000_000)
TOPIC_SILVER_30S_SQL = _topic_silver_sql(30_000_000)
TOPIC_SILVER_5M_SQL = _topic_silver_sql(300_000_000)
TOPIC_SILVER_1D_SQL = _topic_silver_sql(86_400_000_000)
TOPIC_SILVER_SUMS_1M_SQL = _topic_silver_sql(60_000_000, sums=True)
TOPIC_GOLD_SQL = f"""
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events
FROM ({TOPIC_SILVER_1M_SQL}) GROUP BY user_id"""
TOPIC_GOLD_TRUE_REVENUE_SQL = f"""
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events,
       sum(value_sum) AS revenue, CAST(sum(value_count) AS BIGINT) AS priced_events,
       CASE WHEN sum(value_count) <> 0 THEN sum(value_sum) / sum(value_count) END AS weighted_mean
FROM ({TOPIC_SILVER_SUMS_1M_SQL}) GROUP BY user_id"""
TOPIC_USER_REVENUE_SQL = f"""
SELECT user_id, coalesce(sum(value) FILTER (WHERE NOT isnan(value)), 0.0) AS revenue,
       count(value) FILTER (WHERE NOT isnan(value)) AS priced_events, count(*) AS events,
       CASE WHEN count(value) FILTER (WHERE NOT isnan(value)) <> 0
            THEN sum(value) FILTER (WHERE NOT isnan(value)) / count(value) FILTER (WHERE NOT isnan(value)) END
           AS mean_value
FROM ({WINDOWABLE_EVENTS_SQL}) GROUP BY user_id"""
TOPIC_KPI_TOTALS_SQL = f"""
SELECT coalesce(sum(CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END), 0.0) AS total_revenue,
       '$' || printf('%.2f', coalesce(sum(CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END), 0.0))
           AS revenue_text,
       CAST(sum(total_events) AS BIGINT) AS total_events
FROM ({TOPIC_GOLD_SQL}) HAVING count(*) > 0"""
TOPIC_TOP_USERS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END
                            DESC NULLS LAST, user_id ASC NULLS LAST) AS position,
         user_id, total_revenue, total_events
  FROM ({TOPIC_GOLD_SQL})) WHERE position <= 10"""
LAYER_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ad_messages) AS messages,
       (SELECT count(*) FROM ({WINDOWABLE_EVENTS_SQL})) AS events,
       (SELECT count(*) FROM silver_windows) AS silver_rows,
       (SELECT count(*) FROM gold_users) AS gold_rows"""
TOPIC_STREAM_GOLD_SQL = f"""
WITH silver AS ({TOPIC_SILVER_1M_SQL})
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events
FROM silver
WHERE epoch_us(window_end) <= (SELECT epoch_us(max("timestamp")) - 60000000 FROM ({WINDOWABLE_EVENTS_SQL}))
GROUP BY user_id"""
ARCHIVED_TOPIC_SQL = """
WITH m AS (SELECT "partition", "offset", min(timezone('UTC', "timestamp"))::DATE AS arrival_date, count(*) - 1 AS copies
           FROM ad_messages GROUP BY ALL),
g AS (SELECT *, "offset" - 1 - lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS missing FROM m)
SELECT arrival_date, "partition", count(*) AS messages, CAST(sum(copies) AS BIGINT) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing_offsets
FROM g GROUP BY ALL"""
TOPIC_GOLD_OF_DISTINCT_EVENTS_SQL = f"""
WITH e AS (SELECT payload, user_id, value, "timestamp", count(*) - 1 AS repeats
           FROM ({TOPIC_DECODED_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL),
w AS (SELECT user_id, avg(value) AS mean, count(*) AS n, sum(repeats) AS repeats
      FROM e GROUP BY user_id, epoch_us("timestamp") // 60000000)
SELECT user_id, avg(mean) AS total_revenue, CAST(sum(n) AS BIGINT) AS total_events, CAST(sum(repeats) AS BIGINT) AS repeated_events
FROM w GROUP BY user_id"""
TOPIC_CAMPAIGNS_SQL = f"""
SELECT "timestamp"::DATE AS day, json_extract_string(TRY(decode(payload)), '$.campaign') AS campaign, count(*) AS events,
       count(DISTINCT user_id) AS users, coalesce(sum(value) FILTER (WHERE NOT isnan(value)), 0.0) AS revenue
FROM ({TOPIC_DECODED_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL"""
