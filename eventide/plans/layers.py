"""Jobs and checks over the stored silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import audits, report, rollup
from eventide.plans.gold_job import publish_gold, refresh_gold
from eventide.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from eventide.sources.tables import read_gold, read_layer, read_silver, table_path
from eventide.workspace import new_folder


def silver_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_layer(spark, table_path(folder, "silver_windows"), SILVER_SCHEMA)


def gold_users_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_layer(spark, table_path(folder, "gold_users"), GOLD_SCHEMA)


def refreshed_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver-to-gold job over the stored silver and return the gold it wrote."""
    gold_path = new_folder(spark, "gold")
    refresh_gold(spark, table_path(folder, "silver_windows"), gold_path, new_folder(spark, "job_runs"))
    return read_gold(spark, gold_path)


def published_gold(spark: SparkSession, folder: str, database: str = "adtech") -> DataFrame:
    """Run the cloud silver-to-gold job and read gold back by its table name.

    The job's run record, with the number of gold rows written, goes to a
    job-runs folder beside gold.
    """
    gold_path = new_folder(spark, "gold")
    publish_gold(
        spark, table_path(folder, "silver_windows"), gold_path, database, "metrics_gold", new_folder(spark, "job_runs")
    )
    return spark.table(f"{database}.metrics_gold").select("user_id", "total_revenue", "total_events")


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The report's grand totals over the stored gold."""
    return report.kpi_totals(gold_users_table(spark, folder))


def report_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored gold row with its position in the report's ranking."""
    return report.ranking(gold_users_table(spark, folder))


def report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The report's metrics table: all of gold as stored."""
    return gold_users_table(spark, folder)


def report_top_10(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the report's ranking."""
    return report.top_users(gold_users_table(spark, folder), 10)


def silver_written_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored silver to a new folder and read it back with the silver schema."""
    path = new_folder(spark, "silver")
    silver_table(spark, folder).write.parquet(path)
    return read_silver(spark, path)


def silver_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Silver windows written more than once."""
    return audits.silver_duplicates(silver_table(spark, folder))


def silver_layout_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver rows that break the one-minute layout to a quarantine table; return it."""
    path = new_folder(spark, "silver_quarantine")
    audits.silver_violations(silver_table(spark, folder), "1 minute").write.parquet(path)
    return spark.read.parquet(path)


def gold_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Users stored more than once in gold."""
    return audits.gold_duplicate_users(gold_users_table(spark, folder))


def gold_of_clean_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Set malformed silver rows aside with their reason, drop copies, store the rest and refresh gold from it."""
    quarantine, clean, gold = (new_folder(spark, name) for name in ("silver-quarantine", "clean-silver", "gold"))
    silver = silver_table(spark, folder)
    audits.silver_violations(silver, "1 minute").write.parquet(quarantine)
    audits.clean_silver(silver, "1 minute").write.parquet(clean)
    refresh_gold(spark, clean, gold, new_folder(spark, "job_runs"))
    return read_gold(spark, gold)


def gold_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The gold that a refresh at the end of every past day would have given."""
    return rollup.rollup_history(silver_table(spark, folder))


# Reference SQL (DuckDB, over views named like the tables) for the jobs above.
GOLD_ROLLUP_SQL = """
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events
FROM silver_windows GROUP BY user_id"""
REPORT_TOTALS_SQL = """
SELECT coalesce(sum(CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END), 0.0) AS total_revenue,
       '$' || printf('%.2f', coalesce(sum(CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END), 0.0))
           AS revenue_text,
       CAST(sum(total_events) AS BIGINT) AS total_events
FROM gold_users HAVING count(*) > 0"""
REPORT_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END
                          DESC NULLS LAST, user_id ASC NULLS LAST) AS position,
       user_id, total_revenue
FROM gold_users"""
REPORT_TABLE_SQL = "SELECT user_id, total_revenue, total_events FROM gold_users"
REPORT_TOP_10_SQL = f"SELECT * FROM ({REPORT_RANKING_SQL}) WHERE position <= 10"
SILVER_REPEATS_SQL = """
SELECT window_start, window_end, user_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT timezone('UTC', "window"."start") AS window_start, timezone('UTC', "window"."end") AS window_end,
             user_id, avg_value, event_count, count(*) AS n
      FROM silver_windows GROUP BY ALL)
GROUP BY window_start, window_end, user_id HAVING sum(n) >= 2"""
SILVER_LAYOUT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT timezone('UTC', "window"."start") AS window_start, timezone('UTC', "window"."end") AS window_end,
         user_id, avg_value, event_count,
         CASE WHEN "window" IS NULL OR "window"."start" IS NULL OR "window"."end" IS NULL THEN 'null_window'
              WHEN epoch_us("window"."end") - epoch_us("window"."start") <> 60000000 THEN 'bad_span'
              WHEN epoch_us("window"."start") % 60000000 <> 0 THEN 'unaligned'
              WHEN event_count IS NULL OR event_count < 1 THEN 'bad_count'
              WHEN isnan(avg_value) THEN 'nan_avg' END AS reason
  FROM silver_windows) WHERE reason IS NOT NULL"""
GOLD_REPEATS_SQL = """
SELECT user_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT user_id, total_revenue, total_events, count(*) AS n FROM gold_users GROUP BY ALL)
GROUP BY user_id HAVING sum(n) >= 2"""
GOLD_BY_DAY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', "window".start) AS DATE) AS day, user_id, sum(avg_value) AS s, count(avg_value) AS n,
                  sum(event_count) AS e
           FROM silver_windows WHERE "window".start IS NOT NULL GROUP BY ALL)
SELECT day, user_id, CASE WHEN sum(n) OVER w > 0 THEN sum(s) OVER w / sum(n) OVER w END AS total_revenue,
       CAST(sum(e) OVER w AS BIGINT) AS total_events
FROM d WINDOW w AS (PARTITION BY user_id ORDER BY day)"""
GOLD_OF_CLEAN_SILVER_SQL = """
SELECT user_id, avg(avg_value) AS total_revenue, CAST(sum(event_count) AS BIGINT) AS total_events
FROM (SELECT DISTINCT "window".start AS s, user_id, avg_value, event_count FROM silver_windows
      WHERE epoch_us("window".end) - epoch_us("window".start) = 60000000 AND epoch_us("window".start) % 60000000 = 0
        AND event_count >= 1 AND (avg_value IS NULL OR NOT isnan(avg_value)))
GROUP BY user_id"""
