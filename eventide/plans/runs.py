"""Run accounting over the progress reports of the streams and the batch job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import progress
from eventide.schemas import JOB_RUNS_SCHEMA, PROGRESS_SCHEMA
from eventide.sources.tables import read_layer, table_path


def progress_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_layer(spark, table_path(folder, "stream_progress"), PROGRESS_SCHEMA)


def job_runs_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_layer(spark, table_path(folder, "job_runs"), JOB_RUNS_SCHEMA)


def stream_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per query start: batches, rows read, rows written and late rows dropped."""
    return progress.run_summary(progress_table(spark, folder))


def stream_sink_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of micro-batch sink durations per streaming query."""
    return progress.batch_duration_buckets(progress_table(spark, folder))


def job_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of successful batch job durations per job."""
    return progress.job_duration_buckets(job_runs_table(spark, folder))


def replanned_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches planned again after a restart."""
    return progress.replayed_batches(progress_table(spark, folder))


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each streaming query resumes: end offsets of its latest micro-batch."""
    return progress.committed_offsets(progress_table(spark, folder))


# Reference SQL (DuckDB, over views named like the tables) for the jobs above.
_REPORTS = "(SELECT DISTINCT ON (run_id, batch_id) * FROM stream_progress)"
STREAM_RUN_SUMMARY_SQL = f"""
SELECT query_id, run_id, max(query_name) AS query_name, count(*) AS batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       timezone('UTC', min(trigger_ts)) AS started_at, timezone('UTC', max(trigger_ts)) AS last_trigger_at,
       CAST(sum(num_input_rows) AS BIGINT) AS input_rows,
       CAST(sum(CASE WHEN sink_output_rows >= 0 THEN sink_output_rows END) AS BIGINT) AS output_rows,
       CAST(sum(rows_dropped_by_watermark) AS BIGINT) AS dropped_late,
       count(*) FILTER (WHERE num_input_rows = 0) AS no_data_batches
FROM {_REPORTS} GROUP BY query_id, run_id"""
_BOUNDS = "(VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0), (2.5), (5.0), (7.5), (10.0), ('Infinity'::DOUBLE)) AS b(le)"
STREAM_SINK_DURATIONS_SQL = f"""
WITH d AS (SELECT query_id, add_batch_ms / 1000.0 AS s FROM {_REPORTS} WHERE add_batch_ms IS NOT NULL)
SELECT q.query_id, b.le::DOUBLE AS le, (SELECT count(*) FROM d WHERE d.query_id = q.query_id AND d.s <= b.le) AS batches
FROM (SELECT DISTINCT query_id FROM d) q, {_BOUNDS}"""
JOB_DURATIONS_SQL = f"""
WITH d AS (SELECT job_name, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS s FROM job_runs
           WHERE status = 'SUCCEEDED' AND ended_at IS NOT NULL)
SELECT q.job_name, b.le::DOUBLE AS le, (SELECT count(*) FROM d WHERE d.job_name = q.job_name AND d.s <= b.le) AS runs
FROM (SELECT DISTINCT job_name FROM d) q, {_BOUNDS}"""
REPLANNED_BATCHES_SQL = f"""
SELECT query_id, batch_id, count(*) AS runs, timezone('UTC', min(trigger_ts)) AS first_trigger_ts,
       timezone('UTC', max(trigger_ts)) AS last_trigger_ts,
       CAST(sum(num_input_rows) AS BIGINT) AS input_rows
FROM {_REPORTS} GROUP BY query_id, batch_id HAVING count(*) >= 2"""
RESUME_OFFSETS_SQL = f"""
WITH ranked AS (SELECT query_id, sources_json,
                       row_number() OVER (PARTITION BY query_id ORDER BY batch_id DESC, trigger_ts DESC) AS rn
                FROM {_REPORTS}),
src AS (SELECT query_id, unnest(CAST(sources_json AS JSON[])) AS src FROM ranked WHERE rn = 1),
ends AS (SELECT query_id, src -> '$.endOffset' AS e FROM src WHERE json_type(src, '$.endOffset') = 'OBJECT'),
topics AS (SELECT query_id, e, unnest(json_keys(e)) AS topic FROM ends),
parts AS (SELECT query_id, topic, e -> ('$."' || topic || '"') AS p FROM topics)
SELECT query_id, topic, CAST(k AS INTEGER) AS "partition", CAST(p ->> ('$."' || k || '"') AS BIGINT) AS end_offset
FROM (SELECT *, unnest(json_keys(p)) AS k FROM parts)"""
