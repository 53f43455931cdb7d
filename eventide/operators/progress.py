"""Run accounting from streaming progress reports and batch job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bounds, in seconds, of the cumulative duration buckets of the timing histograms.
DURATION_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]


def unique_reports(progress: DataFrame) -> DataFrame:
    """One row per (run_id, batch_id); a report logged twice is an exact copy."""
    return progress.dropDuplicates(["run_id", "batch_id"])


def run_summary(progress: DataFrame) -> DataFrame:
    """Per (query_id, run_id): batches, batch range, time range, input and output rows kept apart.

    Repeated reports are removed by their unique (run_id, batch_id) first and
    the per-run totals are then combined partially on every task, so one
    long-running run holding most reports never sits whole in one task.
    """
    reports = unique_reports(progress)
    return reports.groupBy("query_id", "run_id").agg(
        F.max("query_name").alias("query_name"),
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min("trigger_ts").alias("started_at"),
        F.max("trigger_ts").alias("last_trigger_at"),
        F.sum("num_input_rows").cast("bigint").alias("input_rows"),
        F.sum(F.when(F.col("sink_output_rows") >= 0, F.col("sink_output_rows"))).cast("bigint").alias("output_rows"),
        F.sum("rows_dropped_by_watermark").cast("bigint").alias("dropped_late"),
        F.count_if(F.col("num_input_rows") == 0).alias("no_data_batches"),
    )


def replayed_batches(progress: DataFrame) -> DataFrame:
    """Micro-batches reported under two or more runs: planned again after a restart."""
    reports = unique_reports(progress)
    return (
        reports.groupBy("query_id", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("trigger_ts").alias("first_trigger_ts"),
            F.max("trigger_ts").alias("last_trigger_ts"),
            F.sum("num_input_rows").cast("bigint").alias("input_rows"),
        )
        .where(F.col("runs") >= 2)
    )


# The part of a progress report's sources list that says where each source ended.
_END_OFFSETS = T.ArrayType(
    T.StructType([T.StructField("endOffset", T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType())))])
)


def committed_offsets(progress: DataFrame) -> DataFrame:
    """Per query: the end offset of each topic partition in its latest report.

    The latest report (highest batch_id, then latest trigger) is picked with a
    ``max_by`` aggregate, which combines partially on every task.
    """
    latest = unique_reports(progress).groupBy("query_id").agg(
        F.max_by("sources_json", F.struct("batch_id", "trigger_ts")).alias("sources_json")
    )
    sources = latest.select(
        "query_id", F.explode(F.from_json("sources_json", _END_OFFSETS)).alias("_source")
    )
    topics = sources.select("query_id", F.explode("_source.endOffset").alias("topic", "_parts"))
    return topics.select(
        "query_id",
        "topic",
        F.explode("_parts").alias("_partition", "end_offset"),
    ).select("query_id", "topic", F.col("_partition").cast("int").alias("partition"), "end_offset")


def duration_buckets(durations: DataFrame, group: str, seconds: str, out: str) -> DataFrame:
    """Cumulative histogram: per group and bound ``le``, the count of durations <= le.

    Every group with a duration gets all fifteen bounds. One aggregation with
    a conditional count per bound, then the row of counts is unpivoted.
    """
    d = F.col(seconds)
    per_group = durations.where(d.isNotNull()).groupBy(group).agg(
        *[F.count_if(d <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(DURATION_BOUNDS)]
    )
    cells = F.array(
        *[F.struct(F.lit(b).alias("le"), F.col(f"_le{i}").alias(out)) for i, b in enumerate(DURATION_BOUNDS)]
    )
    return per_group.select(group, F.explode(cells).alias("_cell")).select(group, "_cell.le", f"_cell.{out}")


def batch_duration_buckets(progress: DataFrame) -> DataFrame:
    """Sink durations (add_batch_ms / 1000) per streaming query, in cumulative buckets."""
    reports = unique_reports(progress).select("query_id", (F.col("add_batch_ms") / 1000.0).alias("_s"))
    return duration_buckets(reports, "query_id", "_s", "batches")


def job_duration_buckets(job_runs: DataFrame) -> DataFrame:
    """Durations of finished, successful batch job runs per job, in cumulative buckets."""
    done = job_runs.where((F.col("status") == "SUCCEEDED") & F.col("ended_at").isNotNull()).select(
        "job_name",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("_s"),
    )
    return duration_buckets(done, "job_name", "_s", "runs")
