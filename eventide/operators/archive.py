"""The topic kept beyond the broker's retention: every message once, by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.timefn import utc_date
from eventide.sources.batches import file_system

POSITION = ["partition", "offset"]


def archive_messages(messages: DataFrame, path: str) -> None:
    """Add the messages that the archive does not hold yet; payloads stay as they are.

    A message is a (partition, offset) pair; of several rows for one pair the earliest is
    kept. The archive is divided by the UTC date of arrival, and only the dates at hand are
    compared, so a run that is repeated, or that overlaps the last one, adds no message twice.
    """
    spark = messages.sparkSession
    dated = messages.withColumn("arrival_date", utc_date("timestamp"))
    others = [F.col(c) for c in dated.columns if c not in POSITION]
    # Copies meet as one struct per position that starts with the arrival time.
    first = F.min(F.struct(F.col("timestamp").alias("_at"), *others)).alias("_row")
    once = dated.groupBy(*POSITION).agg(first).select("_row.*", *POSITION).select(*dated.columns)
    fs, folder = file_system(spark, path)
    if fs.exists(folder):
        begin, end = dated.agg(F.min("arrival_date"), F.max("arrival_date")).first()
        stored = spark.read.schema(dated.schema).parquet(path).where(F.col("arrival_date").between(F.lit(begin), F.lit(end)))
        once = once.join(stored.select(*POSITION), POSITION, "left_anti").select(*dated.columns)
    once.hint("rebalance", "arrival_date").write.mode("append").partitionBy("arrival_date").parquet(path)


def arrival_report(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per arrival date and partition: messages, copies, first and last offset, and offsets missing below them.

    A gap counts for the message just above it. Offsets are compared within blocks of
    ``block`` numbers, and blocks by their first and last offsets, so no task sorts a whole
    topic partition.
    """
    positions = messages.groupBy(*POSITION).agg(
        F.min(utc_date("timestamp")).alias("arrival_date"), (F.count(F.lit(1)) - 1).alias("copies")
    )
    positions = positions.withColumn("block", F.floor(F.col("offset") / block))
    below = F.lag("offset").over(Window.partitionBy("partition", "block").orderBy("offset"))
    per_day = (
        positions.withColumn("missing", F.col("offset") - below - 1)
        .groupBy("arrival_date", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("copies"), F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"), F.coalesce(F.sum("missing"), F.lit(0)).alias("missing_offsets"),
        )
    )
    blocks = positions.groupBy("partition", "block").agg(
        F.min_by("arrival_date", "offset").alias("arrival_date"), F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    before = F.lag("last").over(Window.partitionBy("partition").orderBy("block"))
    between = blocks.select("arrival_date", "partition", (F.col("first") - before - 1).alias("missing_offsets"))
    return (
        per_day.unionByName(between.where("missing_offsets > 0"), allowMissingColumns=True)
        .groupBy("arrival_date", "partition")
        .agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "copies")],
            F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
            F.sum("missing_offsets").cast("bigint").alias("missing_offsets"),
        )
    )
