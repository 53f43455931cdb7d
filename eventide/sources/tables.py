"""Batch readers of the stored layers, always with their fixed schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from eventide.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from eventide.sources.batches import file_system, finished_batches
from eventide.workspace import parallelism


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a folder of tables, schema from its footer."""
    return spark.read.parquet(table_path(folder, name))


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType, chunk: int = 200) -> DataFrame:
    """A DataFrame of a few rows of run metadata, built from literals in the JVM.

    Used for run records and per-batch audit rows; unlike a DataFrame made
    from Python objects it needs no Python worker. Timestamps should be
    timezone-aware. Rows are built in chunks to keep generated code small.
    """
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])

    def frame(part: list[tuple]) -> DataFrame:
        structs = [
            F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in part
        ]
        return spark.range(1).select(F.inline(F.array(*structs)))

    return reduce(DataFrame.unionByName, [frame(rows[i : i + chunk]) for i in range(0, len(rows), chunk)])


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType, root: str | None = None) -> DataFrame:
    """Read a layer folder with an explicit schema.

    A folder that does not exist yet, or holds no data files, reads as no rows
    with the right columns, so a rollup can run before the first window has
    closed. ``root`` is the folder that must be there (default: the layer's
    parent); without it the path is taken for a wrong one and raises
    ``FileNotFoundError``. Object stores keep no empty folders: name a root there
    that always holds something. Other failures (a wrong scheme, no access) raise
    their own errors. Of a layer made of batches, finished batches are read.
    """
    if not _path_exists(spark, path):
        root = root or path.rstrip("/").rpartition("/")[0]
        if root and not _path_exists(spark, root):
            raise FileNotFoundError(f"neither {path} nor {root} exists")
        return literal_rows(spark, [], schema)
    batches = finished_batches(spark, path)
    if batches == []:
        return literal_rows(spark, [], schema)
    try:
        df = spark.read.schema(schema).parquet(*[f"{path}/{batch}" for batch in batches or [""]])
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return literal_rows(spark, [], schema)
        raise
    return df.select(*[f.name for f in schema.fields])


def read_silver(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Silver: (window struct, user_id int, avg_value, event_count)."""
    return read_layer(spark, path, SILVER_SCHEMA, root)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Gold: (user_id int, total_revenue, total_events)."""
    return read_layer(spark, path, GOLD_SCHEMA)


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a scan over the cluster's cores when it comes in fewer partitions.

    Decoding is CPU-bound; a table stored as one large file (or row group) is
    scanned by a single task. Then the rows are hash-partitioned on ``keys``
    (round-robin without keys) into as many partitions as the cluster has
    cores. A scan that already has that many partitions (any large input) is
    returned unchanged, with no shuffle.
    """
    cores = parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
