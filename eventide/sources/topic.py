"""The event topic as a stream or a table.

On a live deployment the topic is Kafka; offline, a folder of Parquet files
with the Kafka source's columns stands in for it, and the same downstream
operators run on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TOPIC_SCHEMA
from eventide.sources.batches import file_system
from eventide.sources.tables import table_path
from eventide.workspace import parallelism


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of the Kafka source: a new query starts at the latest offsets.

    ``max_offsets_per_trigger`` bounds the rows of one micro-batch;
    ``min_partitions`` splits large topic partitions into more Spark tasks, so
    decoding is not limited to one task per topic partition.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def object_store_conf(
    endpoint: str, access_key: str, secret_key: str, path_style: bool = True
) -> dict[str, str]:
    """Session settings for s3a:// paths on an S3-compatible store with a custom endpoint."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def file_stream(
    spark: SparkSession,
    folder: str,
    schema=TOPIC_SCHEMA,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest file first.

    ``file_glob`` restricts the stream to matching file names inside the
    folder; ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession, folder: str, name: str, schema=TOPIC_SCHEMA, spread_keys: list[str] | None = None, **kwargs
) -> DataFrame:
    """The named table of a folder of tables, read as a stream.

    The table may be one file or a folder of files; one that is not there
    raises ``FileNotFoundError``. A table stored in fewer data files than the
    cluster has cores arrives in as few partitions per micro-batch; then
    ``spread_keys`` hash-partitions each micro-batch on those columns over the
    cores so the decoding runs in parallel. A table in many files is read as
    it is, with no shuffle.
    """
    path = table_path(folder, name)
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        stream = file_stream(spark, path, schema=schema, **kwargs)
        files = sum(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(hadoop_path))
    else:
        stream = file_stream(spark, folder, schema=schema, file_glob=f"{name}.parquet", **kwargs)
        files = 1
    cores = parallelism(spark)
    if spread_keys and files < cores:
        stream = stream.repartition(cores, *spread_keys)
    return stream
