"""Layer folders made of batches, ``<layer>/batch_id=<name>``, that readers see whole or not at all.

Spark ends the write of a folder by putting a ``_SUCCESS`` file into it. A batch
without that file is still being written, or its writer died; readers leave it
out, and the next attempt at the batch overwrites it. A finished batch is never
written again, so nothing that a reader has listed disappears. To change stored rows, new
batches take the place of old ones, all at once, while the old files stay for
readers that have already listed them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as an object of it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str) -> list:
    fs, path = file_system(spark, pattern)
    return [status.getPath() for status in fs.globStatus(path) or []]


def finished_batches(spark: SparkSession, path: str) -> list[str] | None:
    """The batch folders that make up a layer now; None if the layer does not consist of batches."""
    done = {p.getParent().getName() for p in _matches(spark, f"{path}/batch_id=*/_SUCCESS")}
    if not done and not _matches(spark, f"{path}/batch_id=*"):
        return None
    replaced = set()
    for listed in _matches(spark, f"{path}/_replaced/batch_id=*"):
        if listed.getName() in done:
            replaced.update(row.value for row in spark.read.text(listed.toString()).toLocalIterator())
    return sorted(done - replaced)


def is_finished(spark: SparkSession, path: str, name: str) -> bool:
    return bool(_matches(spark, f"{path}/batch_id={name}/_SUCCESS"))


def add_batch(batch: DataFrame, path: str, name: str) -> None:
    """Write a batch; one that is finished already stays as it is."""
    if not is_finished(batch.sparkSession, path, name):
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={name}")


def replace_batches(rows: DataFrame, path: str, replaced: list[str]) -> str:
    """Put ``rows`` in the place of finished batches, named as :func:`finished_batches` returns them.

    The list of what they replace is written first and counts only once the
    rows are there, so readers switch from the old batches to the new one in one step.
    Batches that arrive meanwhile are not touched. Returns the new batch's name.
    """
    spark, name = rows.sparkSession, f"replaced-{uuid.uuid4().hex[:12]}"
    listed = F.explode(F.from_json(F.lit(json.dumps(replaced)), "array<string>"))
    spark.range(1).select(listed.alias("value")).write.text(f"{path}/_replaced/batch_id={name}")
    add_batch(rows, path, name)
    return name
