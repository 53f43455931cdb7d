"""Where jobs put the folders they create: under the cluster's checkpoint folder.

Jobs that write intermediate tables, stream checkpoints or lineage-cutting
checkpoints need a folder every executor can reach. That is the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh temporary folder, set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if local and unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="eventide-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def parallelism(spark: SparkSession) -> int:
    """How many tasks to spread work over: the cores in local mode; on a cluster
    the larger of the registered cores and the configured shuffle partitions
    (the cores registered at start-up can be few under dynamic allocation)."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partition ids
    as earlier ones, and where losing an executor must not recompute a long
    plan. The rows are cached (memory, spilling to disk) while the checkpoint
    is written: an eager checkpoint first counts the rows and then writes
    them, which would otherwise compute the plan twice.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the driver's JVM has collected the objects that stand for them, which
    a job of many small steps may never cause by itself, so its files would add up until it ends.
    Those of the latest step stay until another one has run.
    """
    spark.sparkContext._jvm.System.gc()
