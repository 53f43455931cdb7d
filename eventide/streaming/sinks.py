"""Stream sinks for silver and other folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventide.sources.batches import add_batch


def batch_folder_sink(
    path: str, rows_per_file: int = 2_000_000, merge: bool = True, on_batch: Callable[[], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler appending each micro-batch to ``path``, replay-safe.

    Each batch goes to its own ``batch_id=<query>-<batch>`` sub-folder. Readers of
    the layer see it once it is finished, and a finished batch that is delivered
    again after a restart stays as it is (see :mod:`eventide.sources.batches`).
    The query's id belongs to its checkpoint: a query with a new checkpoint
    counts its batches from 0 again and adds to what is there. An
    empty batch writes no file. The batch is cached and counted in full before
    the write, so its stateful plan runs once; the count also sets the number
    of files (about ``rows_per_file`` rows each, merged without a shuffle),
    so small batches do not leave one small file per state partition.

    ``merge=False`` writes a batch as it comes, in one job without caching it: faster for
    queries with few state partitions. ``on_batch`` is called before each batch is written.
    """

    def name_of(batch: DataFrame, batch_id: int) -> str:
        return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_batch is not None:
            on_batch()
        if not merge:
            add_batch(batch, path, name_of(batch, batch_id))
            return
        cached = batch.persist()
        try:
            rows = cached.count()
            if rows > 0:
                files = max(1, -(-rows // rows_per_file))
                add_batch(cached.coalesce(files), path, name_of(batch, batch_id))
        finally:
            cached.unpersist()

    return write


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments; default: process what is available and stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_batch_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None, **options
):
    """Start ``df`` appending through :func:`batch_folder_sink` (output mode append), which takes the ``options``."""
    writer = df.writeStream.foreachBatch(batch_folder_sink(path, **options)).outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def start_file_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
):
    """Start ``df`` appending Parquet through the streaming file sink.

    The sink's commit log makes readers see only committed files, each once,
    also after a restart. Never point another writer at the same folder.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()
