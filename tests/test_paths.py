"""Tables stored as folders, new checkpoints and wrong paths."""

import pytest

from eventide.plans import streams
from eventide.schemas import TOPIC_SCHEMA
from eventide.sources.tables import read_silver
from eventide.sources.topic import table_stream
from eventide.streaming import jobs


def test_folder_of_files_streams_like_one_file(spark, data_dir, scratch):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/ad_messages.parquet")
    messages.repartition(6).write.parquet(f"{scratch}/ad_messages.parquet")
    assert streams.topic_stream_decode(spark, scratch).count() == streams.topic_stream_decode(spark, f"{data_dir}/sf0.001").count() > 0
    with pytest.raises(FileNotFoundError):
        table_stream(spark, scratch, "missing")


def test_new_checkpoint_adds_to_silver(spark, data_dir, scratch):
    rows = []
    for run in ("one", "two"):
        stream = table_stream(spark, f"{data_dir}/sf0.001", "ad_messages", TOPIC_SCHEMA)
        jobs.bronze_to_silver(spark, stream, f"{scratch}/silver", f"{scratch}/{run}", partitions=2)
        rows.append(read_silver(spark, f"{scratch}/silver").count())
    assert rows[1] == 2 * rows[0] > 0
