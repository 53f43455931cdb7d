"""Connected components, and the disk that their many small steps take."""

import time
from pathlib import Path

from eventide.llm.components import smallest_reachable
from eventide.workspace import free_shuffle_files


def test_every_node_finds_the_smallest_of_its_component(spark):
    path = [(n + 1, n) for n in range(10, 50)]
    edges = spark.createDataFrame([*path, (3, 7), (7, 3), (7, 7), (7, 5)], "a long, b long")
    expected = {n: 10 for n in range(10, 51)} | {3: 3, 5: 3, 7: 3}
    rows = smallest_reachable(edges).collect()
    assert dict(map(tuple, rows)) == expected and len(rows) == len(expected)


def _shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {file for folder in manager.localDirs() for file in Path(folder.getPath()).rglob("shuffle_*")}


def test_shuffle_files_of_finished_steps_go(spark):
    def step():
        spark.range(1000).selectExpr("id % 7 AS rest").groupBy("rest").count().collect()

    before = _shuffle_files(spark)
    step()
    made = _shuffle_files(spark) - before
    assert made
    until = time.monotonic() + 20
    while made & _shuffle_files(spark) and time.monotonic() < until:
        step()  # Spark holds on to the latest step
        free_shuffle_files(spark)
        time.sleep(0.5)
    assert not made & _shuffle_files(spark)
