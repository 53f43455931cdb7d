"""Picking rows of a table of documents by a narrow table of decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_rows(docs: DataFrame, chosen: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose id and text hash are in ``chosen`` (columns id, content), each pair once.

    ``content`` is ``xxhash64`` of the text. Among rows that repeat id and text
    the one with the smallest hash of its other columns stays. All columns of
    ``docs`` are kept, whatever their names; null ids match null ids.
    """
    # Id and hash are one key, in which nulls are equal: the join then leaves the rows where the grouping needs them.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.struct(F.col(f"`{key}`").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("content")).alias("key"))
    found = rows.join(chosen.select(F.struct("id", "content").alias("key")), "key", "left_semi")
    plain = [f"row.`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    return found.groupBy("key").agg(F.min_by("row", F.xxhash64(*plain)).alias("row")).select("row.*")
