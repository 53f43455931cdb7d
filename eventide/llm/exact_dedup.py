"""Exact deduplication of texts by merging runs of digests.

Every row is reduced to the digest of its normalised text. Rows are dealt into
runs, each run is reduced to one record per digest, and runs merge in rounds:
a round joins ``fan_in`` runs into one and keeps, per digest, the best record
and the number of rows. However many copies a text has, a run passes on a
single record for it, so no task ever sees a whole group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.selection import pick_rows
from eventide.workspace import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without any ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _identity(text: str, key: str) -> list[Column]:
    return [
        F.col(key).alias("id"),
        F.coalesce(F.char_length(text), F.lit(0)).cast("bigint").alias("length"),
        F.xxhash64(text).alias("content"),
        F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("digest"),
    ]


def merge_runs(records: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per digest: (digest, best, rows), from rows of (id, length, content, digest).

    The best record has the longest original text, then the smallest id; null
    ids come last.
    """
    rank = F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("no_id"), "id", "content")
    merged = records.select(
        F.pmod(F.xxhash64("id", "length"), F.lit(runs)).alias("run"), "digest", rank.alias("best"), F.lit(1).alias("rows")
    )
    while True:
        merged = merged.groupBy("run", "digest").agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
        if runs == 1:
            break
        runs = -(-runs // fan_in)
        merged = merged.withColumn("run", F.pmod("run", F.lit(runs)))
    return merged.select("digest", "best", "rows")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row stays of every group of equal texts, one output row per input row.

    Texts are equal when they are identical without ASCII white space; null
    equals empty. The row with the most code points stays, then the smallest
    id (a null id loses to any other). Rows that repeat both id and text are
    all marked as kept here; :func:`deduplicate` leaves one of them. Columns:
    the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    records = cut_lineage(docs.select(*_identity(text, key)))
    joined = records.join(merge_runs(records), "digest")
    return joined.select(
        F.col("id").alias(key),
        F.col("best.id").alias("keep_id"),
        F.col("rows").cast("bigint").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("content") == F.col("best.content"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept.

    The row that stays is the one :func:`copy_groups` names. Among rows that
    repeat id and text, the one with the smallest hash of its other columns
    stays. An empty table gives an empty table.
    """
    groups = merge_runs(cut_lineage(docs.select(*_identity(text, key))))
    return pick_rows(docs, groups.select("best.id", "best.content"), key, text)
