"""Ranked search by words: the best documents for each query, by term weights in whole numbers.

Documents stay where they are: a first pass notes which query terms each one holds,
a second builds, for a block of documents at a time, one list per term with the
documents in order of what the term adds to their score. A query reads its lists
from the top, all to the same depth. Every document met is looked up in the other
lists at once, which gives its full score and marks its places there as seen. The
best position of a list is the end of its unbroken run of seen places, however it
was seen; no document still unseen can score more than the values just behind the
best positions add up to. As soon as that sum is strictly below the last of the
k best scores, the block is done. Ties are why it must be strictly below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import LOWER, batches_of, column_bytes, words
from eventide.workspace import new_folder

BETWEEN_TERMS = np.ones(256, bool)  # terms are runs of ASCII letters, digits and characters beyond ASCII
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_BLOCK_POSTINGS = 1_000_000


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the column's texts, A-Z lower-cased, and the number of the text that each is from."""
    data, offsets = column_bytes(column)
    starts, ends, texts = words(data, offsets, BETWEEN_TERMS)
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    kept = LOWER[data[~BETWEEN_TERMS[data]]]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(kept)]), texts


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class Block:
    """Some documents with their terms, and for each term the documents by falling value.

    ``terms`` and ``values`` hold the distinct terms of all documents, one document
    after the other; those of document ``i`` start at ``offsets[i]``.
    """

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.offsets, self.terms, self.values = offsets, terms, values
        order = np.lexsort((-values, terms))
        self.place = np.empty(len(order), np.int64)  # of each document's term in the lists
        self.place[order] = np.arange(len(order))
        self.listed = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
        self.falling = values[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.seen = np.zeros(len(order), bool)
        self.met = np.zeros(len(offsets) - 1, bool)
        self.wanted = np.zeros(n_terms, bool)
        self.places_read = 0

    def _look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The full scores of documents, and their places in the wanted lists."""
        starts, ends = self.offsets[found], self.offsets[found + 1]
        held = _ranges(starts, ends)
        wanted = self.wanted[self.terms[held]]
        sums = np.concatenate([[0], np.cumsum(np.where(wanted, self.values[held], 0))])
        edges = np.concatenate([[0], np.cumsum(ends - starts)])
        return sums[edges[1:]] - sums[edges[:-1]], self.place[held[wanted]]

    def best(self, query: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, with all of the k best among them that reach ``least``, ties included."""
        at, ends = self.lists[query], self.lists[query + 1]
        at, ends = at[at < ends], ends[at < ends]
        self.wanted[query] = True
        found, scores, marked, depth = [], [np.zeros(0, np.int64)], [], k
        while len(at) and self.falling[at].sum() >= max(least, 1):
            read = self.listed[_ranges(at, np.minimum(at + depth, ends))]
            self.places_read += len(read)
            new = np.unique(read[~self.met[read]])
            self.met[new] = True
            new_scores, places = self._look_up(new)
            self.seen[places] = True
            found.append(new)
            scores.append(new_scores)
            marked.append(places)
            # Move each best position over the unbroken run of seen places.
            for i, (start, end) in enumerate(zip(at.tolist(), ends.tolist())):
                run = int(self.seen[start:end].argmin())
                at[i] = end if run == 0 and self.seen[start] else start + run
            at, ends = at[at < ends], ends[at < ends]
            have = np.concatenate(scores)
            if len(have) >= k:  # go on while an unseen document could still equal the k-th
                least = max(least, int(np.partition(have, len(have) - k)[len(have) - k]))
            depth *= 2
        self.wanted[query] = False
        rows = np.concatenate([np.zeros(0, np.int64), *found])
        self.met[rows] = False
        for places in marked:
            self.seen[places] = False
        have = np.concatenate(scores)
        good = have >= max(least, 1)
        return rows[good], have[good]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches until they hold enough terms for a block."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("terms").values)
        if size >= _BLOCK_POSTINGS:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _note_terms(docs: DataFrame, vocabulary: pa.Array, kind: str) -> DataFrame:
    """Which terms of the vocabulary each document holds, how often, and how many terms it has in all."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        for batch in batches:
            for part in batches_of(batch, "text"):
                terms, texts = terms_of(part.column("text"))
                ids = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()
                pairs, counts = np.unique(texts[ids >= 0] * len(known) + ids[ids >= 0], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.array(np.bincount(texts, minlength=len(part)), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(pairs % max(len(known), 1), pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                    ],
                    ["id", "n", "terms", "counts"],
                )

    return docs.mapInArrow(run, f"id {kind}, n long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, names: pa.Array, texts: pa.Array, k: int, kinds: tuple[str, str], number: int) -> DataFrame:
    """The k best documents for some queries, small enough for every task to hold."""
    spark = docs.sparkSession
    terms, owners = terms_of(texts)
    vocabulary = pc.unique(terms)
    ids = pc.index_in(terms, value_set=vocabulary).to_numpy().astype(np.int64)
    pairs = np.unique(owners * max(len(vocabulary), 1) + ids)
    edges = np.searchsorted(pairs, np.arange(1, len(texts)) * max(len(vocabulary), 1))
    wanted = np.split(pairs % max(len(vocabulary), 1), edges)

    folder = new_folder(spark, "query-terms")
    _note_terms(docs, vocabulary, kinds[0]).write.parquet(folder)
    noted = spark.read.parquet(folder)
    n_docs, total = noted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = F.floor(1000 * F.ln((F.lit(2.0) * n_docs + 2) / (F.lit(2.0) * F.count("*") + 1))).cast("bigint")
    weights = np.zeros(len(vocabulary), np.int64)
    held = noted.select(F.explode("terms").alias("term")).groupBy("term").agg(weight.alias("weight")).toArrow()
    weights[held.column("term").to_numpy()] = held.column("weight").to_numpy()
    shared = spark.sparkContext.broadcast((names, wanted, weights))

    def run(batches):
        names, wanted, weights = shared.value
        # Per query the best so far. Rows come in order of their ids, so of equal scores the earlier ones stay.
        best = [(np.zeros(0, np.int64), np.zeros(0, object)) for _ in wanted]
        for table in _blocks(batches):
            lists = table.column("terms").combine_chunks()
            offsets, terms = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().astype(np.int64)
            counts = table.column("counts").combine_chunks().values.to_numpy()
            length = 50 + 50 * table.column("n").to_numpy() * n_docs // max(total, 1)
            values = weights[terms] * (10**9 * counts // (1000 * counts + 20 * np.repeat(length, np.diff(offsets))))
            block = Block(offsets, terms, values, len(weights))
            keys = table.column("id")
            for i, query in enumerate(wanted):
                scores, ids = best[i]
                rows, new = block.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(rows):
                    order = np.lexsort((rows, -new))[:k]
                    scores = np.concatenate([scores, new[order]])
                    ids = np.concatenate([ids, np.array(keys.take(rows[order]).to_pylist(), object)])
                    order = np.argsort(-scores, kind="stable")[:k]
                    best[i] = scores[order], ids[order]
        sizes = [len(scores) for scores, _ in best]
        queries = np.repeat(np.arange(len(best)), sizes)
        if len(queries):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(queries, pa.int64()), names.take(pa.array(queries)),
                    pa.array([key for _, ids in best for key in ids], keys.type),
                    pa.array(np.concatenate([scores for scores, _ in best])),
                ],
                ["query", "name", "id", "score"],
            )

    in_order = noted.sortWithinPartitions(F.col("id").asc_nulls_last())
    found = in_order.mapInArrow(run, f"query long, name {kinds[1]}, id {kinds[0]}, score long")
    return found.withColumn("block", F.lit(number))


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text", block_bytes: int = 16 << 20,
) -> DataFrame:
    """The ``k`` best documents for each query: rows of (query_key, rank, key, score), ranks from 1.

    A term's weight falls with the share of documents that hold it; its part of a score
    grows with its count in a document and falls with the document's length. Equal
    scores are ranked by the key, nulls last. Documents without any term of the query are not listed,
    so queries without text and empty tables give no rows. Every row is a document or
    query of its own, also where keys repeat.

    Queries are taken in blocks of about ``block_bytes`` of text, each sent to all tasks;
    every block costs two passes over the documents.
    """
    kinds = docs.schema[key].dataType.simpleString(), queries.schema[query_key].dataType.simpleString()
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    asked = queries.select(F.col(f"`{query_key}`").alias("name"), F.col(f"`{query_text}`").alias("text"))
    schema = asked.limit(0).toArrow().schema
    blocks: list[DataFrame] = []
    waiting: list[dict] = []

    def run_block():
        table = pa.Table.from_pylist(waiting, schema)
        names, texts = (table.column(c).combine_chunks() for c in ("name", "text"))
        blocks.append(_search_block(rows, names, texts, k, kinds, len(blocks)))
        waiting.clear()

    size = 0
    for query in asked.where("text is not null").toLocalIterator():
        waiting.append(query.asDict())
        size += len(query.text)
        if size >= block_bytes:
            run_block()
            size = 0
    if waiting or not blocks:
        run_block()
    merged = reduce(DataFrame.unionByName, blocks)
    best_first = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = merged.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select(F.col("name").alias(query_key), "rank", F.col("id").alias(key), "score")
