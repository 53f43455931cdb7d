"""Removal of passages that repeat earlier text, byte by byte, across all documents.

Every string of ``min_bytes`` contains an anchor: the gram with the smallest
hash inside it. The strings of one anchor lie side by side, and equal strings have equal
anchors at the same distance, so only places with the same anchor need to be
compared. Where all strings of an anchor are the same as at an older place, one hash
settles it. For the others, at the edges of passages, the surroundings are gathered by
what their strings have in common and sorted into an enhanced suffix array; a scan with a
stack walks its tree of common-prefix intervals and gives the maximal repeats
(those that cannot be extended to the left) with all their occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import batches_of, column_bytes, mix, powers, prefix_sums, span_hashes

_GRAM = 32


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours: out[i] covers values[i : i + width]."""
    n = len(values)
    blocks = -(-(n + width) // width)
    padded = np.full(blocks * width, 2**64 - 1, np.uint64)
    padded[:n] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : n + width - 1])


def anchors(sums: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all texts of a batch, given its prefix sums: their places, and where the first and
    the last string of each begins. Every string belongs to one anchor, the first of its smallest grams."""
    n = len(sums) - 1
    if n < min_bytes:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - _GRAM + 1)
    # Half of the hash decides, then the place: so the choice depends on the string alone.
    grams = span_hashes(sums, at, at + _GRAM) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    string = np.flatnonzero(np.arange(n) + min_bytes <= np.repeat(offsets[1:], np.diff(offsets)))
    place = (_smallest(grams, min_bytes - _GRAM + 1)[string] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place))[: len(first)] - 1
    return place[first], string[first], string[last]


def suffix_array(texts: np.ndarray, begin: np.ndarray, end: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enhanced suffix array of rows of bytes that lie in the columns from ``begin`` to ``end``.

    Only suffixes in the same column are compared, and those kept that share ``min_bytes``
    with another one without all following the same byte. Returns the row and column of each suffix in
    sorted order, and the length of the prefix it shares with the one before (0 if below
    ``min_bytes``). Suffixes are ordered by column, by a hash of their first ``min_bytes`` and by the
    bytes after those, which keeps equal prefixes together as the plain order does.
    """
    power, back = powers(min_bytes)
    values = texts.astype(np.uint64) + np.uint64(1)
    rolling = (values[:, :min_bytes] * power).sum(1, dtype=np.uint64)
    found = [(np.zeros(0, np.int64),) * 3]
    groups = 0
    for column in range(texts.shape[1] - min_bytes + 1):
        if column:
            rolling = (rolling - values[:, column - 1]) * back + values[:, column + min_bytes - 1] * power[-1]
        row = np.flatnonzero((begin <= column) & (column + min_bytes <= end))
        row = row[np.argsort(rolling[row])]
        new = np.concatenate([[True], rolling[row[1:]] != rolling[row[:-1]]])[: len(row)]
        # The byte before a suffix; one at the beginning of its row follows no byte of another.
        before = np.where(begin[row] < column, texts[row, max(column - 1, 0)], 256 + row)
        group = np.cumsum(new) - 1
        varied = np.zeros(len(row), bool)
        varied[group[1:][~new[1:] & (before[1:] != before[:-1])]] = True
        kept = varied[group]
        found.append((row[kept], np.full(kept.sum(), column), groups + group[kept]))
        groups += len(row)
    row, column, group = (np.concatenate(c) for c in zip(*found))
    more = -(-(texts.shape[1] - min_bytes) // 8) * 8
    padded = np.pad(texts, ((0, 0), (0, more)))
    after = padded.reshape(-1)[(row * padded.shape[1] + column + min_bytes)[:, None] + np.arange(more)]
    length = end[row] - column - min_bytes
    after[np.arange(more) >= length[:, None]] = 0
    order = np.lexsort((length, *after.view(">u8").astype(np.uint64).T[::-1], group))
    row, column, group, after, length = row[order], column[order], group[order], after[order], length[order]
    shared = np.zeros(len(row), np.int64)
    if len(row):
        differs = np.hstack([after[1:] != after[:-1], np.ones((len(row) - 1, 1), bool)]).argmax(1)
        common = min_bytes + np.minimum(differs, np.minimum(length[1:], length[:-1]))
        shared[1:] = np.where(group[1:] == group[:-1], common, 0)
    return row, column, shared


def maximal_repeats(before: np.ndarray, shared: np.ndarray):
    """Yield (length, first, end) for every maximal repeat in a suffix array: the suffixes from ``first`` up to ``end``
    begin with the same string, do not all follow the same byte and do not all go on with the same one.

    ``before`` holds the byte before each suffix. A repeat comes after the longer ones inside it.
    """
    changes = np.cumsum(np.concatenate([[0], before[1:] != before[:-1]])).tolist() if len(before) else []
    stack: list[tuple[int, int]] = []  # open intervals: (common prefix, first suffix)
    for i, common in enumerate([*shared.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield length, first, i
        if common and (not stack or stack[-1][0] < common):
            stack.append((common, first))


# What is known of an anchor's place, in one number: where its first string begins, how far before the anchor, and how many follow.
_FAR = 1 << 15  # twice 15 bits, see remove_repeats()


def _find_anchors(min_bytes: int):
    def run(batches):
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                data, offsets = column_bytes(part.column("text"))
                sums = prefix_sums(data)
                place, first, last = anchors(sums, offsets, min_bytes)
                text = np.searchsorted(offsets, place, "right") - 1
                around = mix(span_hashes(sums, first, last + min_bytes) + (place - first).astype(np.uint64))
                at = ((first - offsets[text]) * _FAR + place - first) * _FAR + last - first
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), part.column("version").take(pa.array(text)), pa.array(at),
                     pa.array(span_hashes(sums, place, place + _GRAM).view(np.int64)), pa.array(around.view(np.int64))],
                    ["id", "version", "at", "anchor", "around"],
                )

    return run


def _cut_surroundings(min_bytes: int):
    """The strings of each place in two pieces, those that begin far before the anchor and the others.

    All strings of a piece have more in common than the anchor, and ``common`` is a hash of that: so a
    frequent anchor is spread out by what stands beside it.
    """
    half = (min_bytes - _GRAM + 1) // 2

    def run(batches):
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                data, offsets = column_bytes(part.column("text"))
                sums, at = prefix_sums(data), part.column("places").flatten().to_numpy()
                text = np.repeat(np.arange(len(part)), part.column("places").value_lengths().to_numpy())
                first = at // _FAR**2 + offsets[text]
                place, last = first + at // _FAR % _FAR, first + at % _FAR
                for near in (False, True):
                    low = np.maximum(first, place - half + 1) if near else first
                    high = last if near else np.minimum(last, place - half)
                    some = np.flatnonzero(low <= high)
                    of, low, high, anchor = text[some], low[some], high[some], place[some]
                    inner = (anchor, anchor + min_bytes - half + 1) if near else (anchor - half, anchor + _GRAM)
                    ends = np.concatenate([[0], np.cumsum(high + min_bytes - low)])
                    pieces = data[np.arange(ends[-1]) + np.repeat(low - ends[:-1], np.diff(ends))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(span_hashes(sums, *inner) + np.uint64(near)).view(np.int64)),
                         part.column("id").take(pa.array(of)), part.column("version").take(pa.array(of)),
                         pa.array((low - offsets[of]).astype(np.int32)), pa.array((anchor - low).astype(np.int32)),
                         pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pieces)])],
                        ["common", "id", "version", "begin", "ahead", "bytes"],
                    )

    return run


def _repeated(table: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """Where the given pieces repeat older ones: the longest repeat from each place on."""
    pieces = table.column("bytes").combine_chunks().cast(pa.large_binary())
    ids, versions, begins, ahead = (np.asarray(table.column(c)).astype(np.int64) for c in ("id", "version", "begin", "ahead"))
    lengths = np.asarray(pc.binary_length(pieces), np.int64)
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    # All anchors stand in the same column.
    left = min_bytes - _GRAM - ahead
    texts = np.zeros((len(table), 2 * min_bytes - _GRAM), np.uint8)
    flat = np.arange(len(table)) * texts.shape[1] + left - np.cumsum(lengths) + lengths
    texts.reshape(-1)[np.arange(len(data)) + np.repeat(flat, lengths)] = data
    row, column, shared = suffix_array(texts, left, left + lengths, min_bytes)
    before = np.where(column > left[row], texts[row, np.maximum(column - 1, 0)], 256 + row)
    id_, version, at = ids[row], versions[row], begins[row] + column - left[row]
    longest = np.zeros(len(row), np.int64)
    for length, first, end in maximal_repeats(before, shared):
        own = id_[first:end]
        # Later means a larger id, or a later start in the same document.
        later = own > own.min()
        oldest = first + np.flatnonzero(~later)
        if len(oldest) > 1:
            oldest = oldest[np.lexsort((at[oldest], version[oldest]))]
            later[oldest[1:][(version[oldest[1:]] == version[oldest[:-1]]) & (at[oldest[1:]] > at[oldest[:-1]])] - first] = True
        np.maximum(longest[first:end], later * length, out=longest[first:end])
    found = longest > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(id_[found]), pa.array(version[found].astype(np.int32)), pa.array(at[found] << 32 | at[found] + longest[found])],
        ["id", "version", "span"],
    )


def _compare_surroundings(min_bytes: int, at_once: int = 4000):
    """Reads rows sorted by ``common``; rows with the same value may go on in the next batch."""

    def run(batches):
        kept, size = [], 0
        for batch in batches:
            common = np.asarray(batch.column("common"))
            if not len(common):
                continue
            begin = 0
            if kept and common[0] != kept[-1].column("common")[-1].as_py() and size >= at_once:
                yield _repeated(pa.Table.from_batches(kept), min_bytes)
                kept, size = [], 0
            for start in (np.flatnonzero(common[1:] != common[:-1]) + 1).tolist():
                if size + start - begin >= at_once:
                    yield _repeated(pa.Table.from_batches([*kept, batch.slice(begin, start - begin)]), min_bytes)
                    kept, size, begin = [], 0, start
            kept.append(batch.slice(begin))
            size += len(common) - begin
        if kept:
            yield _repeated(pa.Table.from_batches(kept), min_bytes)

    return run


def _remove(batches):
    for batch in batches:
        for part in batches_of(batch, "text"):
            data, offsets = column_bytes(part.column("text"))
            kept, removed, runs = [], [], []
            for i, spans in enumerate(part.column("spans").to_pylist()):
                own = data[offsets[i] : offsets[i + 1]]
                depth = np.zeros(len(own) + 1, np.int64)
                if spans:
                    span = np.array(spans)
                    np.add.at(depth, span >> 32, 1)
                    np.add.at(depth, span & 0xFFFFFFFF, -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept.append(own[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = 100) -> DataFrame:
    """Every text without the bytes that lie in a string of ``min_bytes`` which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one. One output row per input row: (key, n_bytes, n_removed, n_spans, kept),
    with ``kept`` the remaining UTF-8 bytes. Null counts as empty. Ids are whole
    numbers; null ids come last. Rows with the same id are neither earlier nor
    later than each other.
    """
    last = F.lit(2**63 - 1)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("bigint"), last).alias("id"), F.hash(text).alias("version"), F.coalesce(text, F.lit("")).alias("text"))
    found = rows.select("id", "version", "text").where(F.octet_length("text") >= min_bytes).mapInArrow(
        _find_anchors(min_bytes), "id long, version int, at long, anchor long, around long"
    )
    # Sorted by surroundings, then by age: a place whose id is above that of
    # the first with equal surroundings repeats it in full.
    equal, group = Window.partitionBy("anchor", "around").orderBy("id", "at", "version"), Window.partitionBy("anchor")
    marked = found.withColumn("oldest", F.first(F.struct("id", "version", "at")).over(equal))
    marked = marked.withColumn("mixed", F.min("around").over(group) < F.max("around").over(group))
    repeats = (F.col("id") > F.col("oldest.id")) | (F.col("version") == F.col("oldest.version")) & (F.col("at") > F.col("oldest.at"))
    marked = marked.withColumn("repeats", repeats).where("repeats or mixed").select("id", "version", "at", "repeats")
    marked = marked.persist(StorageLevel.DISK_ONLY)
    begin = F.shiftright("at", 30)
    # A span is one number: its beginning and, in the lower half, its end.
    whole = marked.where("repeats").select("id", "version", (F.shiftleft(begin, 32) + begin + F.col("at") % _FAR + min_bytes).alias("span"))
    places = marked.where("not repeats").groupBy("id", "version").agg(F.collect_list("at").alias("places"))
    # Both joins take the same columns of the texts, so one shuffle of them serves both.
    pieces = rows.join(places, ["id", "version"]).mapInArrow(
        _cut_surroundings(min_bytes), "common long, id long, version int, begin int, ahead int, bytes binary"
    )
    compared = pieces.repartition("common").sortWithinPartitions("common").mapInArrow(
        _compare_surroundings(min_bytes), "id long, version int, span long"
    )
    spans = whole.union(compared).groupBy("id", "version").agg(F.collect_list("span").alias("spans"))
    kind = docs.schema[key].dataType.simpleString()
    joined = rows.join(spans, ["id", "version"], "left").select(F.col("key").alias("id"), "text", "spans")
    return joined.mapInArrow(_remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", key)
