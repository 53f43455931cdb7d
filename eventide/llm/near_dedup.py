"""Near-duplicate documents by SetSketch registers, checked on full shingle sets.

A document's set of word shingles is summed up in registers: each holds the
smallest of the exponential variates that its elements draw, as a truncated
level on an exponentially spaced scale. Equal registers are a sign of similar
sets, and sketches of two sets merge by taking the larger registers.

Bands of registers form buckets. Every member of a bucket is compared with the
bucket's centre. Where this leaves a bucket in several parts, its documents are
compared across the parts if they share one of their rarest shingles, which
similar sets must: a passage that many documents share makes no pairs by itself.
The similarity is first estimated from all registers of a pair by maximum
likelihood and then worked out on the full sets. Equal sets are linked
beforehand, so a large group of copies enters as a single document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import smallest_reachable
from eventide.llm.selection import pick_rows
from eventide.llm.text import batches_of, mix, word_hashes
from eventide.workspace import cut_lineage, free_shuffle_files


@dataclass(frozen=True)
class Sketches:
    """Shape of the sketch: ``bands`` buckets of ``per_band`` registers; levels are powers of ``base``."""

    bands: int = 36
    per_band: int = 6
    base: float = 1.02

    @property
    def registers(self) -> int:
        return self.bands * self.per_band

    def factors(self) -> np.ndarray:
        return np.random.default_rng(7).integers(1, 2**31, self.registers, np.uint32) * np.uint32(2) + np.uint32(1)

    def levels(self, smallest: np.ndarray) -> np.ndarray:
        """Register values from the smallest 32-bit hash of every register."""
        drawn = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**32)
        return np.clip(np.floor(1 - np.log(np.maximum(drawn, 1e-300)) / np.log(self.base)), 0, 65535).astype(np.uint16)

    def similarity(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Most likely Jaccard similarity of pairs of sets, from their registers and sizes."""
        higher, lower = (a > b).sum(1), (a < b).sum(1)
        share_a = size_a / (size_a + size_b)
        best, found = np.full(len(a), -np.inf), np.zeros(len(a))

        def chance(x):
            return np.clip(-np.log1p(-np.maximum(x, 0) * (self.base - 1) / self.base) / np.log(self.base), 1e-9, 1)

        for guess in np.linspace(0, 1, 51):
            up, down = chance(share_a - (1 - share_a) * guess), chance(1 - share_a - share_a * guess)
            same = np.clip(1 - up - down, 1e-9, 1)
            fit = higher * np.log(up) + lower * np.log(down) + (a.shape[1] - higher - lower) * np.log(same)
            found = np.where(fit > best, guess, found)
            best = np.maximum(fit, best)
        return found


def shingle_sets(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, end to end, and where each text's begin.

    A text with fewer than ``n_words`` words has its whole sequence as one shingle; one without words has none.
    """
    hashes, first = word_hashes(column)
    shingles = hashes.copy()
    for shift in range(1, n_words):
        shingles = mix(shingles[:-1] * np.uint64(3) + hashes[shift:]) if len(shingles) > 1 else shingles[:0]
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n_words:
            sets.append(np.unique(shingles[a : b - n_words + 1]))
        elif b > a:
            whole = hashes[a : a + 1]
            for i in range(a + 1, b):
                whole = mix(whole * np.uint64(3) + hashes[i : i + 1])
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return np.concatenate([*sets, hashes[:0]]), np.cumsum([0, *map(len, sets)])


def _fingerprints(docs: DataFrame, key: str, text: str, n_words: int, sketches: Sketches) -> DataFrame:
    """(row, id, content, n_shingles, same_set, registers, bands): one row per document, without its text."""

    def run(batches):
        factors = sketches.factors()
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                shingles, starts = shingle_sets(part.column("text"), n_words)
                full = np.flatnonzero(np.diff(starts))
                registers = np.zeros((len(part), sketches.registers), np.uint16)
                same_set = np.zeros((len(part), 2), np.uint64)
                bands = np.zeros((len(part), sketches.bands), np.uint64)
                if len(full):
                    at, short = starts[full], (shingles >> np.uint64(32)).astype(np.uint32)
                    for i, factor in enumerate(factors):
                        registers[full, i] = sketches.levels(np.minimum.reduceat(short * factor, at))
                    for i, salt in enumerate((5, 9)):
                        same_set[full, i] = np.add.reduceat(mix(shingles + np.uint64(salt)), at)
                    grouped = registers[full].reshape(len(full), sketches.bands, -1).astype(np.uint64)
                    value = np.broadcast_to(np.arange(sketches.bands, dtype=np.uint64), grouped.shape[:2])
                    for i in range(sketches.per_band):
                        value = mix(value * np.uint64(65537) + grouped[:, :, i])
                    bands[full] = value
                lists = pa.ListArray.from_arrays(
                    np.arange(len(part) + 1, dtype=np.int32) * sketches.bands, pa.array(bands.reshape(-1).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("content"), pa.array(np.diff(starts), pa.int64()),
                     pa.array([r.tobytes() for r in same_set]), pa.array([r.tobytes() for r in registers]), lists],
                    ["id", "content", "n_shingles", "same_set", "registers", "bands"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    found = rows.mapInArrow(
        run, f"id {kind}, content long, n_shingles long, same_set binary, registers binary, bands array<long>"
    )
    return cut_lineage(found.select(F.monotonically_increasing_id().alias("row"), "*"))


def _likely(pairs: DataFrame, prints: DataFrame, sketches: Sketches, at_least: float) -> DataFrame:
    """Pairs (a, b) of rows whose registers make a similarity of ``at_least`` plausible, with the estimate."""

    def run(batches):
        for batch in batches:
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(len(batch), -1)
                for c in ("registers_a", "registers_b")
            )
            sizes = [np.asarray(batch.column(c), np.float64) for c in ("size_a", "size_b")]
            if len(batch):
                # Four standard errors below the threshold: one true pair in 30,000 is missed.
                slack = 4 * np.sqrt(at_least * (1 - at_least) / sketches.registers)
                guess = sketches.similarity(one, two, *sizes)
                pairs = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(guess)], ["a", "b", "guess"])
                yield pairs.filter(pa.array(guess >= at_least - slack))

    for end in "ab":
        side = prints.select(F.col("row").alias(end), F.col("registers").alias(f"registers_{end}"), F.col("n_shingles").alias(f"size_{end}"))
        pairs = pairs.join(side, end)
    return cut_lineage(pairs.mapInArrow(run, "a long, b long, guess double"))


def _texts(nodes: DataFrame, prints: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """(row, text) of the documents in ``nodes``, kept by row on the executors' disks: texts are dealt out once
    and stay there while pairs come to them."""
    name = F.struct("id", "content").alias("name")
    wanted = nodes.join(prints.select("row", name), "row")
    texts = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("content")).alias("name"), F.col(text).alias("text"))
    return texts.join(wanted, "name").select("row", "text").repartition("row").persist(StorageLevel.DISK_ONLY)


def _verified(pairs: DataFrame, texts: DataFrame, n_words: int, at_least: float) -> DataFrame:
    """Pairs whose full shingle sets have at least the given similarity."""
    percent = round(at_least * 100)

    def run(batches):
        for batch in batches:
            for part in batches_of(batch, "text_a", 4 << 20):
                mine, at = shingle_sets(part.column("text_a"), n_words)
                theirs, their_at = shingle_sets(part.column("text_b"), n_words)
                good = []
                for i in range(len(part)):
                    x, y = mine[at[i] : at[i + 1]], theirs[their_at[i] : their_at[i + 1]]
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    good.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    for end in "ab":
        pairs = pairs.join(texts.select(F.col("row").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.mapInArrow(run, "a long, b long")


def _sharing_rare(texts: DataFrame, n_words: int, at_least: float, slots: int = 1 << 18) -> DataFrame:
    """Pairs (a, b) of rows of different parts that share a shingle early enough in the order from rare to common.

    ``texts`` has the columns (row, part, text). Two sets with a similarity of
    ``at_least`` have so much in common that their first common shingle, in any
    fixed order, leaves room for the rest behind it in both sets. The order
    goes by counts in ``slots`` classes of shingles, a table of fixed size.
    """
    percent = round(at_least * 100)

    def count(batches):
        counts = np.zeros(slots, np.int64)
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                shingles, _ = shingle_sets(part.column("text"), n_words)
                counts += np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(slots, np.int64)
    common[np.asarray(counted.column("slot"))] = np.asarray(counted.column("n"))

    def rarest(batches):
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                shingles, starts = shingle_sets(part.column("text"), n_words)
                sizes = np.diff(starts)
                owner = np.repeat(np.arange(len(part)), sizes)
                n = common[(shingles % np.uint64(slots)).astype(np.int64)]
                order = np.lexsort((shingles, n, owner))
                place = np.arange(len(order)) - starts[owner]
                early = (100 * (sizes[owner] - place) >= percent * sizes[owner]) & (n[order] > 1)
                mine = pa.array(owner[early])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(mine), part.column("part").take(mine), pa.array(sizes[owner][early]),
                     pa.array(place[early]), pa.array(shingles[order][early].view(np.int64))],
                    ["row", "part", "size", "place", "shingle"],
                )

    rare = cut_lineage(texts.mapInArrow(rarest, "row long, part long, size long, place long, shingle long"))
    # The largest part of a shingle's documents meets only those of other parts.
    shares = rare.groupBy("shingle", "part").count().groupBy("shingle").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"), F.count("*").alias("parts")
    )
    rare = rare.join(shares.where("parts > 1"), "shingle")
    a, b = (rare.select("shingle", "largest", *[F.col(c).alias(f"{c}_{end}") for c in ("row", "part", "size", "place")]) for end in "ab")
    room = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    fits = room * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    met = a.where("part_a != largest").drop("largest").alias("x").join(
        b.drop("largest").alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("part_a") != F.col("part_b")) & fits
    )
    return met.select(F.least("row_a", "row_b").alias("a"), F.greatest("row_a", "row_b").alias("b")).distinct()


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n_words: int = 5, at_least: float = 0.8,
    sketches: Sketches = Sketches(),
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their shingle sets of ``at_least``.

    One output row per input row: the id, ``content`` (hash of the text),
    ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether it is the row's own id). Words are free of ASCII white
    space, with A-Z in lower case. Texts without words, null ones included, are
    linked with nothing. Rows with a null id take part; a group of only such
    rows has a null ``component_id`` and keeps them.
    """
    def near_sizes(a, b):
        return F.least(a, b) >= F.greatest(a, b) * (at_least - 1e-9)

    prints = _fingerprints(docs, key, text, n_words, sketches)
    filled = prints.where("n_shingles > 0")
    sets = filled.groupBy("same_set", "n_shingles").agg(F.min("row").alias("first"))
    copies = filled.select("row", "same_set", "n_shingles").join(sets, ["same_set", "n_shingles"]).where("row > first")
    copies = copies.select(F.col("row").alias("a"), F.col("first").alias("b"))
    buckets = filled.join(sets.select(F.col("first").alias("row")), "row", "left_semi").select("row", "n_shingles", F.explode("bands").alias("bucket"))
    # A bucket has two centres: its first document in an order that all buckets share, and one in an order of its
    # own. A large group shares many buckets and so one common centre, with which each member is compared once.
    # Members too far from it are near other members, and meet them as centres of single buckets.
    common, own = (
        F.min(F.struct(order.alias("order"), F.col("row"), F.col("n_shingles").alias("n")))
        for order in (F.xxhash64("row"), F.xxhash64("row", "bucket"))
    )
    centres = buckets.groupBy("bucket").agg(common.alias("common"), own.alias("own"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(buckets.join(centres.drop("n"), "bucket"))
    free_shuffle_files(docs.sparkSession)  # about as large as the texts, which are dealt out next
    once = members.where((F.col("row") != F.col("common.row")) & near_sizes(F.col("n_shingles"), F.col("common.n")))
    once = once.groupBy("row").agg(F.min("common").alias("common")).select(F.col("row").alias("a"), F.col("common.row").alias("b"))

    texts = _texts(members.select("row").distinct(), prints, docs, key, text)

    def verified(likely):
        return _verified(likely.select("a", "b"), texts, n_words, at_least)

    def links(candidates):
        return verified(_likely(candidates, prints, sketches, at_least))

    found = cut_lineage(links(once))
    homes = [found.select(F.col("a").alias(end), F.col("b").alias(f"home_{end}")) for end in "ab"]
    others = members.where((F.col("row") != F.col("own.row")) & near_sizes(F.col("n_shingles"), F.col("own.n")))
    others = others.select(F.least("row", "own.row").alias("a"), F.greatest("row", "own.row").alias("b")).distinct()
    others = others.join(homes[0], "a", "left").join(homes[1], "b", "left")
    others = others.where(F.coalesce("home_a", "a") != F.coalesce("home_b", "b")).select("a", "b")
    found = cut_lineage(found.union(links(others)))
    free_shuffle_files(docs.sparkSession)
    # What buckets hold of parts that are still apart is compared across them, so that no link is missed.
    parts = smallest_reachable(found).withColumnRenamed("node", "row")
    placed = members.join(parts, "row", "left").select("bucket", "row", F.coalesce("component", "row").alias("part"))
    split = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = placed.join(split.select("bucket"), "bucket", "left_semi").select("row", "part").distinct()
    across = _likely(_sharing_rare(texts.join(apart, "row"), n_words, at_least), prints, sketches, at_least)
    # One link joins two parts, so a document's text first goes to its likeliest match in each other part only.
    part_of = parts.select(F.col("row"), F.col("component").alias("part"))
    both = across.union(across.select("b", "a", "guess")).join(part_of.withColumnRenamed("row", "b"), "b", "left")
    closest = both.groupBy("a", F.coalesce("part", "b").alias("part")).agg(F.max_by("b", F.struct("guess", "b")).alias("b"))
    small = closest.join(part_of.select(F.col("row").alias("a"), F.col("part").alias("own")), "a", "left")
    found = cut_lineage(found.union(verified(small.where(F.col("part") < F.coalesce("own", "a")))))
    parts = smallest_reachable(found)
    for end in "ab":
        across = across.join(parts.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}")), end, "left")
    found = cut_lineage(found.union(verified(across.where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")))))
    texts.unpersist()
    components = smallest_reachable(found.union(copies)).withColumnRenamed("node", "row")
    grouped = prints.select("row", "id", "content", "n_shingles").join(components, "row", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "row"))
    named = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(named, "component").select(
        F.col("id").alias(key), "content", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    All columns are kept. Texts without words are no duplicates of each other
    and all stay. Rows that repeat id and text count as one.
    """
    groups = similar_groups(docs, key, text, **options)
    return pick_rows(docs, groups.where("kept").select(F.col(key).alias("id"), "content"), key, text)
