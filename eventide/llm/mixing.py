"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``j`` takes the point ``j * golden ratio``
modulo 1; the cumulative shares of the sources turn the point into a source, so
every stretch of the mix holds the sources in nearly their target proportions.
The documents of a source, shuffled, lie end to end and are cut into blocks of
equally many words; the r-th slot of a source takes its r-th block, going
through the documents again when the target exceeds the source's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
_CELLS = 4096
_GROUP = 1 << 16


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """How many words the mix takes of each source: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn and share
    ``total`` times all words. A target stops at ``most_repeats`` times the
    source's size; the excess goes to the others by weight until none is above
    its limit. Expects rows of (source, size). The result has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limits = sources.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("limit"))
    # Taken in order of limit per weight, the sources before some point are at
    # their limit and those after it share the rest evenly by weight. The right
    # level is the highest one that leaves its own source within its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * total - full_before) / weight_left
    levels = limits.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    shared = levels.withColumn("level", F.max(fits).over(everything))
    return shared.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def slot_schedule(blocks: DataFrame) -> DataFrame:
    """The order in which sources take turns: rows of (source, block, slot), block counting from 0.

    ``blocks`` has rows of (source, n_blocks) with bounded width, one per source.
    """
    spark = blocks.sparkSession
    slots = int(blocks.agg(F.sum("n_blocks")).first()[0] or 0)
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = blocks.where("n_blocks > 0").withColumn("upper", F.sum("n_blocks").over(upto) / F.lit(max(slots, 1)))
    shares = shares.withColumn("lower", F.col("upper") - F.col("n_blocks") / F.lit(max(slots, 1)))
    # Shares meet points through small cells of the unit interval: an equality
    # join, in which a slot sees only the few sources of its cell.
    last_cell = F.least(F.floor(F.col("upper") * _CELLS), F.lit(_CELLS - 1))
    cells = shares.select(
        "source", "lower", "upper", F.explode(F.sequence(F.floor(F.col("lower") * _CELLS), last_cell)).alias("cell")
    )
    point = F.pmod(F.pmod("id", F.lit(1 << 31)) * F.lit(2654435769), F.lit(1 << 32)) / F.lit(float(1 << 32))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    taken = points.join(cells, "cell").where("point >= lower and point < upper").select("slot", "source")
    # Ranks are counted inside groups of neighbouring slots and moved on by the
    # total of the groups before, so no task holds all slots of a source.
    taken = taken.withColumn("group", F.floor(F.col("slot") / _GROUP))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = taken.groupBy("source", "group").agg(F.count("*").alias("n"))
    starts = starts.select(F.col("source").alias("s"), F.col("group").alias("g"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("source", "group").orderBy("slot")) - 1
    ranked = taken.withColumn("inside", inside)
    return ranked.join(starts, ranked["source"].eqNullSafe(starts["s"]) & (ranked["group"] == starts["g"])).select(
        "source", (F.col("start") + F.col("inside")).alias("block"), "slot"
    )


def _shuffled_offsets(rows: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Where each row begins when the rows of its source lie end to end in random but repeatable order."""
    ranges = max(1, n_rows // _GROUP)
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "id", "size", "content"))
    rows = rows.withColumn("range", F.floor(F.shiftrightunsigned("order", 33) * ranges / F.lit(float(1 << 31))))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "range").agg(F.sum("size").alias("n"))
    starts = starts.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("source", "range").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    return inside.join(starts, inside["source"].eqNullSafe(starts["s"]) & (inside["range"] == starts["r"])).select(
        *rows.columns, (F.col("start") + F.col("inside")).alias("begin")
    )


def mix_pieces(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most_repeats: float = 2.0,
    block_words: int = 1024, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the documents it draws on.

    Pieces: (row, slot, words), where the mix reads slots in order; a document
    longer than a block gives several pieces. Blocks beyond a source's last
    slot (a few, by rounding) come at the end, with a null slot. Documents:
    (row, id, content, source, size, source_size, target), one per input row.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("content"),
            F.col(source).alias("source"), words.alias("size"),
        )
    )
    targets = cut_lineage(source_targets(rows, weights, total, most_repeats))
    names = targets.select(F.col("source").alias("s"), "source_size", "target")
    documents = rows.join(names, rows["source"].eqNullSafe(names["s"])).drop("s")
    placed = _shuffled_offsets(documents.where("size > 0"), rows.count(), seed)
    words_wanted = F.round("target").cast("bigint")
    passes = F.explode(F.sequence(F.lit(0), F.lit(int(-(-most_repeats // 1)) - 1))).alias("pass")
    spans = placed.select("row", "source", "size", "begin", "source_size", words_wanted.alias("wanted"), passes)
    spans = spans.select(
        "row", "source", (F.col("begin") + F.col("pass") * F.col("source_size")).alias("begin"), "size", "wanted"
    ).withColumn("end", F.least(F.col("begin") + F.col("size"), "wanted")).where("begin < end")
    block = F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
    parts = spans.select("row", "source", "begin", "end", block.alias("block")).select(
        "row", "source", "block",
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)).alias("words"),
    )
    schedule = slot_schedule(targets.select("source", F.ceil(F.round("target") / block_words).alias("n_blocks")))
    schedule = schedule.select(F.col("source").alias("s"), F.col("block").alias("b"), "slot")
    pieces = parts.join(schedule, parts["source"].eqNullSafe(schedule["s"]) & (parts["block"] == schedule["b"]), "left")
    return pieces.select("row", "slot", "words"), documents


def mixed_words(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """How many words the mix takes of each document, one output row per input row.

    Columns: the id, ``size`` (words; null text has none), ``source_size``,
    ``target`` of its source, ``taken`` (words taken, repeats counted, never
    more than ``most_repeats`` times the size) and ``content``, a hash of the
    text. Documents without words are listed with 0. Options as in :func:`mix_pieces`.
    """
    pieces, documents = mix_pieces(docs, key, **options)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        F.col("id").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "source", "content"
    )


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The documents of the mix, each as often as the mix goes through it; all columns kept.

    A document that the mix only begins counts as a whole one. Documents
    without words give nothing and are left out. Input rows that repeat id,
    source and text all get the largest number of copies among them.
    """
    taken = mixed_words(docs, key, text=text, source=source, **options).where("taken > 0")
    copies = taken.groupBy(F.col(key).alias("_id"), F.col("source").alias("_source"), F.col("content").alias("_content")).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies")
    )
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    chosen = row.join(
        copies,
        row[f"_row.{key}"].eqNullSafe(copies["_id"]) & row[f"_row.{source}"].eqNullSafe(copies["_source"])
        & (F.xxhash64(f"_row.{text}") == copies["_content"]),
    )
    return chosen.select(F.explode(F.array_repeat("_row", F.col("_copies"))).alias("_row")).select("_row.*")
