"""Texts rearranged for fill-in-the-middle training, and put back in order.

A text is a row of units: a run of ASCII letters is one unit, every other
character is a unit of its own. Two units are chosen as cuts, so that a word is
never cut in two, and the parts are written behind marks: prefix, suffix, middle
or suffix, prefix, middle.

Units are counted on the UTF-8 bytes, eight at a time: each 64-bit word gets a bit
for every byte that ends a unit, by plain arithmetic on the whole word. The number
of units before a place is then a sum of bit counts, and the place of a unit is a
search in these sums and a look into one word.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from eventide.llm.text import batches_of, column_bytes

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_ONE, _EIGHT = np.uint64(1), np.uint64(8)


def _with_next_byte(marks: np.ndarray) -> np.ndarray:
    """The marks of each byte's right neighbour; the last byte has none."""
    out = marks >> _EIGHT
    out[:-1] |= marks[1:] << np.uint64(56)
    return out


class Units:
    """Where the units of several texts end. The texts lie end to end in ``data``; text ``i`` starts at ``offsets[i]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = np.zeros(len(data) // 8 + 1, "<u8")
        words.view(np.uint8)[: len(data)] = data
        small = (words | _EACH * np.uint64(0x20)) & ~_TOP
        letters = (small + _EACH * np.uint64(0x80 - ord("a"))) & ~(small + _EACH * np.uint64(0x7F - ord("z"))) & ~words & _TOP
        inside = words & ~(words << _ONE) & _TOP  # the second and later bytes of a character
        ends = _TOP & ~_with_next_byte(inside) & ~(letters & _with_next_byte(letters))
        marks = ends.view(np.uint8)
        marks[len(data) :] = 0
        marks[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = 0x80  # a text's last unit ends with the text
        self.ends = ends
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(ends), out=self.before[1:])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each of these bytes."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.ends[word] & ((_ONE << byte * _EIGHT) - _ONE))

    def end(self, numbers: np.ndarray) -> np.ndarray:
        """The byte after the unit with each of these numbers, counted from 1 over all texts."""
        word = np.searchsorted(self.before, numbers) - 1
        wanted = (numbers - self.before[word]).astype(np.uint64)
        so_far = (self.ends[word] >> np.uint64(7)) * _EACH  # byte i: units that end in bytes 0 to i
        reached = ((so_far | _TOP) - wanted * _EACH) & _TOP
        return word * 8 + 9 - np.bitwise_count(reached)


def _cuts(texts: pa.Array, draws: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the bytes after which its prefix and its middle end."""
    data, offsets = column_bytes(texts)
    units = Units(data, offsets)
    before = units.count(offsets)
    n = np.diff(before)
    cuts = np.sort([draw % (n + 1) for draw in draws], axis=0)
    places = [np.where(cut > 0, units.end(np.maximum(before[:-1] + cut, 1)) - offsets[:-1], 0) if len(data) else cut for cut in cuts]
    return n, *places


@F.arrow_udf(StructType().add("n", LongType()).add("prefix_end", IntegerType()).add("middle_end", IntegerType()))
def _cut_places(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    table = pa.RecordBatch.from_arrays([text, first, second], ["text", "first", "second"])
    parts = [
        _cuts(part.column("text"), [part.column(c).to_numpy() for c in ("first", "second")]) for part in batches_of(table, "text")
    ]
    n, prefix, middle = (np.concatenate(c) for c in zip(*parts)) if parts else np.zeros((3, 0), np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(prefix.astype(np.int32)), pa.array(middle.astype(np.int32))],
        ["n", "prefix_end", "middle_end"],
    )


def rearrange(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20,
    marks: Sequence[str] = MARKS,
) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``suffix_first`` percent of these with the suffix before the prefix.

    Returns one row per row of ``docs``: the key, ``n`` units, ``form`` (``plain``,
    ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain), and
    ``output``. Empty and null texts, and texts that hold a mark, stay plain (null
    becomes empty). Cuts and form follow from ``seed`` and the key alone: repeated
    rows give equal results, and null keys count as one key. Texts stay in the JVM; the
    Python workers see them once and return three numbers each.
    """
    first_letters = [mark[:1] for mark in marks]
    if any(not mark or any(letter in mark[1:] for letter in first_letters) for mark in marks) or len(set(marks)) < 3:
        raise ValueError("marks must differ, and none may hold the first letter of a mark again")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), digest.alias("digest"))
    h1, h2, h3, h4 = (F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    held = [F.contains("text", F.lit(mark)) for mark in marks]
    plain = (F.col("text") == "") | held[0] | held[1] | held[2] | (h3 % 100 >= percent)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    placed = rows.select("key", "text", form.alias("form"), _cut_places("text", h1, h2).alias("cut"))
    data = F.col("text").cast("binary")
    prefix_end, middle_end = F.col("cut.prefix_end"), F.col("cut.middle_end")
    parts = placed.select(
        "key", "text", "form", "cut.n",
        F.substring(data, F.lit(1), prefix_end).cast("string").alias("prefix"),
        F.substring(data, prefix_end + 1, middle_end - prefix_end).cast("string").alias("middle"),
        F.substring(data, middle_end + 1, F.length(data)).cast("string").alias("suffix"),
    )
    before_prefix, before_suffix, before_middle = map(F.lit, marks)
    prefix, suffix = F.concat(before_prefix, "prefix"), F.concat(before_suffix, "suffix")
    middle = F.concat(before_middle, "middle")
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    changed = F.col("form") != "plain"
    return parts.select(
        F.col("key").alias(key), "n", "form",
        F.when(changed, F.char_length("prefix").cast("bigint")).alias("prefix_chars"),
        F.when(changed, F.char_length("middle").cast("bigint")).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    one, two, three = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(one, three, two)).when(form == "spm", F.concat(two, three, one)).otherwise(output)
