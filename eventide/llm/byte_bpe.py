"""Byte-level byte-pair encoding by ranks, and decoding.

Encoding by the book joins the adjacent pair of the lowest rank again and again.
The same tokens can be found from left to right: two tokens may stand side by side
only if joining their bytes by the book gives just these two, and a row of tokens in
which all neighbours fit is the encoding, as no join ever crosses a border between
them. So the encoder takes the longest token that fits the one before it and goes
back where nothing fits. Whether two tokens fit is worked out once and remembered.

Bytes are looked up as Latin-1 characters, one for each byte, in an automaton that
finds all tokens of a piece in one pass.
"""

from __future__ import annotations

import base64
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventide.llm.text import batches_of

# How texts are split before encoding: English endings, words, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_KEPT_PIECES = 600_000
_LONGEST_KEPT_PIECE = 64
_KEPT_PAIRS = 2_000_000
_NO_TOKEN = 1 << 32  # the rank of a join that is no token, above all others


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file of ranks: on each line a token in base64 and its id."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path} lacks single bytes, so it cannot encode every text")
    return ranks


class Encoder(dict):
    """Encodes texts. As a dict it holds the packed ids of the pieces met lately, up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        super().__init__()
        self.pieces = regex.compile(pattern).findall
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.labels = {rank: token for token, rank in self.ids.items()}
        self.ranks = ranks
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.fitting: dict[tuple[int | None, int], bool] = {}

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that the given one begins with, other than itself."""
        if token not in self.shorter:
            label = self.labels[token]
            starts = (self.ids.get(label[:n]) for n in range(len(label) - 1, 0, -1))
            self.shorter[token] = next((s for s in starts if s is not None), None)
        return self.shorter[token]

    def _joined(self, text: str) -> list[str]:
        """Join the pair of the lowest rank, the first of equals, until no pair is a token."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ids.get(a + b, _NO_TOKEN) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == _NO_TOKEN:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, last: int | None, token: int) -> bool:
        """Whether ``token`` can follow ``last``, or begin a piece if there is none."""
        pair = last, token
        known = self.fitting.get(pair)
        if known is None:
            labels = [self.labels[t] for t in pair if t is not None]
            if len(self.fitting) >= _KEPT_PAIRS:
                self.fitting.clear()
            known = self.fitting[pair] = self._joined("".join(labels)) == labels
        return known

    def _encode_piece(self, piece: str) -> list[int]:
        """The tokens of a piece given as Latin-1 characters. Each place has one encoding up to it,
        so a place from which nothing fits is not tried again, and the time is linear."""
        if piece in self.ids:
            return [self.ids[piece]]
        longest: list[int | None] = [None] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece):
            longest[end + 1 - len(self.labels[token])] = token
        path: list[int] = []
        at, dead, token = 0, set(), longest[0]
        while at < len(piece):
            last = path[-1] if path else None
            while token is not None and (at + len(self.labels[token]) in dead or not self._fits(last, token)):
                token = self._next_shorter(token)
            if token is not None:
                path.append(token)
                at += len(self.labels[token])
                token = longest[at]
            else:
                dead.add(at)
                token = path.pop()
                at -= len(self.labels[token])
                token = self._next_shorter(token)
        return path

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode_piece(piece.encode().decode("latin-1"))
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(piece) <= _LONGEST_KEPT_PIECE:
            if len(self) >= _KEPT_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pieces(text)))


_encoders: dict[tuple[int, str], Encoder] = {}


def _worker_encoder(ranks: dict[bytes, int], pattern: str) -> Encoder:
    """The encoder that this process keeps from task to task, with the pieces it has met."""
    name = id(ranks), pattern
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(ranks, pattern)
    return _encoders[name]


def encode(
    docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", pattern: str = PIECES
) -> DataFrame:
    """Encode every text: rows of (key, ids). Null counts as empty and gives no ids; no text is cut.

    Rows are encoded one by one, so repeated rows give repeated results, and an empty table an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # its size is set by the vocabulary file

    def run(batches):
        encoder = _worker_encoder(shared.value, pattern)
        for batch in batches:
            for part in batches_of(batch, "text", 4 << 20):
                packed = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` as id", f"`{text}` as text")
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", key)


def decode(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes of every row of ids: rows of (key, ids, decoded). Null ids give no bytes; an unknown id raises."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        tokens = np.full(max(shared.value.values()) + 1, None, object)
        tokens[list(shared.value.values())] = list(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            rows, ends = lists.values.to_numpy().view(np.uint32), lists.offsets.to_numpy()
            texts = [b"".join(tokens[rows[start:end]].tolist()) for start, end in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.selectExpr(f"`{key}` as id", f"`{ids}` as ids")
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded binary").withColumnsRenamed({"id": key, "ids": ids})
