"""Byte-pair encoding and decoding with a deterministic tokenization automaton.

The automaton reads tokens: after a token, its state says which tokens may
follow in a correct encoding. It starts with one state that allows every base
symbol, and each merge ``a b -> c`` in turn inserts a gadget: ``a`` now leads to
a copy of its state without the arc for ``b``, ``c`` leads where ``b`` led, and
every state with an arc for ``a`` gains one for ``c``. Every word then has
exactly one path, which is its encoding; decoding emits the labels of the arcs.

A full table would have billions of arcs, so the gadgets are stored by the two
tokens they keep apart, and each arc that texts use is worked out from them once.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventide.llm.text import batches_of

_ASCII_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
_KEPT_WORDS = 200_000
_LONGEST_KEPT_WORD = 64


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says: token ids, merges in order, word end mark, split pattern, special tokens."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    pattern: str
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a word-level BPE file in the JSON format of the ``tokenizers`` library.

    The file must normalise by NFC, white space and lower case, split by one
    pattern and map bytes to characters, as word vocabularies of this kind do;
    any other set-up raises an error.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
    split, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
    if steps != ["NFC", "Replace", "Lowercase"] or to_bytes["type"] != "ByteLevel" or spec["decoder"]:
        raise ValueError(f"{path} needs text processing that is not supported")
    model = spec["model"]
    return Vocabulary(
        model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "",
        split["pattern"]["Regex"], {t["content"]: t["id"] for t in spec["added_tokens"]},
    )


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Automaton:
    """Encodes single words; see the module's description."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.word_end = vocabulary.ids, vocabulary.word_end
        self.longest: dict[str, int] = {}  # of the tokens that begin with these two characters
        for label in self.ids:
            label = label.removesuffix(self.word_end)
            self.longest[label[:2]] = max(self.longest.get(label[:2], 1), len(label))
        size = max(self.ids.values()) + 1
        # Of each token made by a merge: the merge, and the two tokens joined.
        self.made, self.first, self.second = [-1] * size, [-1] * size, [-1] * size
        self.reached = [True] * size
        self.gadgets: dict[int, int] = {}
        self.table: dict[int, bool] = {}
        for merge, (a, b) in enumerate(vocabulary.merges):
            first, second, both = self.ids[a], self.ids[b], self.ids[a + b]
            self.reached[both] = self.reached[first] and self.reached[second] and self._allows(first, second)
            self.made[both], self.first[both], self.second[both] = merge, first, second
            if self.reached[both]:
                self.gadgets[first << 20 | second] = merge

    def _allows(self, last: int, token: int) -> bool:
        """Whether the state after ``last`` has an arc for ``token``.

        ``last`` took over the state of its second part when it was made, with
        the gadgets of that time; ``token`` got its arcs from its first part at
        the time it was made. So a gadget between two such parts counts if it
        is older than both of these steps.
        """
        taken_over = len(self.made)
        while last >= 0:
            part, arcs_from = token, len(self.made)
            while part >= 0:
                gadget = self.gadgets.get(last << 20 | part)
                if gadget is not None and gadget < taken_over and gadget <= arcs_from:
                    return False
                part, arcs_from = self.first[part], self.made[part]
            last, taken_over = self.second[last], self.made[last]
        return True

    def follows(self, last: int, token: int) -> bool:
        arc = last << 20 | token
        known = self.table.get(arc)
        if known is None:
            known = self.table[arc] = self.reached[token] and self._allows(last, token)
        return known

    def encode(self, word: str) -> list[int]:
        """The tokens on the word's path. Longer arcs are tried first; a place from
        which no path leads on is not visited twice, so the time is linear."""
        n, at, path, lengths, dead = len(word), 0, [], [], set()
        longest = self.longest
        length = min(n, longest.get(word[:2], 1))
        while at < n:
            while length:
                end = at + length
                if end not in dead:
                    token = self.ids.get(word[at:end] if end < n else word[at:] + self.word_end)
                    if token is not None and (self.follows(path[-1], token) if path else self.reached[token]):
                        break
                length -= 1
            if length:
                path.append(token)
                lengths.append(length)
                at += length
                length = min(n - at, longest.get(word[at : at + 2], 1))
            else:
                dead.add(at)
                path.pop()
                length = lengths.pop()
                at -= length
                length -= 1
        return path


class Merges:
    """Encodes many short words at once: in every step each word joins its leftmost pair of the earliest merge."""

    def __init__(self, vocabulary: Vocabulary):
        ids, end = vocabulary.ids, vocabulary.word_end
        characters = _byte_characters()
        self.inner = np.array([ids[characters[b]] for b in range(256)])
        self.last = np.array([ids[characters[b] + end] for b in range(256)])
        pairs = np.array([(ids[a] << 20 | ids[b], ids[a + b]) for a, b in vocabulary.merges], np.int64).reshape(-1, 2)
        self.order = np.argsort(pairs[:, 0])
        self.pairs, self.joined = pairs[self.order].T

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in order, and the word of each token."""
        lengths, data = np.array([len(w) for w in words], np.int64), np.frombuffer(b"".join(words), np.uint8)
        tokens, word = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        tokens[ends] = self.last[data[ends]]
        whole, never = [], 1 << 62
        while len(tokens):
            pair = tokens << 20
            pair[:-1] |= tokens[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joins = self.pairs[at] == pair
            joins[:-1] &= word[1:] == word[:-1]
            joins[-1] = False
            rank = np.where(joins, self.order[at] << 32 | np.arange(len(tokens)), never)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            stays = np.repeat(best < never, np.diff(first, append=len(tokens)))
            whole.append((tokens[~stays], word[~stays]))
            left = best[best < never] & 0xFFFFFFFF
            tokens[left] = self.joined[at[left]]
            stays[left + 1] = False
            tokens, word = tokens[stays], word[stays]
        if not whole:
            return tokens, word
        tokens, word = (np.concatenate(part) for part in zip(*whole))
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]


class Encoder(dict):
    """Encodes texts. As a dict it holds the packed ids of the words met lately, up to a fixed number."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.automaton, self.merges = Automaton(vocabulary), Merges(vocabulary)
        self.characters = str.maketrans(_byte_characters())
        self.words = regex.compile(vocabulary.pattern).findall
        self.chunks = regex.compile(r"\S+").findall
        self.special = vocabulary.special
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        tokens = vocabulary.ids | vocabulary.special
        self.labels = np.full(max(tokens.values()) + 1, None, object)
        self.labels[list(tokens.values())] = list(tokens)

    def _path(self, word: str) -> list[int]:
        return self.automaton.encode(word.encode().decode("latin-1").translate(self.characters))

    def __missing__(self, chunk: str) -> bytes:
        ids = []
        for word in self.words(chunk):
            ids += self._path(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= _LONGEST_KEPT_WORD:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[chunk] = packed
        return packed

    def _encode_plain(self, text: str) -> bytes:
        # Lower case is taken letter by letter, so a capital sigma does not depend on its place in the word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # Words never cross white space. The four separators that only Python takes for white space stay in.
        chunks = text.split() if not any(c in text for c in "\x1c\x1d\x1e\x1f") else self.chunks(text)
        return b"".join(map(self.__getitem__, chunks))

    def encode_words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words between ASCII white space, and how many belong to each.

        Special tokens have no meaning here, and no word is kept. Long words
        take the automaton's path, whose time does not grow with the square of their length.
        """
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts = [self.words(chunk) for chunk in _ASCII_WORDS(text)]
        chunk_of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        words = [word.encode() for part in parts for word in part]
        ids, word_of = self.merges.encode([w if len(w) <= _LONGEST_KEPT_WORD else b"" for w in words])
        for at, word in enumerate(words):
            if len(word) > _LONGEST_KEPT_WORD:
                path, place = self._path(word.decode()), np.searchsorted(word_of, at)
                ids, word_of = np.insert(ids, place, path), np.insert(word_of, place, [at] * len(path))
        return ids.astype(np.int32), np.bincount(chunk_of[word_of], minlength=len(parts))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers. Special tokens' strings take their own ids."""
        if self.parts is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self._encode_plain(part)
            for part in self.parts(text)
        )

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, separated by spaces, as vocabularies without a decoder are read back."""
        return " ".join(self.labels[np.frombuffer(ids, "<u4")].tolist())


_encoders: dict[int, Encoder] = {}


def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder that this process keeps from task to task, with the words it has met."""
    if id(vocabulary) not in _encoders:
        _encoders.clear()
        _encoders[id(vocabulary)] = Encoder(vocabulary)
    return _encoders[id(vocabulary)]


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again: rows of (key, n_tokens, ids, decoded).

    ``ids`` holds little-endian unsigned 32-bit integers. Null counts as empty
    and gives no tokens; texts of any length are encoded whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary, its size set by its file

    def run(batches):
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for part in batches_of(batch, "text", 4 << 20):
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.string())],
                    ["id", "n_tokens", "ids", "decoded"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` as id", f"`{text}` as text")
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded string").withColumnRenamed("id", key)
