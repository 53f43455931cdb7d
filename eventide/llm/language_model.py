"""Probabilities of texts under a small causal self-attention model on subword ids.

One attention layer reads the tokens before each place. Together with the latest
token it chooses weights for a set of distributions over the vocabulary, one of them the corpus's own counts of what
follows the latest token. Their weighted mean is the probability of the next
token, so no sum over the whole vocabulary is needed per token. Long texts are read in overlapping windows: every
window scores its second part once and sees the tokens before it as context.

The attention is trained by gradient steps in numpy, inside the tasks that hold the
texts. Every round takes its share of all texts, and every task starts from the same
parameters; their mean, formed in Spark, begins the next round. Together the rounds read every text once
and whole. Counts of neighbouring tokens and of words come from all training texts, so what
the model gathers grows with the corpus. While it learns, a text never counts among the
texts that predict it, so pairs that occur once are not taken for reliable.

Words lie between ASCII white space. Where a word goes on after a token that could end it, a joint is read as a
token of its own, so ``it's`` and ``it 's`` have different tokens; a word without tokens is a joint alone. A word
counted in training also has a probability of its own, averaged with the one that its tokens give by a
share that is learned.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bpe import Vocabulary, worker_encoder
from eventide.llm.text import Words, batches_of, hashed_words, word_hashes

CONTEXT = 16
SCORED = 32
_WIDTH = CONTEXT + SCORED


@dataclass
class Attention:
    """The model's parameters; rows of ``embed``, ``choice`` and ``words`` belong to tokens."""

    embed: np.ndarray  # (tokens, d)
    query: np.ndarray  # (d, d)
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # added to the attention by distance between places
    choice: np.ndarray  # (tokens, parts + 1): preference of the latest token for each distribution, pair counts last
    mix: np.ndarray  # (d, parts + 1): the same from the attention's result
    words: np.ndarray  # (tokens, parts): probability of each token in each distribution

    @classmethod
    def untrained(cls, tokens: int, d: int = 8, parts: int = 16, seed: int = 1) -> Attention:
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        return cls(
            small(tokens, d), small(d, d), small(d, d), small(d, d), np.zeros(_WIDTH, np.float32),
            np.zeros((tokens, parts + 1), np.float32), small(d, parts + 1), np.full((tokens, parts), 1 / tokens, np.float32),
        )

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = np.float32(1 / np.sqrt(self.query.shape[0]))
        values = np.pad(self.embed @ self.value, ((0, 0), (0, 1)), constant_values=1)
        return self.embed @ self.query * scale, self.embed @ self.key, values


@dataclass
class Pairs:
    """Probabilities of the next token given the latest, from counts of pairs.

    Counts are drawn towards how many different tokens the next one follows, the more so the more
    different tokens have followed the latest one: such a place is likely to bring a new pair.
    """

    keys: np.ndarray  # latest << 20 | next, sorted
    counts: np.ndarray
    totals: np.ndarray  # pairs that begin with each token
    drawn: np.ndarray  # weight of ``common`` after each token
    common: np.ndarray  # probability of each token in a new pair

    @classmethod
    def counted(cls, keys: np.ndarray, counts: np.ndarray, totals: np.ndarray, followed: np.ndarray, following: np.ndarray) -> Pairs:
        """From the most frequent pairs, how often each token begins a pair, and how many different ones it begins and ends."""
        order = np.argsort(keys)
        common = following + 0.1
        return cls(keys[order], counts[order].astype(np.float32), totals.astype(np.float32), (0.2 * followed + 1).astype(np.float32), (common / common.sum()).astype(np.float32))

    def probability(self, latest: np.ndarray, following: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities, and the counts behind them: 0 for a pair that is not among the most frequent.

        ``own`` occurrences of each pair are left out: 1 for the place itself, if its text has been counted.
        """
        found = np.zeros(latest.shape, np.float32)
        if len(self.keys):
            key = (latest.astype(np.int64) << 20 | following).ravel()
            order = np.argsort(key)  # neighbouring keys are found at neighbouring places, which is far quicker
            key = key[order]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found.ravel()[order] = np.where(self.keys[at] == key, self.counts[at], np.float32(0))
        own, drawn = np.float32(own), self.drawn[latest]
        others = np.maximum(found - own, 0)
        return (others + drawn * self.common[following]) / (np.maximum(self.totals[latest] - own, 0) + drawn), found


def pair_keys(text: np.ndarray, start: int, end: int) -> np.ndarray:
    whole = np.concatenate([[start], text, [end]]).astype(np.int64)
    return whole[:-1] << 20 | whole[1:]


_APART = np.arange(CONTEXT, _WIDTH)[:, None] - np.arange(_WIDTH)[None, :]  # (scored, seen)
_BEFORE = _APART >= 0
_APART = np.maximum(_APART, 0)


def windows(texts: list[np.ndarray], start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows: tokens seen (n, context + scored), next tokens (n, scored), text of each window.

    Places outside a text hold -1. Every token of a text, and its end, is a next token exactly once.
    """
    counts = np.array([len(t) // SCORED + 1 for t in texts])
    flat = np.full(int((counts * SCORED + _WIDTH).sum()), -1, np.int32)
    begins, at = [], 0
    for text, count in zip(texts, counts.tolist()):
        at += CONTEXT
        flat[at] = start
        flat[at + 1 : at + 1 + len(text)] = text
        flat[at + 1 + len(text)] = end
        begins.append(at + SCORED * np.arange(count))
        at += count * SCORED + SCORED
    begin = np.concatenate(begins)
    seen = flat[(begin - CONTEXT)[:, None] + np.arange(_WIDTH)]
    following = flat[begin[:, None] + 1 + np.arange(SCORED)]
    return seen, following, np.repeat(np.arange(len(texts)), counts)


def _forward(model: Attention, queries, keys, values, latest: np.ndarray, following: np.ndarray, paired: np.ndarray):
    """Attention, its sums, what it reads, the weights of the distributions, and their shares in the next token's probability.

    Attention, weights and shares are not divided by their sums. The last column of ``values``
    is 1, and places outside a text have values of 0 only, so they count for nothing.
    """
    attention = queries @ keys.transpose(0, 2, 1)
    np.exp(np.minimum(attention, np.float32(60), out=attention), out=attention)
    attention *= np.where(_BEFORE, np.exp(np.minimum(model.distance, 20))[_APART], np.float32(0))
    read = attention @ values
    total = read[:, :, -1:] + np.float32(1e-30)
    read = read[:, :, :-1] / total
    chosen = model.choice.take(latest, 0)
    chosen += read @ model.mix
    np.exp(np.clip(chosen, np.float32(-60), np.float32(60), out=chosen), out=chosen)
    joint = np.empty_like(chosen)
    joint[:, :, :-1] = model.words.take(following, 0)
    joint[:, :, -1] = paired
    joint *= chosen
    return attention, total, read, chosen, joint


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[-1], np.float32)


def probabilities(model: Attention, pairs: Pairs, tables, texts: list[np.ndarray], start: int, end: int, own: int = 0, step: int = 64):
    """Of all tokens of all texts in order, each text followed by its end: (probability, pair, by count).

    ``pair`` is -1 where the pair's count is part of the probability. Elsewhere
    every occurrence of the pair in training adds ``by count`` to the probability.
    ``own`` is 1 for texts of the training, which then do not count themselves.
    """
    seen, following, _ = windows(texts, start, end)
    latest = seen[:, CONTEXT:]
    found, by_count = np.zeros(following.shape), np.zeros(following.shape)
    paired, counts = pairs.probability(latest, following, own)
    pair = np.where(counts > 0, -1, latest.astype(np.int64) << 20 | following)
    for i in range(0, len(seen), step):
        x, y = seen[i : i + step], following[i : i + step]
        values = tables[2].take(x, 0)
        values *= (x >= 0)[:, :, None]
        _, _, _, chosen, joint = _forward(model, tables[0].take(x[:, CONTEXT:], 0), tables[1].take(x, 0), values, x[:, CONTEXT:], y, paired[i : i + step])
        weights = _row_sums(chosen)
        found[i : i + step] = _row_sums(joint) / weights
        by_count[i : i + step] = chosen[:, :, -1] / weights
    by_count /= (pairs.totals + pairs.drawn)[latest]
    real = following >= 0
    return found[real], pair[real], by_count[real]


def _spread(counts: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Distributions from expected counts, drawn towards the common one where there are few."""
    return ((counts + 20 * common[:, None]) / (counts.sum(0) + 20)).astype(np.float32)


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows from 0 up, and the sum of the values of each."""
    rows, values = rows.ravel(), values.reshape(-1, values.shape[-1])
    ordered = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    ordered = ordered[np.searchsorted(ordered, 0) :]
    order, ordered = ordered & 0xFFFFFFFF, ordered >> 32
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    return ordered[first], np.add.reduceat(values.take(order, 0), first)


_BY_TOKEN = ("embed", "choice")
_SHARED = ("query", "key", "value", "distance", "mix")


@dataclass
class Training:
    """What one round of training hands to the next."""

    model: Attention
    squares: dict[str, np.ndarray]  # sums of squared gradients of each parameter
    counts: np.ndarray  # (tokens, parts): expected counts behind ``model.words``
    steps: int = 0

    @classmethod
    def begun(cls, pairs: Pairs, tokens: int) -> Training:
        model = Attention.untrained(tokens)
        counts = (pairs.common[:, None] * np.random.default_rng(2).gamma(1.0, 1.0, model.words.shape) * 100).astype(np.float32)
        model.words = _spread(counts, pairs.common)
        return cls(model, {name: np.full(getattr(model, name).shape, 1e-3, np.float32) for name in _BY_TOKEN + _SHARED}, counts)

    def packed(self) -> np.ndarray:
        """Parameters and squares as one table: a row for each token, then rows for what all tokens share."""
        both = (vars(self.model), self.squares)
        by_token = np.hstack([part[name] for part in both for name in _BY_TOKEN])
        shared = np.concatenate([part[name].ravel() for part in both for name in _SHARED])
        return np.vstack([by_token, np.pad(shared, (0, -len(shared) % by_token.shape[1])).reshape(-1, by_token.shape[1])])

    def unpack(self, table: np.ndarray) -> None:
        tokens, column, at = len(self.counts), 0, 0
        shared = table[tokens:].ravel()
        for part in (vars(self.model), self.squares):
            for name in _BY_TOKEN:
                width = part[name].shape[1]
                part[name] = np.ascontiguousarray(table[:tokens, column : column + width], np.float32)
                column += width
            for name in _SHARED:
                part[name] = shared[at : at + part[name].size].reshape(part[name].shape).astype(np.float32)
                at += part[name].size

    def learn(self, pairs: Pairs, texts: list[np.ndarray], start: int, end: int, batch: int = 48) -> int:
        """One pass over all windows of the texts in random order; returns how many there are."""
        seen, following, _ = windows(texts, start, end)
        order = np.random.default_rng(len(seen)).permutation(len(seen))
        paired, _ = pairs.probability(seen[:, CONTEXT:], following, 1)
        for pick in np.array_split(order, -(-len(seen) // batch)):
            self._step(pairs, seen[pick], following[pick], paired[pick])
        self.model.words = _spread(self.counts, pairs.common)
        return len(seen)

    def _step(self, pairs: Pairs, x: np.ndarray, y: np.ndarray, paired: np.ndarray, rate: float = 0.3) -> None:
        model, scale = self.model, np.float32(1 / np.sqrt(self.model.query.shape[0]))
        latest, inside, known = x[:, CONTEXT:], (x >= 0)[:, :, None].astype(np.float32), (y >= 0).astype(np.float32)
        embedded = model.embed.take(x, 0) * inside
        queries, keys, values = embedded[:, CONTEXT:] @ (model.query * scale), embedded @ model.key, np.concatenate([embedded @ model.value, inside], 2)
        attention, total, read, chosen, joint = _forward(model, queries, keys, values, latest, y, paired)
        joint *= (known / _row_sums(joint))[:, :, None]
        chosen *= (known / _row_sums(chosen))[:, :, None]
        wrong = (chosen - joint) / np.float32(len(x))
        rows, expected = _sums(y, joint)
        self.counts[rows] += expected[:, :-1]
        d_read = wrong @ model.mix.T
        # With the column of ones in the values, one product gives the gradient less its mean under the attention.
        d_read = np.concatenate([d_read, -np.einsum("ijk,ijk->ij", d_read, read)[:, :, None]], 2) / total
        d_value = attention.transpose(0, 2, 1) @ d_read[:, :, :-1]
        d_score = d_read @ values.transpose(0, 2, 1)
        d_score *= attention
        d_query, d_key = d_score @ keys * scale, d_score.transpose(0, 2, 1) @ queries
        d_embed = d_key @ model.key.T + d_value @ model.value.T
        d_embed[:, CONTEXT:] += d_query @ model.query.T
        flat = lambda a: a.reshape(-1, a.shape[2])
        everything = slice(None)
        gradients = {
            "mix": (everything, flat(read).T @ flat(wrong)), "query": (everything, flat(embedded[:, CONTEXT:]).T @ flat(d_query)),
            "key": (everything, flat(embedded).T @ flat(d_key)), "value": (everything, flat(embedded).T @ flat(d_value)),
            "distance": (everything, np.bincount(_APART.ravel(), d_score.sum(0).ravel(), _WIDTH).astype(np.float32)),
            "embed": _sums(x, d_embed), "choice": _sums(latest, wrong),
        }
        for name, (rows, gradient) in gradients.items():
            squares = self.squares[name][rows] + gradient**2
            self.squares[name][rows] = squares
            getattr(model, name)[rows] -= rate * gradient / np.sqrt(squares)
        self.steps += 1
        if self.steps % 40 == 0:
            model.words = _spread(self.counts, pairs.common)


def train_attention(encoded: DataFrame, pairs: Pairs, tokens: int, start: int, end: int, rounds: int = 4) -> Attention:
    """Fit all parameters on the texts of all partitions.

    ``encoded`` has rows of (ids, turn); round ``r`` reads those with turn ``r``.
    A token's parameters become their mean over the tasks that changed them,
    weighted by how much text each task read.
    """
    context = encoded.sparkSession.sparkContext
    state, table = Training.begun(pairs, tokens), context.broadcast(pairs)
    width, parts = state.packed().shape[1], state.counts.shape[1]
    names = [f"c{i}" for i in range(width + parts)]

    for turn in range(rounds):
        shared = context.broadcast(state)

        def run(batches, shared=shared):
            own = copy.deepcopy(shared.value)  # the worker's next task starts from it too
            read = 0
            for batch in batches:
                for part in batches_of(batch, "ids", 1 << 20):
                    texts = [np.frombuffer(i, "<u4").astype(np.int32) for i in part.column("ids").to_pylist()]
                    read += own.learn(table.value, texts, start, end)
            if read:
                change = (own.packed() - shared.value.packed()) * np.float32(read)
                counted = np.pad(own.counts - shared.value.counts, ((0, len(change) - tokens), (0, 0)))
                change = np.hstack([change, counted])
                rows = np.flatnonzero(change.any(1))
                columns = [pa.array(np.ascontiguousarray(c)) for c in change[rows].T]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.full(len(rows), read)), *columns], ["row", "read", *names])

        changes = encoded.where(F.col("turn") == turn).select("ids").mapInArrow(run, "row long, read long, " + ", ".join(f"{n} float" for n in names))
        total = changes.groupBy("row").agg(F.count("*").alias("tasks"), F.sum("read").alias("read"), *[F.sum(n).alias(n) for n in names]).toArrow()
        shared.unpersist()
        if not len(total):
            continue
        rows, tasks, read = (total.column(n).to_numpy() for n in ("row", "tasks", "read"))
        change = np.column_stack([total.column(n).to_numpy() for n in names])
        moved = state.packed()
        moved[rows] += change[:, :width] / read[:, None]
        state.unpack(moved)
        of_token = rows < tokens
        state.counts *= 0.5
        state.counts[rows[of_token]] += change[of_token, width:] / tasks.max()
        state.model.words = _spread(state.counts, pairs.common)
    return state.model


@dataclass
class LanguageModel:
    """Everything that scoring a text needs; each part but the last has a fixed largest size."""

    attention: Attention
    pairs: Pairs
    words: np.ndarray  # hashes of the frequent words, sorted
    word_counts: np.ndarray
    total: int  # training tokens: words and ends of texts
    distinct: int
    ends: int
    start: int
    end: int
    pair_counts: DataFrame | None  # (pair, n) of all pairs
    word_weight: float = 0.5  # share of a word's own count in its probability

    def counted(self, hashes: np.ndarray) -> np.ndarray:
        """How often words occur in training: 0 for those that are not among the most frequent."""
        if not len(self.words):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.word_counts[at], 0)


class Speller:
    """Gives the tokens of texts word by word, with joints inside words, and keeps those of the words met lately."""

    def __init__(self, vocabulary: Vocabulary, joint: int):
        self.encoder, self.joint = worker_encoder(vocabulary), joint
        self.closes = np.zeros(max(*vocabulary.ids.values(), *vocabulary.special.values()) + 1, bool)
        self.closes[[i for label, i in vocabulary.ids.items() if label.endswith(vocabulary.word_end)]] = True
        self._forget()

    def _forget(self) -> None:
        # Hashes of the words met, sorted; where in ``ids`` the tokens of each begin, and how many they are.
        self.met, self.begins, self.sizes, self.ids = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def spell(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of a text, and how many belong to each of its words."""
        ids, sizes = self.encoder.encode_words(text or "")
        ends = np.cumsum(sizes)
        goes_on = self.closes[ids]
        goes_on[ends[sizes > 0] - 1] = False
        joints = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[goes_on], minlength=len(sizes)) + (sizes == 0)
        return np.insert(ids, np.concatenate([np.flatnonzero(goes_on) + 1, ends[sizes == 0]]), self.joint), sizes + joints


    def _meet(self, words: Words, new: np.ndarray) -> None:
        """Spell the words at these places, each once."""
        hashes, at = np.unique(words.hashes[new], return_index=True)
        at = new[at]
        labels = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        ids, sizes = self.spell(" ".join(labels))
        met = np.concatenate([self.met, hashes])
        order = np.argsort(met)
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])[order]
        self.met, self.sizes, self.ids = met[order], np.concatenate([self.sizes, sizes])[order], np.concatenate([self.ids, ids])

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.met, hashes), len(self.met) - 1)
        return at, np.flatnonzero(self.met[at] != hashes)

    def spell_all(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """The tokens of each text of a column, and how many belong to each of its words."""
        at, new = self._places(words.hashes)
        if len(new):
            if len(self.ids) > _KEPT_TOKENS:
                self._forget()
                new = np.arange(len(words.hashes))
            self._meet(words, new)
            at, _ = self._places(words.hashes)
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begins[at] - ends[:-1], sizes)]
        bounds = ends[words.first].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])], sizes


_KEPT_TOKENS = 4_000_000
_spellers: dict[int, Speller] = {}


def worker_speller(vocabulary: Vocabulary, joint: int) -> Speller:
    """The speller that this process keeps from task to task, with the words it has met."""
    if id(vocabulary) not in _spellers:
        _spellers.clear()
        _spellers[id(vocabulary)] = Speller(vocabulary, joint)
    return _spellers[id(vocabulary)]


def _word_counts(batches):
    for batch in batches:
        for part in batches_of(batch, "text"):
            words, counts = np.unique(word_hashes(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word, given by its hash, occurs in all texts."""
    return docs.select(F.col(text).alias("text")).mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``most`` of them; rows of nearly equal ``n`` stay or go together."""
    level = F.floor(F.log("n") * 100)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).toPandas().sort_values("level", ascending=False)
    levels = sizes["level"][sizes["rows"].cumsum() <= most]
    return counts.where(level >= (int(levels.min()) if len(levels) else 2**31))


def _learn_word_weight(docs: DataFrame, model: LanguageModel, vocabulary: Vocabulary, text: str) -> float:
    """The share of words' own counts under which texts of the training are likeliest, each left out of the counts."""
    shares = np.linspace(0.02, 0.98, 49)
    shared = docs.sparkSession.sparkContext.broadcast((replace(model, pair_counts=None), vocabulary))

    def run(batches):
        lm, words = shared.value
        speller, tables = worker_speller(words, lm.start), lm.attention.tables()
        likely = np.zeros(len(shares))
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                found_words = hashed_words(part.column("text"))
                ids, sizes = speller.spell_all(found_words)
                found, _, _ = probabilities(lm.attention, lm.pairs, tables, ids, lm.start, lm.end, own=1)
                # Ends of texts stand between the words of one text and the next.
                lengths = np.insert(sizes, found_words.first[1:], 1)
                sums, ends = np.concatenate([[0], np.cumsum(np.log10(found + 1e-30))]), np.cumsum(lengths)
                by_word = sums[ends] - sums[ends - lengths]
                own = np.insert(np.maximum(lm.counted(found_words.hashes) - 1, 0), found_words.first[1:], lm.ends - 1) / max(lm.total - 1, 1)
                alone = own == 0  # of these words the share only changes a common factor
                own, mixed = own[~alone].astype(np.float32), (10.0 ** by_word[~alone]).astype(np.float32)
                likely += by_word[alone].sum() + np.count_nonzero(alone) * np.log10(1 - shares)
                likely += [np.log10(np.float32(share) * own + np.float32(1 - share) * mixed).sum(dtype=np.float64) for share in shares]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(shares))), pa.array(likely)], ["share", "likely"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "share long, likely double")
    best = found.groupBy("share").agg(F.sum("likely").alias("likely")).where("likely < 0").orderBy(F.desc("likely"), "share").first()
    return float(shares[best["share"]]) if best else 0.5


def train(
    docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
    rounds: int = 4, most_pairs: int = 1_000_000, most_words: int = 500_000,
) -> LanguageModel:
    """Learn from texts and their word counts (see :func:`count_words`).

    Pairs are counted in all texts, and the attention learns from all of them,
    a part in each of the ``rounds``. All of them decide how much a word's own count weighs.
    The ``most_pairs`` most frequent pairs and the ``most_words`` most frequent
    words are at hand in every task, which bounds their size; the counts of
    all others are joined when texts are scored.
    """
    start, end = vocabulary.special["<|startoftext|>"], vocabulary.special["<|endoftext|>"]
    tokens = max(end, start, *vocabulary.ids.values()) + 1
    n_docs = docs.count()
    total, distinct = (int(v or 0) for v in counts.agg(F.sum("n"), F.count("*")).first())
    frequent = _most_frequent(counts, most_words).toPandas().sort_values("word", key=lambda w: w.astype("uint64"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches):
        speller = worker_speller(shared.value, start)
        for batch in batches:
            for part in batches_of(batch, "text"):
                ids = pa.array([i.astype("<u4").tobytes() for i in speller.spell_all(hashed_words(part.column("text")))[0]], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, part.column("turn")], ["ids", "turn"])

    def pairs(batches):
        for batch in batches:
            for part in batches_of(batch, "ids"):
                keys = [pair_keys(np.frombuffer(i, "<u4"), start, end) for i in part.column("ids").to_pylist()]
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["pair", "n"])

    turn = F.pmod(F.xxhash64(key, text), F.lit(rounds)).alias("turn")
    texts = docs.select(F.col(text).alias("text"), turn).mapInArrow(encoded, "ids binary, turn long").persist(StorageLevel.DISK_ONLY)
    paired = texts.select("ids").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).persist(StorageLevel.DISK_ONLY)

    def by_token(token):
        found = paired.groupBy(token.alias("token")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
        return [np.bincount(found.column("token").to_numpy(), found.column(c).to_numpy(), tokens) for c in ("n", "kinds")]

    most = _most_frequent(paired, most_pairs).toArrow()
    table = Pairs.counted(
        most.column("pair").to_numpy(), most.column("n").to_numpy(),
        *by_token(F.shiftright("pair", 20)), by_token(F.col("pair").bitwiseAND(F.lit(0xFFFFF)))[1],
    )
    attention = train_attention(texts, table, tokens, start, end, rounds)
    texts.unpersist()
    model = LanguageModel(
        attention, table, frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.float64),
        total + n_docs, distinct + (n_docs > 0), n_docs, start, end, paired,
    )
    return replace(model, word_weight=_learn_word_weight(docs, model, vocabulary, text))


# What a row of a text's parts stands for: the text with all that is scored at
# once, a word to look up, a word with a known count, a pair to look up.
_TEXT, _WORD, _COUNTED, _PAIR = range(4)


def score(
    docs: DataFrame, counts: DataFrame, model: LanguageModel, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Log10 probabilities of every text: (key, n_tokens, n_known, base_score, score), one row per input row.

    ``n_tokens`` counts words and the end. ``base_score`` is what the words'
    counts alone give, with 0.1 added to each count; ``n_known`` how many tokens
    were counted in training. Null counts as an empty text, of which only the end is scored.

    Words whose own count and pairs are all at hand are scored at once. The
    others go through a join with all counts, a row for the word and one for each
    pair that is looked up.
    """
    shared = docs.sparkSession.sparkContext.broadcast((replace(model, pair_counts=None), vocabulary))  # of bounded size, see train()
    floor, word_weight = 0.1 * (model.distinct + 1) + model.total, model.word_weight

    def run(batches):
        lm, words = shared.value
        speller, tables = worker_speller(words, lm.start), lm.attention.tables()
        for batch in batches:
            for part in batches_of(batch, "text", 1 << 20):
                found_words = hashed_words(part.column("text"))
                hashes, first = found_words.hashes, found_words.first
                known = lm.counted(hashes)
                ids, sizes = speller.spell_all(found_words)
                found, pair, by_count = probabilities(lm.attention, lm.pairs, tables, ids, lm.start, lm.end)
                # Ends of texts stand between the words of one text and the next.
                lengths = np.insert(sizes, first[1:], 1)
                ends, word_of = np.cumsum(lengths), np.repeat(np.arange(len(lengths)), lengths)
                asked = np.flatnonzero(pair >= 0)
                logs = np.log10(found + 1e-30)
                logs[asked] = 0
                sums = np.concatenate([[0], np.cumsum(logs)])
                by_word = sums[ends] - sums[ends - lengths]
                own = np.insert(known, first[1:], lm.ends)
                names = np.insert(hashes.view(np.int64), first[1:], 0)
                is_word = np.insert(np.ones(len(known), bool), first[1:], False)
                text_of = np.repeat(np.arange(len(part)), np.diff(first) + 1)
                unknown = is_word & (own == 0)
                later = unknown.copy()
                later[word_of[asked]] = True
                with np.errstate(divide="ignore"):
                    both = np.where(own > 0, np.log10(word_weight * own / max(lm.total, 1) + (1 - word_weight) * 10.0**by_word), np.log10(1 - word_weight) + by_word)
                base = np.where(unknown, 0, np.log10((own + 0.1) / floor))
                per_text = lambda values: np.bincount(text_of, values, len(part))
                words_later, rows = np.flatnonzero(later), part.column("row").to_numpy()
                text = np.concatenate([np.arange(len(part)), text_of[words_later], text_of[word_of[asked]]])
                nothing = np.zeros(len(text) - len(part))
                place = np.concatenate([np.full(len(part), -1), words_later, word_of[asked]])
                kind = np.concatenate([np.full(len(part), _TEXT), np.where(unknown[words_later], _WORD, _COUNTED), np.full(len(asked), _PAIR)])
                columns = {
                    "row": rows[text], "id": part.column("id").take(pa.array(text, mask=kind != _TEXT)), "place": place, "kind": kind,
                    # Rows that look nothing up have a key only to spread them.
                    "key": np.concatenate([rows, np.where(unknown, names, rows[text_of] + np.arange(len(own)))[words_later], pair[asked]]),
                    "n_tokens": np.concatenate([np.diff(first) + 1, nothing]).astype(np.int64),
                    "n_known": np.concatenate([per_text(own > 0), nothing]).astype(np.int64),
                    "x": np.concatenate([per_text(base), by_word[words_later], found[asked]]),
                    "y": np.concatenate([per_text(np.where(later, 0, both)), own[words_later], by_count[asked]]),
                }
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    id_kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    parts = rows.mapInArrow(run, f"row long, id {id_kind}, place long, kind long, key long, n_tokens long, n_known long, x double, y double")
    all_counts = counts.select(F.lit(_WORD).cast("long").alias("kind"), F.col("word").alias("key"), "n").union(
        model.pair_counts.select(F.lit(_PAIR).cast("long"), "pair", "n")
    )
    n, x, y = F.coalesce("n", F.lit(0)), F.col("x"), F.col("y")
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    places = parts.join(all_counts, ["kind", "key"], "left").groupBy("row", "place").agg(
        F.max("id").alias("id"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.coalesce(of(_WORD, (n > 0).cast("int")), F.lit(0))).alias("n_known"),
        F.sum(of(_TEXT, x).when(F.col("kind") == _WORD, F.log10((n + 0.1) / floor)).otherwise(0)).alias("base_score"),
        F.sum(of(_TEXT, y)).alias("score"), F.sum(of(_WORD, n.cast("double")).when(F.col("kind") == _COUNTED, y)).alias("own"),
        F.sum(of(_PAIR, F.log10(x + y * n + 1e-30)).when(F.col("kind") != _TEXT, x)).alias("by_word"),
    )
    mixed = F.log10(F.lit(word_weight) * F.col("own") / max(model.total, 1) + F.lit(1 - word_weight) * F.pow(F.lit(10.0), "by_word"))
    of_word = F.when(F.col("own") > 0, mixed).otherwise(F.log10(F.lit(1 - word_weight)) + F.col("by_word"))
    return places.groupBy("row").agg(
        F.max("id").alias(key), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base_score").alias("base_score"), F.sum(F.coalesce("score", of_word)).alias("score"),
    ).drop("row")
