"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the words of a clause as symbols and rewrite them: an
intent followed by a harmful verb becomes a threat, insults and threats after a
negation are denied, those after a verb of saying are reported, and those that
meet a target are aimed. Composed into one table, they turn every clause that
holds an insult or harmful verb into counts of these readings; a logistic model
over the counts gives the score of the text.

The insults themselves are learned: word stems that occur in labelled toxic
texts far more often than chance allows. The arc that reads an insult carries the weight of its stem, which says how
much likelier the stem is in toxic texts; a reading counts as much as the arcs behind it weigh.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import LOWER, batches_of, column_bytes, mix, prefix_sums, span_hashes, words

# Words that steer the grammar. Further insults come from the labelled texts.
INSULTS = "idiot moron stupid scum loser pathetic worthless disgusting"
HARM = "kill hurt destroy beat smash shoot stab strangle"
INTENT = "will gonna going shall should must"
TARGETS = "you your yours yourself he she they them him her"
NEGATIONS = "not never no nobody isn aren don doesn didn won"
SAYING = "said says called calls wrote writes claimed quoted alleged"
READINGS = ("insult", "threat", "denied", "reported", "aimed")

_STEM_BYTES = (4, 5, 6, 8)
_PART_BYTES = 1 << 19  # of text at a time; a worker holds some 50 times as much for it
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".,;:!?\n()")] = True


def _hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(prefix_sums(data), np.array([0]), np.array([len(data)]))[0])


@dataclass(frozen=True)
class Transducer:
    """Deterministic and complete: ``arcs[state][symbol] = (next state, output symbol)``; begins in state 0."""

    arcs: tuple[dict[str, tuple[int, str]], ...]

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this transducer writes."""
        states = {pair: i for i, pair in enumerate(product(range(len(self.arcs)), range(len(other.arcs))))}
        arcs = []
        for mine, theirs in states:
            row = {}
            for symbol, (after, written) in self.arcs[mine].items():
                after_other, out = other.arcs[theirs].get(written, (theirs, written))
                row[symbol] = (states[after, after_other], out)
            arcs.append(row)
        return Transducer(tuple(arcs))


def _rewriter(trigger: str, scope: int, rewrite: dict[str, str]) -> Transducer:
    """Rewrites symbols that follow ``trigger`` within ``scope`` words."""
    symbols = ("other", "insult", "harm", "intent", "target", "not", "say", *READINGS)
    arcs = []
    for left in range(scope + 1):
        row = {s: (max(left - 1, 0), rewrite.get(s, s) if left else s) for s in symbols}
        arcs.append(row | {trigger: (scope, "other")})
    return Transducer(tuple(arcs))


def grammar() -> Transducer:
    """The composed table: threats, then negation, reported speech and targets."""
    threat = _rewriter("intent", 4, {"harm": "threat"})
    negation = _rewriter("not", 3, {"insult": "denied", "threat": "denied"})
    reported = _rewriter("say", 8, {"insult": "reported", "threat": "reported"})
    aimed = _rewriter("target", 6, {"insult": "aimed", "threat": "aimed"})
    return threat.then(negation).then(reported).then(aimed)


class ClauseScorer:
    """Adds up the weights of the readings of all clauses of a batch of texts.

    Built-in insults without a learned weight, and threats, weigh 1.
    """

    def __init__(self, insult_stems: np.ndarray, stem_weights: np.ndarray):
        built_in = np.array([_hash(w) for w in INSULTS.split()], np.uint64)
        self.stems, first = np.unique(np.concatenate([insult_stems.astype(np.uint64), built_in]), return_index=True)
        self.stem_weights = np.concatenate([stem_weights, np.ones(len(built_in))])[first]
        lists = {"harm": HARM, "intent": INTENT, "target": TARGETS, "not": NEGATIONS, "say": SAYING}
        self.symbols = {_hash(w): symbol for symbol, text in lists.items() for w in text.split()}
        self.harm = np.array([h for h, s in self.symbols.items() if s == "harm"], np.uint64)
        self.arcs = grammar().arcs

    def _insults(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The weight of each word's heaviest stem, 0 for words that are no insults."""
        found = self._weights(whole)
        for n in _STEM_BYTES:
            longer = np.flatnonzero(ends - starts > n)
            found[longer] = np.maximum(found[longer], self._weights(span_hashes(sums, starts[longer], starts[longer] + n)))
        return found

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.stems, hashes), len(self.stems) - 1)
        return np.where(self.stems[at] == hashes, self.stem_weights[at], 0)

    def readings(self, column: pa.Array) -> np.ndarray:
        """An array (texts, readings) of summed weights."""
        data, offsets = column_bytes(column)
        out = np.zeros((len(column), len(READINGS)))
        if not len(data):
            return out
        data = LOWER[data]
        starts, ends, text = words(data, offsets, _BETWEEN)
        sums = prefix_sums(data)
        whole = span_hashes(sums, starts, ends)
        insult = self._insults(sums, starts, ends, whole)
        hits = np.flatnonzero((insult > 0) | _among(whole, self.harm))
        breaks = np.union1d(np.flatnonzero(_CLAUSE_END[data]), offsets)
        clauses = np.unique(np.searchsorted(breaks, starts[hits], "right"))
        first = np.searchsorted(starts, breaks[clauses - 1])
        last = np.searchsorted(starts, breaks[np.minimum(clauses, len(breaks) - 1)])
        for a, b in zip(first.tolist(), last.tolist()):
            state = 0
            for weight, word in zip(insult[a:b].tolist(), whole[a:b].tolist()):
                state, read = self.arcs[state]["insult" if weight else self.symbols.get(word, "other")]
                if read in READINGS:
                    out[text[a], READINGS.index(read)] += weight or 1
        return out


def _among(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _stem_counts(batches):
    """Stems of toxic and clean texts with the word before their first place in the text.

    Copies of a toxic text share that word, which lets them count once. Clean
    texts are summed per batch.
    """
    for batch in batches:
        for part in batches_of(batch, "text", 2 * _PART_BYTES):
            data, offsets = column_bytes(part.column("text"))
            data = LOWER[data]
            starts, ends, text = words(data, offsets, _BETWEEN)
            sums = prefix_sums(data)
            whole = span_hashes(sums, starts, ends)
            stems, place = [whole], [np.arange(len(whole))]
            for n in _STEM_BYTES:
                longer = np.flatnonzero(ends - starts > n)
                stems.append(span_hashes(sums, starts[longer], starts[longer] + n))
                place.append(longer)
            stem, place = np.concatenate(stems), np.concatenate(place)
            _, first = np.unique(mix(stem + text[place].astype(np.uint64)), return_index=True)
            stem, place = stem[first], place[first]
            is_toxic = np.asarray(part.column("toxic").cast(pa.int64()))[text[place]] == 1
            context = np.where(place > 0, whole[place - 1], np.uint64(0))[is_toxic]
            clean, n_clean = np.unique(stem[~is_toxic], return_counts=True)
            n_toxic = int(is_toxic.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([stem[is_toxic], clean]).view(np.int64)),
                    pa.array(np.concatenate([context, np.zeros(len(clean), np.uint64)]).view(np.int64)),
                    pa.array(np.repeat([1, 0], [n_toxic, len(clean)])),
                    pa.array(np.concatenate([np.zeros(n_toxic, np.int64), n_clean])),
                ],
                ["stem", "context", "toxic", "clean"],
            )


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic model, the last one its constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems (as hashes) with their weights, and the weights of the readings."""

    stems: np.ndarray
    stem_weights: np.ndarray
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_rows: int = 20_000) -> ToxicityModel:
    """Fit the grammar's insult lexicon and weights on labelled texts.

    ``labels`` has rows of (key, toxic 0/1); rows with a null are ignored. At
    most about ``max_rows`` labelled rows are used, chosen by a hash of the
    key. Without labelled texts of both kinds only the built-in words count.
    """
    known = labels.select(F.col(key).alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna().distinct()
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("_id"), 11) < int(share * 2**53))
    sample = docs.select(F.col(key).alias("_id"), "text").join(F.broadcast(chosen), "_id").select("text", "toxic").persist()
    try:
        n_toxic, n = (int(v or 0) for v in sample.agg(F.sum("toxic"), F.count("*")).first())
        if not 0 < n_toxic < n:
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([1.0, 1.0, -0.5, 0.0, 1.5, -2.0]))
        counts = sample.mapInArrow(_stem_counts, "stem long, context long, toxic long, clean long")
        counts = counts.groupBy("stem", "context").agg(F.max("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3").persist()
        # How unlikely the stem's share of toxic texts is by chance, against
        # the number of stems looked at.
        rate, both = n_toxic / n, F.col("toxic") + F.col("clean")
        surprise = F.col("toxic") * F.log(F.col("toxic") / (both * rate)) + F.when(
            F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - rate)))
        ).otherwise(0)
        enough = float(np.log(max(counts.count(), 1)) + 2)
        # Three, the logarithm of being twenty times likelier, makes a weight of 1.
        likelier = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n - n_toxic + 1))
        insults = counts.where((surprise > enough) & (F.col("toxic") > 0.8 * both)).select("stem", (likelier / 3).alias("weight")).toPandas()
        stems, stem_weights = insults["stem"].to_numpy(np.int64).view(np.uint64), insults["weight"].to_numpy(float)
        counts.unpersist()
        readings = _with_readings(sample.select("text", "toxic"), stems, stem_weights, "toxic int").toPandas()
        weights = _fit_logistic(np.log1p(readings[list(READINGS)].to_numpy(float)), readings["toxic"].to_numpy(float))
        return ToxicityModel(stems, stem_weights, weights)
    finally:
        sample.unpersist()


def _with_readings(docs: DataFrame, stems: np.ndarray, stem_weights: np.ndarray, others: str) -> DataFrame:
    """The other columns of ``docs`` with the weights of the readings in place of the text."""

    def count(batches):
        scorer = ClauseScorer(stems, stem_weights)
        for batch in batches:
            for part in batches_of(batch, "text", _PART_BYTES):
                found = scorer.readings(part.column("text"))
                rest = [name for name in part.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(name) for name in rest], *[pa.array(c) for c in found.T]], [*rest, *READINGS]
                )

    return docs.mapInArrow(count, ", ".join([others, *[f"{r} double" for r in READINGS]]))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """One row per text: the key, ``score`` (0 to 1, higher is more toxic) and the summed weights of all readings.

    Null and empty texts have no readings and take the score of a text without any.
    """
    kind = docs.schema[key].dataType.simpleString()
    found = _with_readings(docs.select(F.col(key).alias("id"), "text"), model.stems, model.stem_weights, f"id {kind}")
    total = F.lit(float(model.weights[-1]))
    for reading, weight in zip(READINGS, model.weights[:-1]):
        total = total + F.log1p(reading) * float(weight)
    return found.select(F.col("id").alias(key), (1 / (1 + F.exp(-total))).alias("score"), *READINGS)


def keep_clean(docs: DataFrame, model: ToxicityModel, below: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score under ``below``, all columns kept. Texts are read and passed on once."""
    threshold = np.log(below / (1 - below))

    def run(batches):
        scorer = ClauseScorer(model.stems, model.stem_weights)
        for batch in batches:
            for part in batches_of(batch, text, _PART_BYTES):
                total = np.log1p(scorer.readings(part.column(text))) @ model.weights[:-1] + model.weights[-1]
                yield part.filter(pa.array(total < threshold))

    return docs.mapInArrow(run, docs.schema)
