"""Fill-in-the-middle texts, byte-level encoding and ranked search against plain versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, fill_middle, lexical_search

SCHEMA = "doc_id bigint, text string, n string, form string, id string, ids string, rank string"
ODD = [
    None, "", " ", "a", "é", "Zürich 12", "naïve café\n\n\ttable", "日本語 text 漢字", "👩‍👩‍👧 family", "a" * 3000, "x <S> y", "<P>", "end<", "<M",
    "it's 3.14 o'clock!!  \x1c\x1d odd space   line", "\x00nul\x00", "ß" * 999, " " * 2500 + "x", "'s's've", "é combining",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    letters = "aab ccdé ñ日👩<PSM>.,'1 \n\tZ"
    return ODD + ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 80))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash", "clash", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no key at all", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rearranged(key, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return key, len(units), "plain", None, None, text or ""
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(units), form, len(prefix), len(middle), output


def test_rearranged_texts(docs, empty):
    turned = fill_middle.rearrange(docs)
    rows = docs.select("doc_id", "text").collect()
    got = Counter(tuple(r) for r in turned.collect())
    assert got == Counter(_rearranged(*r) for r in rows)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}
    restored = turned.select("doc_id", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert Counter(map(tuple, restored)) == Counter((r.doc_id, r.text or "") for r in rows)
    assert fill_middle.rearrange(empty).count() == 0


def test_marks_must_be_told_apart(docs):
    with pytest.raises(ValueError):
        fill_middle.rearrange(docs, marks=("##", "#S", "#M"))


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_byte_tokens(docs, empty, name):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in decoded.collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t)), t.encode()) for i, t in texts)
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0


def test_byte_tokens_of_random_pieces():
    """Long runs without white space, where the longest tokens often do not fit."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = byte_bpe.Encoder(ranks), random.Random(3)
    tokens = [t.decode("utf-8", "ignore") for t in ranks]
    for _ in range(3000):
        text = "".join(draw.choice(tokens)[: draw.randrange(1, 9)] for _ in range(draw.randrange(1, 12)))
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))


def _ranked(docs, queries, k):
    """The same search with a plain loop over all documents for every query."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = Counter()
    for name, text in queries:
        found = []
        for key, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                found.append((-score, key is None, key))
        out.update((name, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(found)[:k], 1))
    return out


@pytest.fixture(scope="module")
def library_rows():
    """Texts with common and rare words, many exact copies and therefore many equal scores."""
    draw = random.Random(9)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(6000)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(300)]
    texts += texts[:40] * 5 + [None, "", " .. ", "Straße STRASSE été", "w1," * 5000]
    rows = [(draw.randrange(500), t) for t in texts]
    return rows + rows[:5] + [(None, texts[0])] * 2, [" ".join(draw.choices(words, k=n)) for n in (1, 2, 3, 8, 20, 60)]


@pytest.mark.parametrize("k, block_bytes, block_postings", [(7, 16 << 20, 1_000_000), (50, 40, 300)])
def test_ranked_search(spark, library_rows, empty, monkeypatch, k, block_bytes, block_postings):
    monkeypatch.setattr(lexical_search, "_BLOCK_POSTINGS", block_postings)
    rows, asked = library_rows
    queries = [(i % 5, t) for i, t in enumerate([*asked, None, "", "ÉTÉ été straße", "unheard"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns({"score": F.lit(1), "name": F.lit("x")}).repartition(4)
    benchmark = spark.createDataFrame(queries, "item_id int, text string")
    found = lexical_search.search(docs, benchmark, k=k, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == _ranked(rows, queries, k)
    assert lexical_search.search(empty, benchmark).count() == lexical_search.search(docs, benchmark.limit(0)).count() == 0


def test_search_stops_before_the_ends_of_the_lists():
    """One rare term decides, so the long list of a common one is read only in part."""
    import numpy as np

    n = 20_000
    values = np.stack([np.full(n, 5), np.arange(n)], 1)
    values[:, 0] += np.arange(n) % 3
    terms = np.tile([0, 1], n)
    block = lexical_search.Block(np.arange(n + 1) * 2, terms, values.ravel(), 2)
    rows, scores = block.best(np.array([0, 1]), 10)
    best = np.argsort(-values.sum(1), kind="stable")[:10]
    assert set(best) <= set(rows) and sorted(scores)[-10:] == sorted(values.sum(1))[-10:]
    assert block.places_read < n / 10
    assert not block.seen.any() and not block.met.any() and not block.wanted.any()
