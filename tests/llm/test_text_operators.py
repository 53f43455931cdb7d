"""The text operators against brute force, round trips and hand-written results.

All texts here are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import bpe, exact_dedup, html_text, language_model, mixing, near_dedup, repeats, tool_calls, top_k, toxicity
from eventide.llm.text import hashed_words

WORDS = "red blue green stone river cloud paper lamp seven eight north south table window garden winter".split()
SCHEMA = "doc_id bigint, text string, source string, row string, id string"


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = _text(1, 120)
    edited = base.replace(base.split()[60], "changed")
    texts = [base, edited, base.replace(" ", "\n"), None, "", " \t", "one", "One", _text(2, 3000), _text(3, 90), base, _text(4, 50) + base[:300]]
    found = [(i, t, "ab"[i % 2] if i % 5 else None, "extra", "clash") for i, t in enumerate(texts)]
    return [*found, found[0], (None, _text(5, 40), "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    norm = lambda t: re.sub(r"[\x20\x09-\x0d]", "", t or "")
    best = {}
    for id_, text, *_ in rows:
        rank = (-len(text or ""), id_ is None, id_)
        best[norm(text)] = min(best.get(norm(text), rank), rank)
    sizes = Counter(norm(text) for _, text, *_ in rows)
    got = Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.copy_groups(docs).collect())
    assert got == Counter((i, best[norm(t)][2], sizes[norm(t)]) for i, t, *_ in rows)
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(b[2] for b in best.values())
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.deduplicate(empty).count() == 0


def test_near_copies(docs, rows, empty):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    group = {n: n for n in range(len(sets))}
    for a in group:
        for b in group:
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = group[b], group[a]
                group = {k: new if v == old else v for k, v in group.items()}
    named = {g: min((sets[n][0] for n in group if group[n] == g and sets[n][0] is not None), default=None) for g in group.values()}
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.similar_groups(docs, n_words=2).collect())
    assert got == Counter((i, len(s), named[group[n]]) for n, (i, s) in enumerate(sets))
    assert near_dedup.deduplicate(docs).columns == docs.columns
    assert near_dedup.similar_groups(empty).count() == 0


def test_mix_reaches_targets(docs, empty):
    taken = mixing.mixed_words(docs, block_words=50).collect()
    assert len(taken) == docs.count()
    assert all(r.taken <= 2 * r["size"] for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
    assert sum(r.taken for r in taken) == pytest.approx(1.5 * sum(r["size"] for r in taken), abs=3)
    assert sorted(mixing.mixed_words(docs, block_words=50).collect(), key=str) == sorted(taken, key=str)
    assert mixing.mix(empty).count() == 0


def test_clause_grammar():
    arcs = toxicity.grammar().arcs

    def read(symbols):
        state, out = 0, []
        for symbol in symbols.split():
            state, written = arcs[state][symbol]
            out.append(written)
        return out[-1]

    assert read("other insult") == "insult"
    assert read("not other insult") == "denied"
    assert read("say other insult") == "reported"
    assert read("target other insult") == "aimed"
    assert read("intent harm") == "threat"
    assert read("other harm") == "harm"


def test_toxicity_learns_stems(spark, empty):
    texts = [(i, _text(i, 30) + (f". {_text(i + 999, 1)} grobli{WORDS[i % 9]} end" if i % 2 else "")) for i in range(200)]
    docs = spark.createDataFrame([*texts, (None, None), (500, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(120, 200))
    assert scores[500] == scores[None] < 0.5
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_bpe_equals_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    texts = ["", "ΑΣ it's 12345 <|endoftext|> a\x1cb c İ", "aaaaaaa " * 9, "x" * 5000]
    texts += [" ".join("".join(draw.choice("aeinrsth!?.é日") for _ in range(draw.randrange(1, 15))) for _ in range(60)) for _ in range(50)]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id bigint, text string")
    for row in bpe.encode(docs, vocabulary).collect():
        ids = library.encode(texts[row.doc_id] if row.doc_id < 99 else "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_word_scores_and_whole_texts(docs, rows, vocabulary, empty):
    counts = language_model.count_words(docs)
    model = language_model.train(docs, counts, vocabulary)
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()), None]
    seen = Counter(w for _, t, *_ in rows for w in tokens(t))
    total = sum(seen.values())
    base = lambda t: sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens(t))
    got = language_model.score(docs, counts, model, vocabulary).collect()
    text_of = {i: t for i, t, *_ in rows}
    assert model.total == total and len(got) == len(rows)
    for row in got:
        assert row.n_tokens == row.n_known == len(tokens(text_of[row.doc_id]))
        assert row.base_score == pytest.approx(base(text_of[row.doc_id]))
        assert -math.inf < row.score < 0
    nothing = language_model.count_words(empty)
    assert language_model.score(empty, nothing, language_model.train(empty, nothing, vocabulary), vocabulary).count() == 0


def test_tokens_tell_where_words_end(vocabulary):
    speller = language_model.Speller(vocabulary, joint=7)
    spell = lambda text: [part.tolist() for part in speller.spell(text)]
    apart, joined = spell("it 's"), spell("it's")
    assert joined == [[apart[0][0], 7, apart[0][1]], [3]] and apart[1] == [1, 1]
    assert spell("\xa0 \xa0") == [[7, 7], [1, 1]]
    assert spell("") == spell(None) == [[], []]


def test_texts_are_spelled_with_each_word_once(vocabulary, monkeypatch):
    texts = [_text(6, 300), None, "It's A.b \xa0 x\u0301", "", _text(6, 300).upper(), "ab" * 80 + " one", "naïve aaaa " * 3]
    speller, alone = (language_model.Speller(vocabulary, joint=7) for _ in range(2))
    spelled = []
    monkeypatch.setattr(speller, "spell", lambda text: spelled.extend(text.split(" ")) or alone.spell(text))
    for _ in range(2):
        ids, sizes = speller.spell_all(hashed_words(pa.array(texts)))
        want = [alone.spell(text) for text in texts]
        assert [i.tolist() for i in ids] == [i.tolist() for i, _ in want]
        assert sizes.tolist() == [n for _, each in want for n in each]
    assert len(spelled) == len(set(spelled)) == len({word for text in texts for word in re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())})


def test_short_words_get_the_tokens_of_the_automaton(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    for text in ("", "one", _text(7, 200), "aaaaa abababab it's é 漢字 " + "ab" * 40 + " end"):
        ids, sizes = encoder.encode_words(text)
        assert ids.astype("<u4").tobytes() == encoder.encode(text) and len(sizes) == len(text.split())


def test_probabilities_of_words_add_up_to_at_most_one(spark, docs, vocabulary):
    counts = language_model.count_words(docs)
    model = language_model.train(docs, counts, vocabulary)
    assert 0 < model.word_weight < 1
    words = sorted({w for row in docs.select("text").collect() for w in (row.text or "").lower().split()} | {"it's", "it", "a.b", "\xa0"})
    alone = spark.createDataFrame([*enumerate(words), (-1, "")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in language_model.score(alone, counts, model, vocabulary).collect()}
    assert sum(10.0**s for s in scores.values()) <= 1


def test_pairs_are_counted_in_all_texts(spark, vocabulary):
    docs = spark.createDataFrame([(i, "one two") for i in range(3000)], "doc_id bigint, text string")
    model = language_model.train(docs, language_model.count_words(docs), vocabulary)
    assert set(model.pairs.counts.tolist()) == {3000}


def test_attention_learns_from_ends_of_long_texts(spark, vocabulary):
    docs = spark.createDataFrame([(i, "one two " * 12_000 + "green stone " * 200) for i in range(8)], "doc_id bigint, text string").repartition(2)
    model = language_model.train(docs, language_model.count_words(docs), vocabulary)
    late = np.frombuffer(bpe.worker_encoder(vocabulary).encode("two green stone"), "<u4")[1:]
    assert (model.attention.choice[late] != 0).any(1).all()


def test_rare_words_and_pairs_keep_their_counts(docs, vocabulary):
    counts = language_model.count_words(docs)
    model = language_model.train(docs, counts, vocabulary)
    few = replace(model, words=model.words[:3], word_counts=model.word_counts[:3], pairs=replace(model.pairs, keys=model.pairs.keys[::9], counts=model.pairs.counts[::9]))
    whole, joined = (sorted(language_model.score(docs, counts, m, vocabulary).collect(), key=str) for m in (model, few))
    assert [r.doc_id for r in joined] == [r.doc_id for r in whole]
    assert [r.score for r in joined] == pytest.approx([r.score for r in whole], rel=1e-4)


def test_all_training_texts_decide_the_weight_of_words(docs, vocabulary, monkeypatch):
    read = []
    monkeypatch.setattr(language_model, "_learn_word_weight", lambda texts, *_: read.append(texts.count()) or 0.5)
    language_model.train(docs, language_model.count_words(docs), vocabulary)
    assert read == [docs.count()]


def test_page_text():
    page = (
        "<html><body><nav><a href=/>Home</a></nav><div class='sidebar'>Other news</div><article><h1>A &amp; B</h1>"
        "<p><b>First   part<br><p>Second\npart of the text, long enough to count.</article><footer>Imprint</footer>"
    )
    assert html_text.extract(page) == "A & B\n\nFirst part\n\nSecond part of the text, long enough to count."
    assert html_text.extract(None) == html_text.extract("") == html_text.extract("<p></p>") == ""
    assert html_text.extract("plain words") == "plain words"


def test_page_text_keeps_all_sections():
    paragraphs = [[_text(10 * i + j, 50) for j in range(8)] for i in range(3)]
    sections = "".join(f"<section><h2>Part {i}</h2>{''.join(f'<p>{t}</p>' for t in own)}</section>" for i, own in enumerate(paragraphs))
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>A title of the article</h1>{sections}</article><footer>Imprint</footer></body>"
    want = ["A title of the article", *[t for i, own in enumerate(paragraphs) for t in (f"Part {i}", *own)]]
    assert html_text.extract(page).split("\n\n") == want


LONG = "A sentence of the article, long enough to count as text. " * 6


@pytest.mark.parametrize("page, want", [
    (f"<article><h1>Title</h1><p>Lead.</p><div><p>{LONG}<p>{LONG}</div><p>Last words.</p></article>", ["Title", "Lead.", LONG, LONG, "Last words."]),
    (f"<div id=page><h1><a href=/t>Title</a></h1><div><p>{LONG}<p>{LONG}</div><ul><li><a href=/>More</a></ul></div>", ["Title", LONG, LONG]),
    (f"<body><h1>Title</h1><div class=has-sidebar><p>{LONG}<p>{LONG}</div><p>Imprint</body>", ["Title", LONG, LONG]),
    (f"<article><div class=entry-header><h1>Title</h1></div><div><p>{LONG}</div></article>", ["Title", LONG]),
    *[(f"<div class='{name}'><p>{LONG * 3}</div><article><h1>Title</h1><p>{LONG}</article>", ["Title", LONG])
      for name in ("comments-section", "site-header", "ad-slot", "cookie-banner", "relatedPosts", "page_footer")],
    (f"<header><p>{LONG * 3}</header><article><p>{LONG}</article>", [LONG]),
    (f"<article><p>{LONG}</article><article class=comment-body><p>{LONG * 2}</article>", [LONG]),
    ("<ul><li><a href=/a>First entry of the menu</a><li><a href=/b>Second entry</a></ul>", []),
    ("<div><a href=/a>Home</a> | <a href=/b>News and weather</a> | <a href=/c>Contact</a></div>", []),
])
def test_page_text_is_the_whole_article_alone(page, want):
    assert html_text.extract(page) == "\n\n".join(" ".join(text.split()) for text in want)


def test_page_texts_of_a_table(spark):
    table = spark.createDataFrame([(1, f"<p>{LONG}", "old"), (1, f"<p>{LONG}", "old"), (None, None, None)], "page_id int, html string, text string")
    got = html_text.main_texts(table)
    assert got.columns == ["page_id", "text"]
    assert sorted(got.collect(), key=str) == sorted([(1, LONG.strip()), (1, LONG.strip()), (None, "")], key=str)
    assert html_text.main_texts(table.limit(0)).count() == 0


def test_best_matches_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.integers(-9, 9, (600, 6)))]
    vectors += [(i, [9] * 6) for i in range(600, 700)]  # equal vectors tie
    table = spark.createDataFrame([*vectors, (None, [1] * 6), (900, None)], "id bigint, vector array<int>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_matches(table, table.where("id % 50 = 0"), rows_per_tree=200).collect()}
    for query, vector in vectors[::50]:
        best = sorted((-int(np.dot(vector, v)), i) for i, v in vectors if i != query)[:5]
        assert [got[query, rank + 1] for rank in range(5)] == [(i, -s) for s, i in best]


def test_repeated_rows_are_matches_of_their_own(spark):
    vectors = [(0, [1, 1]), (0, [1, 1]), (1, [3, 3]), (1, [3, 3]), (2, [2, 2]), (3, [1, 1]), *[(4, [1, 0])] * 9]
    table = spark.createDataFrame(vectors, "id bigint, vector array<int>")
    found = top_k.top_matches(table, table.where("id in (0, 2)"), k=6).orderBy("query_id", "rank").collect()
    assert [(r.vec_id, r.score) for r in found if r.query_id == 0] == [(1, 6), (1, 6), (2, 4), (3, 2), (4, 1), (4, 1)]
    assert [(r.vec_id, r.score) for r in found if r.query_id == 2] == [(1, 12), (1, 12), (0, 4), (0, 4), (3, 4), (4, 2)]
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5, 6] * 2


def test_best_matches_of_large_components(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.integers(-300, 300, (400, 4)))]
    vectors += [(400, [25_600_000_000, 1, 0, -3]), (401, [25_600_000_000, 2, 0, 0]), (402, [-(2**62), 2**62, 5, 0]), (450, [2**40, -7, 3, 2**41])]
    table = spark.createDataFrame(vectors, "id bigint, vector array<bigint>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_matches(table, table.where("id % 50 = 0"), rows_per_tree=100).collect()}
    cut = lambda x: min(max(x, -(2**63)), 2**63 - 1)
    for query, vector in [v for v in vectors if v[0] % 50 == 0]:
        best = sorted((-cut(sum(a * b for a, b in zip(vector, v))), i) for i, v in vectors if i != query)[:5]
        assert [got[query, rank + 1] for rank in range(5)] == [(i, -s) for s, i in best]
    assert top_k.top_matches(table.limit(0), table.limit(0)).count() == 0


# Broken on purpose: arguments as a model might write them, made up for the test.
@pytest.mark.parametrize("text, found", [
    ('{"n": "\\ud83d"}', "arguments hold broken characters"), ('{"n": NaN}', "arguments are not JSON"), ('{"n": 1e999}', "arguments are not JSON"),
    ("[" * 200_000 + "]" * 200_000, "arguments are nested too deeply"), (None, "arguments are not JSON"),
])
def test_broken_arguments_are_a_problem_of_their_call(text, found):
    assert tool_calls.read_arguments(text, {}) == (None, found)
    assert tool_calls.read_arguments(text, None) == (None, "unknown tool")


def test_no_tool_calls(spark):
    calls = spark.createDataFrame([], "conv_id int, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 1, "x")], "conv_id int, call_id string, turn int, content string")
    assert tool_calls.link_calls(calls, results, {}).count() == 0


def test_tool_calls(spark):
    schema = {"t": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}}
    calls = [
        (1, 5, "a", "t", '{"n": 1, "b": "é"}', ["b"]), (1, 6, "b", "t", '{"n": "x"}', []), (1, 7, "c", "t", "{", ["d"]),
        (1, 8, "d", "t", '{"n": 2}', ["c"]), (2, 1, "a", "u", "{}", None), (None, 1, "a", "t", "{}", []),
    ]
    results = [(1, "a", 9, "done"), (1, "a", 10, "again"), (1, "b", 9, None), (1, "d", 9, "x"), (3, "z", 1, "lost")]
    got = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id int, turn int, call_id string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id int, call_id string, turn int, content string"), schema,
    ).collect()
    found = {(r.conv_id, r.call_id): (r.level, r.problem) for r in got}
    assert found == {
        (1, "a"): (1, None), (1, "b"): (0, "arguments.n is not of type integer"), (1, "c"): (None, "arguments are not JSON"),
        (1, "d"): (None, "needs go round in a circle"), (2, "a"): (0, "unknown tool"),
    }
    record = next(r.record for r in got if (r.conv_id, r.call_id) == (1, "a"))
    assert record == '{"call":{"arguments":{"b":"é","n":1},"id":"a","name":"t"},"result":"done"}'


def test_repeated_passages_keep_few_suffixes():
    """A passage that stands in many texts must not bring all of its suffixes from each of them into the sort."""
    draw = np.random.default_rng(3)
    texts = draw.integers(97, 123, (200, 168)).astype(np.uint8)
    texts[:, 20:150] = texts[0, 20:150]
    texts[:, 19] = texts[:, 150] = np.arange(200)
    row, column, shared = repeats.suffix_array(texts, np.zeros(200, int), np.full(200, 168), 100)
    assert sorted(row) == list(range(200)) and set(column) == {20}
    assert shared[0] == 0 and min(shared[1:]) == 130


def test_repeated_passages(docs, rows, empty):
    order = lambda row: math.inf if row[0] is None else row[0]
    earlier, want = set(), Counter()
    for id_ in sorted({order(r) for r in rows}):
        own_rows, new = [r for r in rows if order(r) == id_], set()
        for row in own_rows:
            data, seen = (row[1] or "").encode(), set()
            gone = bytearray(len(data))
            for at in range(len(data) - 99):
                piece = data[at : at + 100]
                if piece in earlier or piece in seen:
                    gone[at : at + 100] = b"\1" * 100
                seen.add(piece)
            new |= seen
            want[row[0], sum(gone), bytes(b for b, g in zip(data, gone) if not g)] += 1
        earlier |= new
    got = Counter((r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0
