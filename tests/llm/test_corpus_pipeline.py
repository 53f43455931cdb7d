"""The corpus pipeline from end to end. All texts, also the insults, are made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from eventide.llm import bpe

WORDS = "red blue green stone river cloud paper lamp seven eight north south table window garden winter".split()


def _text(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = {i: _text(i, 120) + (f". grobli{WORDS[i % 9]} end" if i % 2 else "") for i in range(120)}
    texts[500] = texts[0].replace(" ", "\n")
    texts[501] = texts[2].replace(texts[2].split()[60], "changed", 1)
    texts |= {502: "", 503: None}
    rows = [(i, text, "ab"[i % 4 // 2], "extra") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, row string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_documents_go_and_clean_rows_stay_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(docs.where("doc_id % 2 = 0 or doc_id >= 500").collect(), key=str)


def test_result_holds_every_distinct_clean_text(spark, folder):
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert ids - {2, 501} == set(range(0, 120, 2)) - {2}
    assert len(ids & {2, 501}) == 1
    encoder = bpe.worker_encoder(bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    for row in found:
        assert bytes(row.ids) == encoder.encode(texts[row.doc_id])
        assert row.n_tokens == len(np.frombuffer(row.ids, "<u4"))
