"""Ready-to-run text jobs over a folder of tables, one function ``(spark, folder) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bpe, byte_bpe, exact_dedup, fill_middle, html_text, language_model, lexical_search, mixing, near_dedup, repeats, top_k, toxicity,
)
from eventide.sources.tables import read_table


def _fold(key: str, folds: int) -> Column:
    """The fold of a row, fixed by its key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def _vocabulary(path: str | None) -> bpe.Vocabulary:
    return bpe.read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def text_probabilities(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probability of every document, learned from the documents of nine folds out of ten."""
    docs, words = read_table(spark, folder, "documents"), _vocabulary(vocabulary)
    training = docs.where(_fold("doc_id", 10) != 0)
    counts = language_model.count_words(training).persist(StorageLevel.DISK_ONLY)
    model = language_model.train(training, counts, words)
    return language_model.score(docs, counts, model, words).select(
        "doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the passages of 100 bytes or more that repeat earlier text."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(~unusable).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_k.top_matches(vectors, vectors.where("id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, forms and the like."""
    texts = html_text.main_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    groups = near_dedup.similar_groups(read_table(spark, folder, "documents"), n_words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    taken = mixing.mixed_words(read_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them.

    ``vocabulary`` is the tokenizer file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    encoded = bpe.encode(read_table(spark, folder, "documents"), _vocabulary(vocabulary))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group with the same text apart from white space."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of two folds out of three."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold("doc_id", 3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def texts_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text put back in order."""
    turned = fill_middle.rearrange(read_table(spark, folder, "documents"))
    return turned.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def byte_encoded_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes decoded from them.

    ``ranks`` is the file of ranks, by default ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    known = byte_bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), known), known)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words, to find leaked test questions."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
