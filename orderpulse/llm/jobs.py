"""Jobs that run the operators over the tables of a folder.

Each takes a session and a folder with ``documents.parquet`` and, where needed, the tables
``labels``, ``pages`` and ``benchmark``, and returns one result row per document or page.
Rows of fold 0 of 5 (see ``labels.fold``) are never learned from, so that accuracy can be
measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import (
    bpe,
    decontamination,
    filter_audit,
    language,
    near_duplicates,
    quality,
    resampling,
    sharding,
    simhash,
    text_probability,
    toxicity,
    url_filter,
)
from orderpulse.llm.labels import fold
from orderpulse.sources.tables import read_table

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train_toxicity(docs, labels.where(fold("doc_id") != 0))
    return _with_prediction(toxicity.score_toxicity(docs, model), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.where(fold("doc_id") != 0))
    return _with_prediction(quality.score_quality(docs, model), 0.3)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score, spans``."""
    docs = read_table(spark, folder, "documents")
    model = language.train_languages(docs.where(fold("doc_id") != 0))
    return language.identify_languages(docs, model).select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "spans")


def document_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document's text, learned from all but fold 1.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = read_table(spark, folder, "documents")
    scored = text_probability.text_probability(docs, fold("doc_id") != 1, F.col("lang"))
    return scored.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: ``doc_id, class_id, links, near_texts``."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat benchmark items: ``doc_id, item_id, score, first_word, last_word``."""
    return decontamination.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: ``page_id, host, path, rule, verdict``."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, with near-equal bytes in each shard.

    Columns: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    """
    dealt = sharding.shard_by_bytes(read_table(spark, folder, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """The multilingual byte-level vocabulary of a tokenizer folder, by default ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    vocabulary = read_vocabulary()
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of documents: ``doc_id, fingerprint, component_id``."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of application, per language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark: ``doc_id, n_features, weight, score, rank``."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
