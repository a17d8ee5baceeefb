"""Jobs over the stored tables of documents, pages, benchmark items and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, html_text, language, mixing, near_duplicates, passages, quality, tokens, urls

# Hosts and paths with a fixed verdict.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, host, path, rule, verdict and block_probability of every page's address."""
    judged = urls.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_probability")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document: doc_id, size, source_size, target, taken."""
    mixed = mixing.mix(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with a model fitted on the labelled documents."""
    model = language.fit_language_model(read(spark, folder, "documents"))
    return language.identify(read(spark, folder, "pages"), model)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with 90% of their three-word shingles in common: doc_id, n_shingles, component_id."""
    docs = read(spark, folder, "documents")
    groups = near_duplicates.similar(docs, F.xxhash64("doc_id", "text"), F.col("doc_id"), n=3, percent=90, parts=2)
    return groups.select(F.col("order").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = decontamination.overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"),
                                     keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = tokens.count_tokens(read(spark, folder, "documents"), vocabulary, keep=["doc_id", size])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    doc_id, n_tokens, ids_sha256 (of the packed ids), decoded_sha256.
    ``vocabulary`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode(read(spark, folder, "documents"), vocabulary, keep=["doc_id"])
    n_tokens = F.expr("octet_length(tokens) div 4").alias("n_tokens")
    decoded = bpe.decode(encoded, vocabulary, keep=["doc_id", n_tokens, F.sha2("tokens", 256).alias("ids_sha256")])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    texts = html_text.extract_text(read(spark, folder, "pages"), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few or too many repeated words), kept, failed_rule.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    measured = docs.withColumn("m", quality.measures(F.col("text")))
    rules = quality.default_rules(F.col("text"), F.col("m"))
    base = quality.base_rules(F.col("m"))
    failed = quality.failed_rule(measured, rules=rules)
    return measured.select("doc_id", "m.*", (base["few_words"] | base["repeated_words"]).alias("base_failed"),
                           failed.alias("failed_rule")).withColumn("kept", F.col("failed_rule").isNull())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    return passages.repeat_digests(read(spark, folder, "documents"))
