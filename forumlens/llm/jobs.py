"""Ready-made corpus jobs over a folder of ``<table>.parquet``."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import centroids, decontamination, html_text, language_model, line_dedup, mixing, passages, quality, secrets, simhash, source_audit, token_files, url_rules
from forumlens.sources.sinks import fresh_dir, write_new
from forumlens.sources.tables import table_path

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

SOURCE_DIVERGENCE_SQL = resources.files("forumlens.llm").joinpath("source_divergence.sql").read_text(encoding="utf-8")


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(_read(spark, base, "documents"))


def _held_out() -> Column:
    """One document in seven, by a checksum of its id; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_with_language_model(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of every document under a model of those not held out."""
    scored = language_model.score(_read(spark, base, "documents"), ~_held_out())
    return scored.select("doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without later copies of repeated lines."""
    return line_dedup.without_repeated_lines(_read(spark, base, "documents")).select("doc_id", "text", "n_removed")


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_leaks(_read(spark, base, "documents"), _read(spark, base, "benchmark")).drop("_row")


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """The verdict of the standing host and path rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, base, "pages"), rules)


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_read(spark, base, "documents")).select("doc_id", "fingerprint", "component_id")


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article of every page."""
    return html_text.extract(_read(spark, base, "pages"))


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.repeated_passages(_read(spark, base, "documents"))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word counts and the quality verdict of every document."""
    counted = quality.with_counts(_read(spark, base, "documents").select("doc_id", "lang", "source", "text")).drop("text")
    judged = quality.judge(write_new(counted, fresh_dir(spark, "quality")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.Mix(_read(spark, base, "documents")).taken()


def write_token_ids(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of every document to files, and list what the files hold.

    The tokenizer drops white space; it is ``word_bpe_49k.json`` in TOKENIZER_DIR unless given.
    """
    path = fresh_dir(spark, "token-ids")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(_read(spark, base, "documents"), path, tokenizer_file, end_id=1, by_word=True)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def compare_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms typical of each."""
    return source_audit.divergence(_read(spark, base, "documents"))


def cluster_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, around 40 centroids."""
    return centroids.cluster(_read(spark, base, "embeddings"))
