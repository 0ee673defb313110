"""Turn raw documents into a training mix, one stored stage after another.

    python corpus_pipeline.py <folder of documents.parquet and benchmark.parquet> <new result folder>

Each stage reads what the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import decontamination, line_dedup, mixing, quality, simhash
from forumlens.llm.text import NOT_SPACE, packed
from forumlens.sources.sinks import fresh_dir, write_new
from forumlens.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the usual range of their language and source."""
    counted = write_new(quality.with_counts(packed(docs, "text", "lang", "source")).drop("text"), fresh_dir(spark, "quality"))
    return quality.judge(counted).where("kept").select("_doc.*")


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of repeated lines; documents left without a word by it go."""
    cleaned = line_dedup.without_repeated_lines(docs, count_as="_lines_removed")
    left = cleaned.where((F.col("_lines_removed") == 0) | F.col("text").rlike(NOT_SPACE))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: pieces of documents with their slot."""
    return mixing.Mix(docs).texts(docs)


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup_stage), ("near-duplicates", near_dedup),
          ("benchmark decontamination", decontaminate), ("source mixing", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
