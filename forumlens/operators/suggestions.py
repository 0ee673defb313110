"""Stored questions whose titles resemble the title of a new one.

Titles are compared as sets of words.  Each distinct word set lists its rarest words, as
many as two sets of the wanted similarity must have one of in common; sets meet on those
words only, and their similarity is then computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.text import folded
from forumlens.sources.sinks import materialize


def _with_words(rows: DataFrame) -> DataFrame:
    """Rows with ``words``, the sorted distinct words of ``title``; titles without words go."""
    words = F.array_sort(F.array_distinct(F.regexp_extract_all("_t", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))))
    return (rows.withColumn("_t", folded("title")).withColumn("words", words)
            .where(F.size("words") > 0).drop("_t", "title"))


def _rarest(sets: DataFrame, frequency: DataFrame, threshold: float) -> DataFrame:
    """``(words, word)``: the rarest words of each set, enough for any set as similar as ``threshold``."""
    ranked = (sets.select("words", F.explode("words").alias("word")).join(frequency, "word", "left")
              .groupBy("words").agg(F.array_sort(F.collect_list(
                  F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "word"))).alias("_w")))
    size = F.size("words")
    return ranked.select("words", F.explode(F.slice("_w", F.lit(1), size - F.ceil(size * threshold).cast("int") + 1))
                         .alias("_w")).select("words", "_w.word")


def suggest_existing_questions(questions: DataFrame, imports: DataFrame, k: int = 5, threshold: float = 0.5) -> DataFrame:
    """Per import, the ``k`` stored questions with the most similar titles, at least ``threshold`` alike."""
    stored = materialize(_with_words(questions.select("id", "title").where(F.col("id").isNotNull())).distinct())
    asked = materialize(_with_words(imports.select("seq", "title")))
    sets = stored.select("words").distinct()
    frequency = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    mine = _rarest(asked.select("words").distinct(), frequency, threshold).withColumnRenamed("words", "_asked")
    theirs = _rarest(sets, frequency, threshold)
    a, b = F.size("_asked"), F.size("words")
    alike = (mine.join(theirs, "word").where((a >= b * threshold) & (b >= a * threshold))
             .select("_asked", "words").distinct()
             .withColumn("_both", F.size(F.array_intersect("_asked", "words")))
             .withColumn("similarity", F.col("_both") / (a + b - F.col("_both"))).where(F.col("similarity") >= threshold))
    # Questions with one word set are equally similar to any title: only the lowest k ids can be kept.
    lowest = (stored.withColumn("_r", F.row_number().over(Window.partitionBy("words").orderBy("id")))
              .where(F.col("_r") <= k).drop("_r"))
    best = (alike.join(lowest, "words").groupBy("_asked", F.col("id").alias("question_id"))
            .agg(F.max("similarity").alias("similarity")))
    order = Window.partitionBy("_asked").orderBy(F.col("similarity").desc(), "question_id")
    top = best.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    return (asked.join(top, F.col("words") == F.col("_asked"))
            .select("seq", "rank", "question_id", "similarity"))
