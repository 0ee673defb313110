"""Merge questions asked under the same title, so that a title names one question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id
from forumlens.operators.graph import connected_components
from forumlens.sources.sinks import materialize

MOVED = {"moved_follows": "question_follows", "moved_likes": "question_likes", "moved_replies": "replies"}


def same_title_groups(questions: DataFrame) -> DataFrame:
    """``question_id, kept_id`` of each question that shares a title, directly or through others, with a lower id.

    Titles are compared exactly as stored, by digest, in every stored version of a question.
    """
    titled = questions.where("id is not null and title is not null").select("id", F.unhex(F.sha2("title", 256)).alias("_title"))
    titled = materialize(titled.distinct())
    lowest = titled.groupBy("_title").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    links = titled.join(lowest, "_title").where("id != _first").select("_first", "id")
    groups = connected_components(links, "_first", "id")
    return materialize(groups.where("node != component").select(F.col("node").alias("question_id"), F.col("component").alias("kept_id")))


def _renamed(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of an edge or reply table with merged questions replaced by the kept ones."""
    # Most rows name no merged question; a popular one is split at run time as any skewed join key.
    joined = rows.join(groups, "question_id", "left").withColumn("question_id", F.coalesce("kept_id", "question_id"))
    return joined.select(rows.columns)


def merge_duplicate_questions(tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """``questions``, ``question_follows``, ``question_likes`` and ``replies`` after the merge, and what was moved.

    The report has ``question_id, kept_id, moved_follows, moved_likes, moved_replies`` for each merged id.  No follow,
    like or reply is dropped, and the kept question's own rows stay as they are, so a second merge changes nothing.
    """
    groups = same_title_groups(tables.questions)
    after = {"questions": tables.questions.join(groups, F.col("id") == F.col("question_id"), "left_anti")}
    report = groups
    for column, name in MOVED.items():
        rows = tables.table(name)
        after[name] = _renamed(rows, groups)
        counts = once_by_id(rows.select("id", "question_id")).groupBy("question_id").agg(F.count(F.lit(1)).alias(column))
        report = report.join(counts, "question_id", "left")
    return after, report.na.fill(0, list(MOVED))
