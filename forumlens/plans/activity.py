"""Jobs for moderators and reports: activity over time, traded likes, repeated questions, clean exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import activity, bursts, consistency, history, journeys, merging, reports, search, suggestions
from forumlens.sources.schema import TIME_TABLES, TIMES
from forumlens.sources.sinks import fresh_dir, write_new
from forumlens.sources.tables import Forum, read_batch, read_table, table_path


def _times(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {table: read_table(spark, table_path(base, times), TIMES, times) for table, times in TIME_TABLES.items()}


def question_activity_timeline(spark: SparkSession, base: str) -> DataFrame:
    return activity.question_activity_timeline(Forum.load(spark, base), _times(spark, base))


def weekly_follow_digest(spark: SparkSession, base: str) -> DataFrame:
    return activity.weekly_follow_digest(Forum.load(spark, base), _times(spark, base)["replies"])


def weekly_user_retention(spark: SparkSession, base: str) -> DataFrame:
    return activity.weekly_user_retention(Forum.load(spark, base), _times(spark, base))


def mutual_like_pairs(spark: SparkSession, base: str) -> DataFrame:
    f = Forum.load(spark, base)
    return reports.mutual_like_pairs(f.questions, f.question_likes)


def suggest_existing_questions(spark: SparkSession, base: str) -> DataFrame:
    return suggestions.suggest_existing_questions(Forum.load(spark, base).questions,
                                                  read_batch(spark, base, "question_imports"))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return journeys.user_sessions(journeys.actions(Forum.load(spark, base), _times(spark, base)))


def follow_like_reply_funnel(spark: SparkSession, base: str) -> DataFrame:
    return journeys.follow_like_reply_funnel(journeys.actions(Forum.load(spark, base), _times(spark, base)))


def common_first_steps(spark: SparkSession, base: str, min_users: int = 20) -> DataFrame:
    return journeys.common_first_steps(journeys.actions(Forum.load(spark, base), _times(spark, base)), min_users)


def like_bursts(spark: SparkSession, base: str) -> DataFrame:
    return bursts.like_bursts(Forum.load(spark, base).question_likes, _times(spark, base)["question_likes"])


def search_questions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """What the forum already holds on the title of each question to be imported."""
    f = Forum.load(spark, base)
    return search.search_titles(f.questions, f.replies, read_batch(spark, base, "question_imports"), k)


def question_text_when_liked(spark: SparkSession, base: str) -> DataFrame:
    f = Forum.load(spark, base)
    return history.question_text_when_liked(f.question_likes, _times(spark, base)["question_likes"], f.questions,
                                            read_batch(spark, base, "question_saves"))


def merge_duplicate_questions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the four tables after the merge to one folder and return the report, as written there."""
    out = out or fresh_dir(spark, "merged")
    tables, report = merging.merge_duplicate_questions(Forum.load(spark, base))
    for name, table in tables.items():
        write_new(table, table_path(out, name))
    return write_new(report, f"{out}/merged")


def consistent_store_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the five consistent tables to one folder and return the rows left out, as written there."""
    out = out or fresh_dir(spark, "consistent")
    tables, removed = consistency.consistent_store(Forum.load(spark, base))
    for name, table in tables.items():
        write_new(table, table_path(out, name))
    return write_new(removed, f"{out}/removed")
