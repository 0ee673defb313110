"""Jobs over reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import threads
from forumlens.sources.tables import Forum, read_forum_table


def _replies(spark: SparkSession, base: str) -> DataFrame:
    return read_forum_table(spark, base, "replies")


def reply_thread_depth(spark: SparkSession, base: str) -> DataFrame:
    return threads.reply_thread_depth(_replies(spark, base))


def broken_threads(spark: SparkSession, base: str) -> DataFrame:
    return threads.broken_threads(_replies(spark, base))


def reply_ancestors(spark: SparkSession, base: str) -> DataFrame:
    return threads.reply_ancestors(_replies(spark, base))


def reply_subtree_size(spark: SparkSession, base: str) -> DataFrame:
    return threads.reply_subtree_size(_replies(spark, base))


def thread_reading_order(spark: SparkSession, base: str) -> DataFrame:
    return threads.thread_reading_order(_replies(spark, base))


def thread_participants(spark: SparkSession, base: str) -> DataFrame:
    return threads.thread_participants(_replies(spark, base))


def cross_question_replies(spark: SparkSession, base: str) -> DataFrame:
    return threads.cross_question_replies(_replies(spark, base))


def largest_threads(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten largest well-formed threads with their question titles and root authors."""
    f = Forum.load(spark, base)
    return threads.largest_threads(f.replies, f.questions, f.users, n)
