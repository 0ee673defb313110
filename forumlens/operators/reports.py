"""Absence and self-reference reports: what the rankings and lookups never show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id, question_authors
from forumlens.sources.sinks import materialize


def _question_rows(questions: DataFrame) -> DataFrame:
    """One (question_id, user_id) per stored question id, the author from one version."""
    return (questions.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.min("user_id").alias("user_id")).withColumnRenamed("id", "question_id"))


def unanswered_questions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Stored questions no reply answers."""
    answered = replies.select("question_id").where(F.col("question_id").isNotNull()).distinct()
    return _question_rows(questions).join(answered, "question_id", "left_anti")


def unliked_questions(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Stored questions no like row points at."""
    liked = likes.select("question_id").where(F.col("question_id").isNotNull()).distinct()
    return _question_rows(questions).join(liked, "question_id", "left_anti")


def users_without_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    """Users who never asked a question."""
    authors = questions.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return users.select("id", "f_name", "l_name").join(authors, "id", "left_anti")


def self_likes(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """Likes whose liker authored the liked question."""
    kept = once_by_id(likes.select("id", "user_id", "question_id")).where(F.col("user_id").isNotNull())
    authored = question_authors(questions).select(F.col("id").alias("question_id"), "user_id")
    return kept.join(authored, ["question_id", "user_id"], "left_semi").select(
        F.col("id").alias("like_id"), "user_id", "question_id")


def author_replies_on_own_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """Replies written by the author of the question they answer."""
    stored = once_by_id(replies.select("id", "question_id", "parent_id", "user_id"))
    authored = question_authors(questions).select(F.col("id").alias("question_id"), "user_id")
    return stored.join(authored, ["question_id", "user_id"], "left_semi").select(
        F.col("id").alias("reply_id"), "question_id", "user_id", F.col("parent_id").isNull().alias("is_root"))


def mutual_like_pairs(questions: DataFrame, likes: DataFrame, min_likes: int = 3) -> DataFrame:
    """Pairs of users who each gave at least ``min_likes`` likes to the other's questions.

    Likes are summed per user and question before authors are joined, so a question with very
    many likes adds one row per liker.
    """
    given = (once_by_id(likes.select("id", "user_id", "question_id")).where(F.col("user_id").isNotNull())
             .groupBy("question_id", F.col("user_id").alias("_liker")).agg(F.count(F.lit(1)).alias("_n")))
    authored = question_authors(questions).where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("question_id"), F.col("user_id").alias("_author"))
    between = materialize(given.join(authored, "question_id").where(F.col("_liker") != F.col("_author"))
                          .groupBy("_liker", "_author").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= min_likes))
    up = between.where(F.col("_liker") < F.col("_author")).toDF("user_a", "user_b", "likes_a_to_b")
    down = between.where(F.col("_liker") > F.col("_author")).toDF("user_b", "user_a", "likes_b_to_a")
    return up.join(down, ["user_a", "user_b"])
