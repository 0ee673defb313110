"""Rankings and top-n reports.

Counts are built per question (partial aggregation), restricted to stored
questions with a semi-join, ranked, and only then joined to the question text,
so the text of at most n questions is ever touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.ranking import top_n
from forumlens.functions.rows import once_by_id, stored_ids
from forumlens.operators.metrics import _karma_parts, edge_counts


def _one_version(questions: DataFrame, ids: DataFrame, cols: list[str]) -> DataFrame:
    """One stored version per requested question id (the least one, so reruns agree)."""
    versions = questions.select("id", *cols).join(ids, "id", "left_semi")
    return versions.groupBy("id").agg(F.min(F.struct(*cols)).alias("_v")).select("id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def _ranked(questions: DataFrame, counts: DataFrame, count_col: str, n: int, descending: bool) -> DataFrame:
    present = counts.withColumnRenamed("question_id", "id").join(stored_ids(questions), "id", "left_semi")
    if descending:
        order = [F.col(count_col).desc(), F.col("id").desc()]
    else:
        order = [F.col(count_col).asc(), F.col("id").asc()]
    return top_n(present, order, n)


def most_edged_questions(questions: DataFrame, edges: DataFrame, count_col: str, n: int,
                         descending: bool = False, dedupe: bool = True) -> DataFrame:
    """The n questions with the fewest (or most) edges, ties by id in the same direction."""
    ranked = _ranked(questions, edge_counts(edges, count_col, dedupe), count_col, n, descending)
    text = _one_version(questions, ranked.select("id"), ["title", "body", "user_id"])
    return ranked.join(text, "id").select("rank", "id", "title", "body", "user_id",
                                          F.col(count_col).cast("bigint").alias(count_col))


def most_followed_questions(questions: DataFrame, follows: DataFrame, n: int, descending: bool = False) -> DataFrame:
    """Followed questions by follow count, ascending by default as the source sorts."""
    return most_edged_questions(questions, follows, "num_follows", n, descending, dedupe=False)


def most_liked_questions(questions: DataFrame, likes: DataFrame, n: int, descending: bool = False) -> DataFrame:
    """Liked questions by like count, ascending by default as the source sorts."""
    return most_edged_questions(questions, likes, "num_likes", n, descending, dedupe=True)


def front_page_questions(questions: DataFrame, likes: DataFrame, users: DataFrame, replies: DataFrame,
                         n: int = 10) -> DataFrame:
    """The n most liked questions with author names and reply counts."""
    ranked = _ranked(questions, edge_counts(likes, "num_likes"), "num_likes", n, descending=True)
    ids = ranked.select("id")
    text = _one_version(questions, ids, ["title", "user_id"])
    replies_n = (once_by_id(replies.select("id", "question_id"))
                 .join(ids.withColumnRenamed("id", "question_id"), "question_id", "left_semi")
                 .groupBy("question_id").agg(F.count(F.lit(1)).alias("num_replies")))
    authors = users.select(F.col("id").alias("_uid"), F.col("f_name").alias("author_f_name"),
                           F.col("l_name").alias("author_l_name"))
    out = (ranked.join(text, "id")
           .join(authors, F.col("user_id") == F.col("_uid"), "left")
           .join(replies_n, F.col("id") == F.col("question_id"), "left"))
    return out.select("rank", "id", "title", "user_id", "author_f_name", "author_l_name",
                      F.col("num_likes").cast("bigint").alias("num_likes"),
                      F.coalesce("num_replies", F.lit(0)).cast("bigint").alias("num_replies"))


def karma_leaderboard(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """The n users with the highest average karma, ties by the lowest user id."""
    parts = _karma_parts(questions, likes, include_unliked=False)
    karma = (parts.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
             .select("user_id", (F.col("likes_received").cast("double") / F.col("rated").cast("double")).alias("average_karma")))
    ranked = top_n(karma, [F.col("average_karma").desc(), F.col("user_id").asc()], n)
    names = users.select(F.col("id").alias("user_id"), "f_name", "l_name")
    return ranked.join(names, "user_id").select("rank", "user_id", "f_name", "l_name", "average_karma")


def top_repliers_per_question(replies: DataFrame, k: int = 3) -> DataFrame:
    """Per question, the k users with most replies on it, ties by the lowest user id."""
    counts = (once_by_id(replies.select("id", "question_id", "user_id"))
              .groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("num_replies")))
    order = Window.partitionBy("question_id").orderBy(F.col("num_replies").desc(), F.col("user_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
    if k >= 0:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("question_id", "user_id", F.col("num_replies").cast("bigint"), "rank")


def first_reply_per_question(replies: DataFrame) -> DataFrame:
    """Per question with replies, the reply with the lowest id."""
    first = replies.where(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.min(F.struct("id", "body", "parent_id", "user_id")).alias("_r")
    )
    return first.select("question_id", *[F.col(f"_r.{c}").alias(c) for c in ("id", "body", "parent_id", "user_id")])
