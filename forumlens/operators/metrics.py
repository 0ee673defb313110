"""Counts and averages over follows, likes and replies.

Edges are always counted per question first (a map-side partial aggregate),
then joined: a question holding a tenth of all likes becomes one row before
any join sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.keys import key_frame
from forumlens.functions.rows import once_by_id, question_authors, stored_ids
from forumlens.operators.lookups import _select_keys


def edge_counts(edges: DataFrame, name: str, dedupe: bool = True) -> DataFrame:
    """``(question_id, name)``: edge rows per question; likes equal in id count once."""
    rows = edges.select("id", "question_id")
    if dedupe:
        rows = once_by_id(rows)
    return rows.groupBy("question_id").agg(F.count(F.lit(1)).alias(name))


def _likes_of_existing_users(likes: DataFrame, users: DataFrame) -> DataFrame:
    kept = once_by_id(likes.select("id", "user_id", "question_id"))
    return kept.join(users.select(F.col("id").alias("_uid")), F.col("user_id") == F.col("_uid"), "left_semi")


def num_likes_for_question(likes: DataFrame, users: DataFrame, ids) -> DataFrame:
    """Like count of each requested question id, counting likes whose user exists; 0 when none."""
    wanted = key_frame(likes.sparkSession, ids, "question_id").where(F.col("question_id").isNotNull())
    counted = edge_counts(_likes_of_existing_users(_select_keys(likes, "question_id", ids), users), "num_likes", False)
    return wanted.join(counted, "question_id", "left").select(
        "question_id", F.coalesce("num_likes", F.lit(0)).cast("bigint").alias("num_likes")
    )


def question_num_likes(questions: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    """Like count of every stored question, counting likes whose user exists."""
    receivers = stored_ids(questions).withColumnRenamed("id", "question_id")
    counted = edge_counts(_likes_of_existing_users(likes, users), "num_likes", False)
    return receivers.join(counted, "question_id", "left").select(
        "question_id", F.coalesce("num_likes", F.lit(0)).cast("bigint").alias("num_likes")
    )


def _karma_parts(questions: DataFrame, likes: DataFrame, include_unliked: bool) -> DataFrame:
    """Per author: ``likes_received`` and ``rated`` (the question ids that enter the average)."""
    authored = question_authors(questions).where(F.col("user_id").isNotNull())
    counts = edge_counts(likes, "n")
    how = "left" if include_unliked else "inner"
    joined = authored.join(counts, authored["id"] == counts["question_id"], how)
    return joined.groupBy("user_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("likes_received"),
        F.count(F.lit(1)).alias("rated"),
    )


def user_average_karma(users: DataFrame, questions: DataFrame, likes: DataFrame,
                       include_unliked: bool = False) -> DataFrame:
    """Likes received per authored question, for every user.

    By default only questions with at least one like enter the denominator, so
    questions with 4 and 0 likes average 4.0; ``include_unliked`` counts the
    unliked ones as zero (2.0).  Users with nothing to average get null.
    """
    parts = _karma_parts(questions, likes, include_unliked)
    receivers = users.select(F.col("id").alias("user_id"))
    return receivers.join(parts, "user_id", "left").select(
        "user_id",
        F.try_divide(F.col("likes_received").cast("double"), F.col("rated").cast("double")).alias("average_karma"),
    )


def question_engagement(questions: DataFrame, follows: DataFrame, likes: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per stored question: follows, likes, replies, distinct repliers, thread roots."""
    receivers = stored_ids(questions).withColumnRenamed("id", "question_id")
    follow_n = edge_counts(follows, "num_follows", dedupe=False)
    like_n = edge_counts(likes, "num_likes")
    stored = once_by_id(replies.select("id", "question_id", "parent_id", "user_id"))
    reply_n = stored.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.countDistinct("user_id").alias("num_repliers"),
        F.count(F.when(F.col("parent_id").isNull(), 1)).alias("num_threads"),
    )
    out = receivers
    for part in (follow_n, like_n, reply_n):
        out = out.join(part, "question_id", "left")
    counts = ["num_follows", "num_likes", "num_replies", "num_repliers", "num_threads"]
    return out.select("question_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def user_activity_summary(users: DataFrame, questions: DataFrame, replies: DataFrame,
                          follows: DataFrame, likes: DataFrame) -> DataFrame:
    """One row per user: questions asked, replies written, follows and likes given, likes received, karma."""
    receivers = users.select(F.col("id").alias("user_id"))
    asked = (question_authors(questions).where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.countDistinct("id").alias("questions_asked")))
    written = (once_by_id(replies.select("id", "user_id"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("replies_written")))
    followed = follows.groupBy("user_id").agg(F.count(F.lit(1)).alias("follows_given"))
    liked = (once_by_id(likes.select("id", "user_id"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("likes_given")))
    karma = _karma_parts(questions, likes, include_unliked=False)
    out = receivers
    for part in (asked, written, followed, liked, karma):
        out = out.join(part, "user_id", "left")
    counts = ["questions_asked", "replies_written", "follows_given", "likes_given", "likes_received"]
    return out.select(
        "user_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.try_divide(F.col("likes_received").cast("double"), F.col("rated").cast("double")).alias("average_karma"),
    )


def follower_like_conversion(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """For each followed question: distinct followers, how many of them like it, and the share."""
    followers = follows.select("question_id", "user_id").where(F.col("user_id").isNotNull()).distinct()
    likers = (once_by_id(likes.select("id", "question_id", "user_id"))
              .select("question_id", "user_id").where(F.col("user_id").isNotNull()).distinct()
              .withColumn("_likes", F.lit(1)))
    joined = followers.join(likers, ["question_id", "user_id"], "left")
    per_q = joined.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("followers"),
        F.count("_likes").alias("followers_who_like"),
    )
    # Questions whose follows all carry a null user still have a row, with zero followers.
    all_q = follows.select("question_id").distinct()
    out = all_q.join(per_q, "question_id", "left").select(
        "question_id",
        F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
        F.coalesce("followers_who_like", F.lit(0)).cast("bigint").alias("followers_who_like"),
    )
    return out.withColumn("share", F.try_divide(F.col("followers_who_like").cast("double"),
                                                F.col("followers").cast("double")))
