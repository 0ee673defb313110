"""When things happened: activity per question and day, follow digests and user retention.

Store rows carry no time; a time table gives the creation time of each id.  Days and
weeks are counted from the epoch, so they are UTC days whatever the session's time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id, stored_ids

KINDS = {"likes": "question_likes", "follows": "question_follows", "replies": "replies"}


def epoch_day(moment: str) -> Column:
    return F.floor(F.unix_seconds(moment) / 86400).cast("int")


def timed(rows: DataFrame, times: DataFrame) -> DataFrame:
    """One row per id with its ``created_at``; rows without a time are left out."""
    known = times.where(F.col("created_at").isNotNull()).select("id", "created_at")
    return once_by_id(rows).join(known, "id")


def question_activity_timeline(tables, times: dict[str, DataFrame]) -> DataFrame:
    """Likes, follows and replies per question and UTC day; ``times`` is keyed like ``tables``."""
    per_kind = [
        timed(tables.table(table).select("id", "question_id"), times[table])
        .select("question_id", epoch_day("created_at").alias("_day"), F.lit(kind).alias("_kind"))
        for kind, table in KINDS.items()]
    counts = [F.count_if(F.col("_kind") == kind).alias(kind) for kind in KINDS]
    return (reduce(DataFrame.unionByName, per_kind).groupBy("question_id", "_day").agg(*counts)
            .select("question_id", F.date_from_unix_date("_day").alias("day"), *KINDS))


def weekly_follow_digest(tables, reply_times: DataFrame) -> DataFrame:
    """Per user and followed question: replies by others in the last seven days, and the latest of them.

    Replies are summed per question first and the follower's own are taken off, so followers
    are never paired with single replies.
    """
    replies = timed(tables.replies.select("id", "question_id", "user_id"), reply_times)
    last = replies.agg(F.max(epoch_day("created_at"))).first()[0]
    week = replies.where(epoch_day("created_at") > F.lit(last).cast("int") - 7)
    per_writer = week.groupBy("question_id", "user_id").agg(
        F.count(F.lit(1)).alias("_own"), F.max("created_at").alias("_at"))
    leading = per_writer.groupBy("question_id").agg(
        F.sum("_own").alias("_all"), F.max(F.struct("_at", "user_id")).alias("_first"))
    others = (per_writer.join(leading.select("question_id", F.col("_first.user_id").alias("_writer")), "question_id")
              .where(~F.col("user_id").eqNullSafe(F.col("_writer")))
              .groupBy("question_id").agg(F.max("_at").alias("_second")))
    per_question = leading.join(others, "question_id", "left")
    followers = (tables.question_follows.select("user_id", "question_id").distinct()
                 .join(stored_ids(tables.users).withColumnRenamed("id", "user_id"), "user_id", "left_semi")
                 .join(stored_ids(tables.questions).withColumnRenamed("id", "question_id"), "question_id", "left_semi"))
    own = per_writer.select("question_id", "user_id", "_own")
    return (followers.join(per_question, "question_id").join(own, ["question_id", "user_id"], "left")
            .withColumn("new_replies", F.col("_all") - F.coalesce("_own", F.lit(0))).where(F.col("new_replies") > 0)
            .select("user_id", "question_id", "new_replies",
                    F.when(F.col("_first.user_id") == F.col("user_id"), F.col("_second"))
                    .otherwise(F.col("_first._at")).alias("latest_reply_at")))


def weekly_user_retention(tables, times: dict[str, DataFrame]) -> DataFrame:
    """Users of each starting week who are active in it and in later weeks (weeks start on Monday)."""
    day = epoch_day("created_at")
    monday = day - F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    active = reduce(DataFrame.unionByName, [
        timed(tables.table(table).select("id", "user_id"), times[table]).select("user_id", monday.alias("_week"))
        for table in KINDS.values()]).distinct()
    active = active.join(stored_ids(tables.users).withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    # One short list of weeks per user.
    users = active.groupBy("user_id").agg(F.collect_set("_week").alias("_weeks"))
    weekly = (users.select(F.array_min("_weeks").alias("_cohort"), F.explode("_weeks").alias("_week"))
              .groupBy("_cohort", "_week").agg(F.count(F.lit(1)).alias("active_users")))
    in_cohort = F.max(F.when(F.col("_week") == F.col("_cohort"), F.col("active_users"))).over(Window.partitionBy("_cohort"))
    return weekly.withColumn("cohort_users", in_cohort).select(
        F.date_from_unix_date("_cohort").alias("cohort_week"),
        ((F.col("_week") - F.col("_cohort")) / 7).cast("bigint").alias("weeks_later"), "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))
