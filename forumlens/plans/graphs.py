"""Jobs over the user graphs of replies and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import contacts, graph
from forumlens.sources.tables import Forum, read_forum_table


def reply_network_edges(spark: SparkSession, base: str) -> DataFrame:
    return graph.reply_network_edges(read_forum_table(spark, base, "replies"))


def user_reply_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.user_reply_components(read_forum_table(spark, base, "replies"))


def author_influence_rank(spark: SparkSession, base: str) -> DataFrame:
    return graph.author_influence_rank(read_forum_table(spark, base, "question_likes"),
                                       read_forum_table(spark, base, "questions"))


def user_reply_reach(spark: SparkSession, base: str) -> DataFrame:
    return graph.user_reply_reach(read_forum_table(spark, base, "replies"))


def discussion_circles(spark: SparkSession, base: str) -> DataFrame:
    return contacts.discussion_circles(read_forum_table(spark, base, "replies"))


def hops_to_experts(spark: SparkSession, base: str, min_karma: float = 50) -> DataFrame:
    f = Forum.load(spark, base)
    return contacts.hops_to_experts(f.users, f.questions, f.question_likes, f.replies, min_karma)
