"""Jobs for lookups, navigation, counts, rankings and absence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import lookups, metrics, rankings, relations, reports
from forumlens.plans import requests as req
from forumlens.sources.tables import Forum

TOP_N = 10


def _forum(spark: SparkSession, base: str) -> Forum:
    return Forum.load(spark, base)


# ---- scans and lookups ----------------------------------------------------------

def scan_all(spark: SparkSession, base: str, table: str = "questions") -> DataFrame:
    """Every stored row of one table, typed by its declared schema."""
    return _forum(spark, base).table(table)


def find_by_id(spark: SparkSession, base: str, table: str = "questions") -> DataFrame:
    """Questions that question saves name by id."""
    return lookups.find_by_id(_forum(spark, base).table(table), req.edited_question_ids(spark, base), table)


def user_by_name(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return lookups.user_by_name(f.users, req.name_spellings(spark, base))


def question_by_author(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return lookups.question_by_author(f.questions, req.saving_author_ids(spark, base))


def question_by_author_all(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return lookups.question_by_author(f.questions, req.saving_author_ids(spark, base), first_only=False)


def replies_by_user(spark: SparkSession, base: str) -> DataFrame:
    return lookups.replies_by_user(_forum(spark, base).replies, req.replying_user_ids(spark, base))


def replies_by_question(spark: SparkSession, base: str) -> DataFrame:
    return lookups.replies_by_question(_forum(spark, base).replies, req.replied_question_ids(spark, base))


# ---- navigation ------------------------------------------------------------------

def followers_for_question(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.followers_for_question(f.question_follows, f.users, req.edited_question_ids(spark, base))


def followed_questions_for_user(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.followed_questions_for_user(f.question_follows, f.questions, req.edited_user_ids(spark, base))


def likers_for_question(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.likers_for_question(f.question_likes, f.users, req.edited_question_ids(spark, base))


def liked_questions_for_user(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.liked_questions_for_user(f.question_likes, f.questions, req.edited_user_ids(spark, base))


def question_author(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.question_author(f.questions, f.users)


def reply_author(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.reply_author(f.replies, f.users)


def reply_question(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.reply_question(f.replies, f.questions)


def reply_parent(spark: SparkSession, base: str) -> DataFrame:
    return relations.reply_parent(_forum(spark, base).replies)


def reply_children(spark: SparkSession, base: str) -> DataFrame:
    return relations.reply_children(_forum(spark, base).replies)


def user_authored_questions(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.user_authored_questions(f.users, f.questions)


def user_authored_replies(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.user_authored_replies(f.users, f.replies)


def user_followed_questions(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.user_followed_questions(f.users, f.question_follows, f.questions)


def user_liked_questions(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.user_liked_questions(f.users, f.question_likes, f.questions)


def question_replies(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.question_replies(f.questions, f.replies)


def question_followers(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.question_followers(f.questions, f.question_follows, f.users)


def question_likers(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return relations.question_likers(f.questions, f.question_likes, f.users)


# ---- counts ----------------------------------------------------------------------

def num_likes_for_question(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.num_likes_for_question(f.question_likes, f.users, req.edited_question_ids(spark, base))


def question_num_likes(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.question_num_likes(f.questions, f.question_likes, f.users)


def user_average_karma(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.user_average_karma(f.users, f.questions, f.question_likes)


def user_average_karma_all(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.user_average_karma(f.users, f.questions, f.question_likes, include_unliked=True)


def question_engagement(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.question_engagement(f.questions, f.question_follows, f.question_likes, f.replies)


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.user_activity_summary(f.users, f.questions, f.replies, f.question_follows, f.question_likes)


def follower_like_conversion(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return metrics.follower_like_conversion(f.question_follows, f.question_likes)


# ---- rankings --------------------------------------------------------------------

def most_followed_questions(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    f = _forum(spark, base)
    return rankings.most_followed_questions(f.questions, f.question_follows, n)


def most_liked_questions(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    f = _forum(spark, base)
    return rankings.most_liked_questions(f.questions, f.question_likes, n)


def question_most_followed(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """The question-level name of the least-followed ranking."""
    return most_followed_questions(spark, base, n)


def question_most_liked(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """The question-level name of the least-liked ranking."""
    return most_liked_questions(spark, base, n)


def most_followed_questions_desc(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    f = _forum(spark, base)
    return rankings.most_followed_questions(f.questions, f.question_follows, n, descending=True)


def most_liked_questions_desc(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    f = _forum(spark, base)
    return rankings.most_liked_questions(f.questions, f.question_likes, n, descending=True)


def front_page_questions(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    f = _forum(spark, base)
    return rankings.front_page_questions(f.questions, f.question_likes, f.users, f.replies, n)


def karma_leaderboard(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    f = _forum(spark, base)
    return rankings.karma_leaderboard(f.users, f.questions, f.question_likes, n)


def top_repliers_per_question(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return rankings.top_repliers_per_question(_forum(spark, base).replies, k)


def first_reply_per_question(spark: SparkSession, base: str) -> DataFrame:
    return rankings.first_reply_per_question(_forum(spark, base).replies)


# ---- absence and self-reference -------------------------------------------------

def unanswered_questions(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return reports.unanswered_questions(f.questions, f.replies)


def unliked_questions(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return reports.unliked_questions(f.questions, f.question_likes)


def users_without_questions(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return reports.users_without_questions(f.users, f.questions)


def self_likes(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return reports.self_likes(f.question_likes, f.questions)


def author_replies_on_own_question(spark: SparkSession, base: str) -> DataFrame:
    f = _forum(spark, base)
    return reports.author_replies_on_own_question(f.replies, f.questions)
