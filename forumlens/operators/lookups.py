"""Lookups by primary key, by name and by author.

Each lookup answers for many requested keys in one plan.  A list of keys
becomes an ``IN`` filter that reaches the Parquet scan; a DataFrame of keys
becomes a join that the adaptive planner broadcasts when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.keys import check_ids, key_frame, pair_frame
from forumlens.functions.rows import once, once_wide
from forumlens.sources.schema import FORUM_TABLES


def _select_keys(df: DataFrame, column: str, ids) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``ids``; nulls never match."""
    if isinstance(ids, DataFrame):
        keys = key_frame(df.sparkSession, ids, "_key")
        return df.join(keys, df[column] == keys["_key"], "left_semi")
    wanted = [value for value in check_ids(ids) if value is not None]
    return df.where(F.col(column).isin(wanted)) if wanted else df.where(F.lit(False))


def _with_key(df: DataFrame, column: str, ids) -> DataFrame:
    """``df`` rows matching ``ids`` on ``column``, with the matched id as ``key_id``."""
    return _select_keys(df, column, ids).withColumn("key_id", F.col(column))


def find_by_id(table: DataFrame, ids, table_name: str = "questions") -> DataFrame:
    """Each distinct stored row of one forum table whose id is requested."""
    columns = FORUM_TABLES[table_name].names
    return once(_select_keys(table.select(*columns), "id", ids))


def user_by_name(users: DataFrame, names) -> DataFrame:
    """For each requested (f_name, l_name), the lowest id of a user with exactly that name."""
    wanted = pair_frame(users.sparkSession, names, ("f_name", "l_name"))
    matches = users.join(wanted, ["f_name", "l_name"], "left_semi")
    return matches.groupBy("f_name", "l_name").agg(F.min("id").alias("id"))


def question_by_author(questions: DataFrame, ids, first_only: bool = True) -> DataFrame:
    """Questions of each requested author: the lowest question id only, or all of them."""
    columns = ["id", "title", "body", "user_id"]
    if not first_only:
        return _with_key(once_wide(_select_keys(questions.select(*columns), "user_id", ids)), "user_id", ids).select("key_id", *columns)
    firsts = _with_key(questions.select("id", "user_id"), "user_id", ids).groupBy("key_id").agg(F.min("id").alias("id"))
    stored = once_wide(questions.select(*columns).join(firsts.select("id").distinct(), "id", "left_semi"))
    return firsts.join(stored, "id").select("key_id", *columns)


def replies_by_user(replies: DataFrame, ids) -> DataFrame:
    """Each distinct stored reply written by a requested user."""
    return once(_select_keys(replies.select(*FORUM_TABLES["replies"].names), "user_id", ids))


def replies_by_question(replies: DataFrame, ids) -> DataFrame:
    """Each distinct stored reply on a requested question, at any depth."""
    return once(_select_keys(replies.select(*FORUM_TABLES["replies"].names), "question_id", ids))
