"""Key sets the jobs look up: the ids and names the save batches refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_batch, read_forum_table


def _distinct(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("key_id")).where(F.col("key_id").isNotNull()).distinct()


def edited_question_ids(spark: SparkSession, base: str) -> DataFrame:
    """Question ids that question saves try to overwrite (some name no question)."""
    return _distinct(read_batch(spark, base, "question_saves"), "id")


def saving_author_ids(spark: SparkSession, base: str) -> DataFrame:
    """Author ids that question saves name."""
    return _distinct(read_batch(spark, base, "question_saves"), "user_id")


def edited_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """User ids that user saves try to overwrite."""
    return _distinct(read_batch(spark, base, "user_saves"), "id")


def replying_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Author ids that reply saves name."""
    return _distinct(read_batch(spark, base, "reply_saves"), "user_id")


def replied_question_ids(spark: SparkSession, base: str) -> DataFrame:
    """Question ids that reply saves answer."""
    return _distinct(read_batch(spark, base, "reply_saves"), "question_id")


def name_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Every stored (f_name, l_name) pair, as stored and lower-cased.

    The lower-cased spellings match only users who stored them that way, which
    is how exact name lookup treats case.
    """
    users = read_forum_table(spark, base, "users").select("f_name", "l_name")
    lowered = users.select(F.lower("f_name").alias("f_name"), F.lower("l_name").alias("l_name"))
    return users.unionByName(lowered).distinct()
