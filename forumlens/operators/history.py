"""Question texts as they stood at an earlier time, from the stored texts and the log of saves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.ranking import latest_so_far
from forumlens.functions.rows import once_wide, stored_ids
from forumlens.operators.activity import timed


def question_edits(question_saves: DataFrame) -> DataFrame:
    """Saves that overwrite a question, one row per ``seq``."""
    required = ("id", "title", "body", "user_id")
    return once_wide(question_saves.dropna(subset=list(required)), key="seq", copies_share_key=True)


def question_text_when_liked(likes: DataFrame, like_times: DataFrame, questions: DataFrame, question_saves: DataFrame) -> DataFrame:
    """Every timed like of a stored question with the text that its user saw.

    That is the text of the latest edit saved no later than the like, the highest ``seq`` among edits saved at
    once.  ``save_seq`` names it; it is null where the question had not been edited, and the stored text
    counts, with one row for each version that is stored.  Likes and edits meet by id and time only; the
    texts are looked up at the end.
    """
    liked = timed(likes.select("id", "question_id"), like_times).join(
        stored_ids(questions).withColumnRenamed("id", "question_id"), "question_id", "left_semi")
    edits = question_edits(question_saves)
    # At one moment edits come before likes.
    moments = liked.select("question_id", F.col("created_at").alias("_at"), F.lit(1).alias("_kind"), F.col("id").alias("_no"),
                           F.lit(None).cast("bigint").alias("_edit")).unionByName(
        edits.select(F.col("id").alias("question_id"), F.col("saved_at").alias("_at"), F.lit(0).alias("_kind"), F.col("seq").alias("_no"),
                     F.col("seq").alias("_edit")))
    seen = (latest_so_far(moments, "question_id", ["_at", "_kind", "_no"], "_edit", "save_seq").where("_kind = 1")
            .select(F.col("_no").alias("like_id"), "question_id", "save_seq"))
    columns = ["like_id", "question_id", "save_seq", "title", "body"]
    edited = seen.join(edits.select(F.col("seq").alias("save_seq"), "title", "body"), "save_seq")
    stored = once_wide(questions.select(F.col("id").alias("question_id"), "title", "body"), key="question_id")
    return edited.select(columns).unionByName(seen.where("save_seq is null").join(stored, "question_id").select(columns))
