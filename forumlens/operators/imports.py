"""Loads that name their references by text: an author's first name, a title, a body.

Each name resolves to the lowest id whose text equals it exactly (case,
spaces and code points all count).  Texts are compared by their SHA-256 digest
and grouped before any join, so no stored body is shuffled and a stock phrase
shared by millions of replies is one row.  Resolved batches are materialized,
as several tables are written from each.  Rows whose required reference
resolves to nothing are refused with the reason and the text that failed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.writes import largest_id, number_rows
from forumlens.sources.schema import FORUM_TABLES
from forumlens.sources.sinks import materialize

_Q = FORUM_TABLES["questions"].names
_R = FORUM_TABLES["replies"].names
_E = FORUM_TABLES["question_likes"].names


@dataclass(frozen=True)
class ImportResult:
    """Accepted rows with their new ids, refused rows with reasons, and the grown tables."""

    accepted: DataFrame
    refused: DataFrame
    tables: dict[str, DataFrame]


def lowest_id_by(store: DataFrame, text_col: str, out: str) -> DataFrame:
    """``(_text, out)``: per digest of a stored text, the lowest id holding exactly that text."""
    return (store.where(F.col(text_col).isNotNull()).groupBy(_digest(text_col).alias("_text"))
            .agg(F.min("id").alias(out)))


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(F.col(column), 256))


def _resolve(batch: DataFrame, batch_col: str, store: DataFrame, store_col: str, out: str) -> DataFrame:
    found = lowest_id_by(store, store_col, out)
    return batch.join(found, _digest(batch_col) == F.col("_text"), "left").drop("_text")


def import_questions_by_author_name(users: DataFrame, questions: DataFrame, imports: DataFrame) -> ImportResult:
    """New questions whose author is named by first name; ids continue after the largest stored id."""
    resolved = _resolve(imports.select("seq", "title", "body", "author_f_name"), "author_f_name",
                        users, "f_name", "user_id")
    resolved = materialize(resolved)
    refused = resolved.where(F.col("user_id").isNull()).select(
        "seq", F.lit("unknown_author").alias("reason"), F.col("author_f_name").alias("failed_value"))
    accepted = number_rows(resolved.where(F.col("user_id").isNotNull()), largest_id(questions))
    accepted = accepted.select("seq", "id", "title", "body", "user_id")
    grown = questions.select(*_Q).unionByName(accepted.select(*_Q))
    return ImportResult(accepted, refused, {"questions": grown})


def import_replies_by_natural_key(users: DataFrame, questions: DataFrame, replies: DataFrame,
                                  imports: DataFrame) -> ImportResult:
    """New replies naming question by title, author by first name and parent by body."""
    batch = imports.select("seq", "body", "question_title", "parent_body", "author_f_name")
    batch = _resolve(batch, "question_title", questions, "title", "question_id")
    batch = materialize(_resolve(batch, "author_f_name", users, "f_name", "user_id"))
    reason = F.coalesce(F.when(F.col("question_id").isNull(), F.lit("unknown_question")),
                        F.when(F.col("user_id").isNull(), F.lit("unknown_author")))
    failed = F.coalesce(F.when(F.col("question_id").isNull(), F.col("question_title")),
                        F.when(F.col("user_id").isNull(), F.col("author_f_name")))
    refused = batch.where(reason.isNotNull()).select("seq", reason.alias("reason"), failed.alias("failed_value"))
    accepted = number_rows(batch.where(reason.isNull()), largest_id(replies))

    # Parent: the lowest stored reply with that body; stored ids all precede new ids.
    linked = _resolve(accepted, "parent_body", replies, "body", "_stored_parent")
    # Otherwise the first accepted import with that body, if it comes earlier in the batch.
    first_new = (accepted.groupBy(_digest("body").alias("_pbody")).agg(F.min(F.struct("seq", "id")).alias("_first"))
                 .select("_pbody", F.col("_first.seq").alias("_pseq"),
                         F.col("_first.id").alias("_pid")))
    linked = linked.join(first_new, _digest("parent_body") == F.col("_pbody"), "left")
    parent = F.coalesce(F.col("_stored_parent"), F.when(F.col("_pseq") < F.col("seq"), F.col("_pid")))
    out = materialize(linked.select("seq", "id", "body", "question_id", parent.alias("parent_id"), "user_id"))
    grown = replies.select(*_R).unionByName(out.select(*_R))
    return ImportResult(out, refused, {"replies": grown})


def import_edges_by_natural_key(users: DataFrame, questions: DataFrame, follows: DataFrame, likes: DataFrame,
                                imports: DataFrame) -> ImportResult:
    """New follows and likes naming the user by first name and the question by title or body."""
    batch = imports.select("seq", "kind", "user_f_name", "question_title", "question_body")
    batch = _resolve(batch, "user_f_name", users, "f_name", "user_id")
    batch = _resolve(batch, "question_title", questions, "title", "_by_title")
    batch = _resolve(batch, "question_body", questions, "body", "_by_body")
    by_title = F.col("question_title").isNotNull()
    batch = materialize(batch.withColumn("question_id", F.when(by_title, F.col("_by_title")).otherwise(F.col("_by_body"))))
    valid_kind = F.col("kind").isin("follow", "like")
    reason = F.coalesce(F.when(~valid_kind | F.col("kind").isNull(), F.lit("invalid_kind")),
                        F.when(F.col("user_id").isNull(), F.lit("unknown_user")),
                        F.when(F.col("question_id").isNull(), F.lit("unknown_question")))
    failed = F.coalesce(F.when(~valid_kind | F.col("kind").isNull(), F.col("kind")),
                        F.when(F.col("user_id").isNull(), F.col("user_f_name")),
                        F.when(F.col("question_id").isNull(),
                               F.when(by_title, F.col("question_title")).otherwise(F.col("question_body"))))
    refused = batch.where(reason.isNotNull()).select("seq", "kind", reason.alias("reason"), failed.alias("failed_value"))
    accepted = batch.where(reason.isNull()).select("seq", "kind", "user_id", "question_id")
    new_follows = number_rows(accepted.where(F.col("kind") == "follow"), largest_id(follows))
    new_likes = number_rows(accepted.where(F.col("kind") == "like"), largest_id(likes))
    out = new_follows.unionByName(new_likes).select("seq", "kind", "id", "user_id", "question_id")
    tables = {
        "question_follows": follows.select(*_E).unionByName(new_follows.select(*_E)),
        "question_likes": likes.select(*_E).unionByName(new_likes.select(*_E)),
    }
    return ImportResult(out, refused, tables)
