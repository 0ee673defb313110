"""Navigation between forum entities, answered for every receiver at once.

Three shapes cover all of it:

* to one: attach the single row a reference names, or nulls when it names
  nothing (a left join, one output row per receiver);
* to many: every row that points back at a receiver (an inner join);
* through an edge table: follows and likes link users and questions, once per
  edge row, so repeated edges give repeated output rows.

Every output starts with ``key_id``, the id of the receiver or requested key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id, once_wide, stored_ids
from forumlens.operators.lookups import _select_keys
from forumlens.sources.schema import FORUM_TABLES

_Q = FORUM_TABLES["questions"].names
_R = FORUM_TABLES["replies"].names
_U = FORUM_TABLES["users"].names
# Null references are spread over this many join keys.
NULL_SPREAD = 4096


def _edges(edges: DataFrame, dedupe: bool) -> DataFrame:
    cols = edges.select("id", "user_id", "question_id")
    return once_by_id(cols) if dedupe else cols


def _to_one(receivers: DataFrame, ref: str, target: DataFrame, target_cols: list[str]) -> DataFrame:
    """``receivers(key_id, ref)`` left-joined to ``target`` on ``ref == target.id``.

    A null reference gets a negative join key spread by a hash of the
    receiver, plus a condition that it matches nothing, so a table full of
    null references (thread roots, say) is read once and never piles onto
    one shuffle partition.
    """
    renamed = target.select(*[F.col(c).alias(f"_t_{c}") for c in target_cols])
    spread = F.coalesce(F.col(ref), -1 - F.pmod(F.xxhash64("key_id"), F.lit(NULL_SPREAD)))
    keyed = receivers.withColumn("_ref_key", spread)
    linked = keyed.join(renamed, (F.col("_ref_key") == F.col("_t_id")) & F.col(ref).isNotNull(), "left")
    return linked.select("key_id", *[F.col(f"_t_{c}").alias(c) for c in target_cols])


def _through(edges: DataFrame, key: str, other: str, target: DataFrame, target_cols: list[str]) -> DataFrame:
    """One row per edge: ``key_id`` = the edge's ``key`` end, then the ``other`` end's target row."""
    renamed = target.select(*[F.col(c).alias(f"_t_{c}") for c in target_cols])
    joined = edges.join(renamed, edges[other] == F.col("_t_id"))
    return joined.select(F.col(key).alias("key_id"), *[F.col(f"_t_{c}").alias(c) for c in target_cols])


# ---- requested keys through follows and likes --------------------------------

def followers_for_question(follows: DataFrame, users: DataFrame, ids, dedupe: bool = False) -> DataFrame:
    """Users following each requested question, once per follow row."""
    edges = _edges(_select_keys(follows, "question_id", ids), dedupe)
    return _through(edges, "question_id", "user_id", users.select(*_U), _U)


def followed_questions_for_user(follows: DataFrame, questions: DataFrame, ids, dedupe: bool = False) -> DataFrame:
    """Questions each requested user follows, once per follow row and question version."""
    edges = _edges(_select_keys(follows, "user_id", ids), dedupe)
    needed = edges.select(F.col("question_id").alias("id")).distinct()
    return _through(edges, "user_id", "question_id", once_wide(questions.select(*_Q).join(needed, "id", "left_semi")), _Q)


def likers_for_question(likes: DataFrame, users: DataFrame, ids) -> DataFrame:
    """Users liking each requested question, once per like."""
    return followers_for_question(likes, users, ids, dedupe=True)


def liked_questions_for_user(likes: DataFrame, questions: DataFrame, ids) -> DataFrame:
    """Questions each requested user likes, once per like and question version."""
    return followed_questions_for_user(likes, questions, ids, dedupe=True)


# ---- every receiver -----------------------------------------------------------

def question_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct (question, author) with the author's row, or nulls."""
    receivers = questions.select(F.col("id").alias("key_id"), "user_id").distinct()
    return _to_one(receivers, "user_id", users.select(*_U), _U)


def reply_author(replies: DataFrame, users: DataFrame) -> DataFrame:
    """Each reply with its author's row, or nulls."""
    receivers = once_by_id(replies.select("id", "user_id")).withColumnRenamed("id", "key_id")
    return _to_one(receivers, "user_id", users.select(*_U), _U)


def reply_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """Each reply with every version of its question, or one row of nulls."""
    receivers = once_by_id(replies.select("id", "question_id")).withColumnRenamed("id", "key_id")
    return _to_one(receivers, "question_id", once_wide(questions.select(*_Q)), _Q)


def reply_parent(replies: DataFrame) -> DataFrame:
    """Each reply with its parent reply one hop up, or nulls for roots and lost parents."""
    stored = once_wide(replies.select(*_R), copies_share_key=True)
    receivers = stored.select(F.col("id").alias("key_id"), "parent_id")
    return _to_one(receivers, "parent_id", stored, _R)


def reply_children(replies: DataFrame) -> DataFrame:
    """Each reply with its direct children (one level down), one row per child."""
    stored = once_wide(replies.select(*_R), copies_share_key=True)
    receivers = stored.select(F.col("id").alias("key_id"))
    children = stored.where(F.col("parent_id").isNotNull()).select(*[F.col(c).alias(f"_c_{c}") for c in _R])
    joined = receivers.join(children, F.col("key_id") == F.col("_c_parent_id"))
    return joined.select("key_id", *[F.col(f"_c_{c}").alias(c) for c in _R])


def user_authored_questions(users: DataFrame, questions: DataFrame, first_only: bool = True) -> DataFrame:
    """Each user's first question (every version of it), or nulls when there is none."""
    stored = once_wide(questions.select(*_Q))
    receivers = users.select(F.col("id").alias("key_id"))
    if not first_only:
        return receivers.join(stored, receivers["key_id"] == stored["user_id"]).select("key_id", *_Q)
    firsts = stored.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("id").alias("first_id"))
    chosen = receivers.join(firsts, receivers["key_id"] == firsts["user_id"], "left").select("key_id", "first_id")
    return _to_one(chosen, "first_id", stored, _Q)


def user_authored_replies(users: DataFrame, replies: DataFrame) -> DataFrame:
    """Each user with every reply they wrote."""
    stored = once_wide(replies.select(*_R), copies_share_key=True)
    receivers = users.select(F.col("id").alias("key_id"))
    return receivers.join(stored, receivers["key_id"] == stored["user_id"]).select("key_id", *_R)


def _user_edge_questions(users: DataFrame, edges: DataFrame, questions: DataFrame) -> DataFrame:
    kept = edges.join(users.select(F.col("id").alias("_uid")), F.col("user_id") == F.col("_uid"), "left_semi")
    return _through(kept, "user_id", "question_id", once_wide(questions.select(*_Q)), _Q)


def user_followed_questions(users: DataFrame, follows: DataFrame, questions: DataFrame) -> DataFrame:
    """For every user, each followed question once per follow row."""
    return _user_edge_questions(users, _edges(follows, False), questions)


def user_liked_questions(users: DataFrame, likes: DataFrame, questions: DataFrame) -> DataFrame:
    """For every user, each liked question once per like."""
    return _user_edge_questions(users, _edges(likes, True), questions)


def question_replies(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """For every stored question, all its replies at every depth."""
    receivers = stored_ids(questions).withColumnRenamed("id", "key_id")
    stored = once_wide(replies.select(*_R), copies_share_key=True)
    return receivers.join(stored, receivers["key_id"] == stored["question_id"]).select("key_id", *_R)


def _question_edge_users(questions: DataFrame, edges: DataFrame, users: DataFrame) -> DataFrame:
    receivers = stored_ids(questions).withColumnRenamed("id", "_qid")
    kept = edges.join(receivers, F.col("question_id") == F.col("_qid"), "left_semi")
    return _through(kept, "question_id", "user_id", users.select(*_U), _U)


def question_followers(questions: DataFrame, follows: DataFrame, users: DataFrame) -> DataFrame:
    """For every stored question, its followers once per follow row."""
    return _question_edge_users(questions, _edges(follows, False), users)


def question_likers(questions: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    """For every stored question, its likers once per like."""
    return _question_edge_users(questions, _edges(likes, True), users)
