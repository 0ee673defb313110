"""Declared schemas of the forum store, its save batches and natural-key loads.

Ids and references are 64-bit integers and text is unbounded UTF-8, so every
key column is ``LongType`` and every text column ``StringType``.
"""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


_L, _S, _T = LongType(), StringType(), TimestampType()

USERS = _struct(("id", _L), ("f_name", _S), ("l_name", _S))
QUESTIONS = _struct(("id", _L), ("title", _S), ("body", _S), ("user_id", _L))
QUESTION_FOLLOWS = _struct(("id", _L), ("user_id", _L), ("question_id", _L))
QUESTION_LIKES = _struct(("id", _L), ("user_id", _L), ("question_id", _L))
REPLIES = _struct(("id", _L), ("body", _S), ("question_id", _L), ("parent_id", _L), ("user_id", _L))

USER_SAVES = _struct(("seq", _L), ("id", _L), ("f_name", _S), ("l_name", _S), ("saved_at", _T))
QUESTION_SAVES = _struct(
    ("seq", _L), ("id", _L), ("title", _S), ("body", _S), ("user_id", _L), ("saved_at", _T)
)
REPLY_SAVES = _struct(
    ("seq", _L), ("id", _L), ("body", _S), ("question_id", _L), ("parent_id", _L),
    ("user_id", _L), ("saved_at", _T),
)

EDGE_SAVES = _struct(("seq", _L), ("id", _L), ("user_id", _L), ("question_id", _L), ("saved_at", _T))

QUESTION_IMPORTS = _struct(("seq", _L), ("title", _S), ("body", _S), ("author_f_name", _S))
REPLY_IMPORTS = _struct(
    ("seq", _L), ("body", _S), ("question_title", _S), ("parent_body", _S), ("author_f_name", _S)
)
EDGE_IMPORTS = _struct(
    ("seq", _L), ("kind", _S), ("user_f_name", _S), ("question_title", _S), ("question_body", _S)
)

# Creation times of store rows, by the table whose ids they carry.
TIMES = _struct(("id", _L), ("created_at", _T))
TIME_TABLES: dict[str, str] = {
    "question_likes": "question_like_times",
    "question_follows": "question_follow_times",
    "replies": "reply_times",
}

FORUM_TABLES: dict[str, StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
    "replies": REPLIES,
}

BATCH_TABLES: dict[str, StructType] = {
    "user_saves": USER_SAVES,
    "question_saves": QUESTION_SAVES,
    "reply_saves": REPLY_SAVES,
    "follow_saves": EDGE_SAVES,
    "like_saves": EDGE_SAVES,
    "question_imports": QUESTION_IMPORTS,
    "reply_imports": REPLY_IMPORTS,
    "edge_imports": EDGE_IMPORTS,
}

# Every column of the store is NOT NULL except the parent link of a reply.
NULLABLE = {("replies", "parent_id")}

REQUIRED: dict[str, list[str]] = {
    table: [f.name for f in schema.fields if (table, f.name) not in NULLABLE]
    for table, schema in FORUM_TABLES.items()
}

# The eight declared references: (child table, column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("questions", "user_id", "users"),
    ("question_follows", "user_id", "users"),
    ("question_likes", "user_id", "users"),
    ("replies", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("question_likes", "question_id", "questions"),
    ("replies", "question_id", "questions"),
    ("replies", "parent_id", "replies"),
]

# Which store table a save batch writes, and the fields a save must carry.
SAVE_TARGETS: dict[str, str] = {
    "user_saves": "users",
    "question_saves": "questions",
    "reply_saves": "replies",
    "follow_saves": "question_follows",
    "like_saves": "question_likes",
}
SAVE_REQUIRED: dict[str, list[str]] = {
    "user_saves": ["f_name", "l_name"],
    "question_saves": ["title", "body", "user_id"],
    "reply_saves": ["body", "question_id", "user_id"],
    "follow_saves": ["user_id", "question_id"],
    "like_saves": ["user_id", "question_id"],
}
