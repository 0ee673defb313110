"""Small forum tables built in the tests: the three-row seed of each table and edge-case additions."""

from __future__ import annotations

from forumlens.sources.schema import FORUM_TABLES
from forumlens.sources.tables import Forum

SEED = {
    "users": [(1, "Guy", "Jones"), (2, "Lady", "Here"), (3, "Third", "Cat")],
    "questions": [(1, "Meow?", "Meow, meow?", 3), (2, "Where?", "Where am I?", 1), (3, "Why?", "Why?!?!?", 2)],
    "question_follows": [(1, 2, 2), (2, 3, 2), (3, 1, 1)],
    "replies": [(1, "HISS", 1, None, 2), (2, "What's your problem?", 1, 1, 1), (3, "HISSHISS", 1, 1, 3)],
    "question_likes": [(1, 3, 3), (2, 2, 3), (3, 1, 1)],
}

EDGE = {
    "users": [(4, "Guy", "Jones"), (5, "No", "Posts")],
    "questions": [(4, "Second", "Unliked", 2), (5, "Stray", "No author", 99)],
    "question_follows": [(4, 1, 1), (5, 2, 99)],
    "replies": [(4, "Deep", 1, 2, 2), (5, "Lost", 2, 99, 1)],
    "question_likes": [(4, 3, 3), (5, 99, 3), (6, 1, 99)],
}


def forum(spark, *extras: dict) -> Forum:
    tables = {}
    for name, schema in FORUM_TABLES.items():
        rows = list(SEED[name])
        for extra in extras:
            rows += extra.get(name, [])
        tables[name] = spark.createDataFrame(rows, schema)
    return Forum(**tables)


def ids(df, col: str = "id") -> list:
    return sorted(r[col] for r in df.collect())


def by_key(df, key: str = "key_id", col: str = "id") -> dict:
    out: dict = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(r[col])
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}
