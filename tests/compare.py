"""Run SQL statements in DuckDB over the same Parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "users", "questions", "question_follows", "question_likes", "replies",
    "user_saves", "question_saves", "reply_saves", "follow_saves", "like_saves", "question_imports", "reply_imports", "edge_imports",
    "question_like_times", "question_follow_times", "reply_times",
]


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, base: str, sql: str, label: str = "") -> None:
    cols, expected = duck(base, sql)
    assert list(df.columns) == cols, f"{label}: columns {df.columns} != {cols}"
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
