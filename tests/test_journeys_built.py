"""Edges of visits, funnel, bursts, search and merging, on made-up rows."""

import datetime as dt

from forumlens.operators import bursts, history, journeys, merging, search
from tests.fixtures import forum

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
DONE = "user_id bigint, kind string, id bigint, question_id bigint, created_at timestamp"
TIMES = "id bigint, created_at timestamp"


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def test_a_visit_ends_after_thirty_idle_minutes(spark):
    rows = [(1, "like", i, 7, minutes(m)) for i, m in enumerate([0, 29, 58, 88, 117])] + [(2, "reply", 9, 7, minutes(3))]
    found = sorted(tuple(r)[3:] for r in journeys.user_sessions(spark.createDataFrame(rows, DONE)).where("user_id = 1").collect())
    assert found == [(2, 0, 0), (3, 0, 0)]


def test_visits_are_worked_out_in_all_shuffle_partitions(spark):
    done = spark.range(3000).selectExpr("id % 900 AS user_id", "'like' AS kind", "id", "id AS question_id", "timestamp_seconds(id * 3600) AS created_at")
    found = journeys.user_sessions(done)
    assert found.count() == 3000 and found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_funnel_needs_strict_order_and_one_week(spark):
    week = 7 * 24 * 60
    rows = [(1, "follow", 1, 1, minutes(0)), (1, "like", 1, 2, minutes(1)), (1, "reply", 1, 3, minutes(week)),       # all three
            (2, "follow", 2, 1, minutes(0)), (2, "like", 2, 2, minutes(0)),                                         # at once: not later
            (3, "follow", 3, 1, minutes(0)), (3, "like", 3, 2, minutes(week)), (3, "reply", 3, 2, minutes(week + 1)),  # reply too late
            (4, "like", 4, 2, minutes(0)), (4, "reply", 4, 2, minutes(1)),                                          # never followed
            (5, "follow", 5, 1, minutes(0)), (5, "like", 5, 1, minutes(5)), (5, "follow", 6, 1, minutes(9)), (5, "reply", 5, 1, minutes(week + 5))]
    table = spark.createDataFrame(rows, DONE)
    assert [tuple(r) for r in journeys.follow_like_reply_funnel(table).collect()] == [(1, "follow", 4, 1), (2, "like", 3, 2), (3, "reply", 1, 1)]
    assert [r.users for r in journeys.follow_like_reply_funnel(table.limit(0)).collect()] == [0, 0, 0]


def test_bursts_use_four_weeks_of_history(spark):
    days = [0] + [20] * 7 + [27] * 9 + [28] * 6 + [40] * 9
    likes = spark.createDataFrame([(i, 1, 5) for i in range(len(days))], "id bigint, user_id bigint, question_id bigint")
    times = spark.createDataFrame([(i, T0 + dt.timedelta(days=d)) for i, d in enumerate(days)], TIMES)
    found = [(r.day, r.likes, r.usual_likes, r.spread) for r in bursts.like_bursts(likes, times).orderBy("day").collect()]
    assert found == [(dt.date(2026, 2, 2), 6, 0.0, 0.0), (dt.date(2026, 2, 14), 9, 0.0, 0.0)]


def test_liked_text_is_the_latest_edit_not_after_the_like(spark):
    f = forum(spark)
    edit = "seq bigint, id bigint, title string, body string, user_id bigint, saved_at timestamp"
    saves = spark.createDataFrame([(1, 3, "a", "b", 1, minutes(5)), (2, 3, "c", "d", 1, minutes(5)), (3, 3, None, "e", 1, minutes(6)),
                                   (4, 3, "early", "f", 1, minutes(1))], edit)
    times = spark.createDataFrame([(1, minutes(5)), (2, minutes(0)), (3, None)], TIMES)
    found = {r.like_id: (r.save_seq, r.title) for r in history.question_text_when_liked(f.question_likes, times, f.questions, saves).collect()}
    assert found == {1: (2, "c"), 2: (None, "Why?")}


def test_search_ignores_case_and_prefers_questions(spark):
    f = forum(spark, {"replies": [(9, "MEOW, meow?  meow?", 1, None, 2)]})
    asked = spark.createDataFrame([(1, "meow!"), (2, "nothing alike"), (3, None), (4, "MEOW")], "seq bigint, title string")
    found = [(r.seq, r.rank, r.kind, r.id) for r in search.search_titles(f.questions, f.replies, asked).orderBy("seq", "rank").collect()]
    assert found == [(1, 1, "question", 1), (1, 2, "reply", 9), (4, 1, "question", 1), (4, 2, "reply", 9)]


def test_each_block_returns_only_its_best_documents(spark):
    f = forum(spark, {"replies": [(i, "meow " * (1 + i % 7) + "purr " * (i % 3), 1, None, 2) for i in range(100, 400)]})
    wanted = spark.createDataFrame([("meow",), ("purr",)], "word string")
    index = search.Index(search.documents(f.questions, f.replies), wanted)
    asked = spark.createDataFrame([(["meow", "purr"],)], "asked array<string>")
    order = lambda rows: [(r.kind, r.id) for r in sorted(rows, key=lambda r: (-round(r.score, 6), r.kind, r.id))]
    whole = order(index.best_of_blocks(asked, 1000).collect())
    parts = index.best_of_blocks(asked, 5, docs_per_block=60).collect()
    assert len(whole) >= 300 and 25 <= len(parts) <= 30 and order(parts)[:5] == whole[:5]
    assert [(r.kind, r.id) for r in index.best(asked, 5).orderBy("rank").collect()] == whole[:5]


def test_merging_again_changes_nothing(spark):
    f = forum(spark, {"questions": [(4, "Why?", "x", 1), (5, "Where?", "y", 1), (5, "Why?", "z", 1), (6, "why?", "z", 1), (7, None, "z", 1), (8, None, "z", 1)],
                      "question_likes": [(9, 1, 4), (9, 1, 4)]})
    tables, report = merging.merge_duplicate_questions(f)
    assert sorted(tuple(r) for r in report.collect()) == [(3, 2, 0, 2, 0), (4, 2, 0, 1, 0), (5, 2, 0, 0, 0)]
    assert tables["question_likes"].count() == f.question_likes.count()
    again = merging.merge_duplicate_questions(type(f)(users=f.users, **tables))[1]
    assert again.count() == 0
