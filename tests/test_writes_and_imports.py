"""Save batches and natural-key loads on rows built here, including the ranged id numbering."""

import datetime as dt

from pyspark.sql import functions as F

from forumlens.functions import ranking
from forumlens.operators import imports
from forumlens.sources.schema import EDGE_IMPORTS, QUESTION_IMPORTS, REPLY_IMPORTS, USER_SAVES
from tests.fixtures import EDGE, forum

T = dt.datetime(2026, 1, 5, 12, 0, 0)


def user_saves(spark, rows):
    return spark.createDataFrame([(seq, i, f, l, T) for seq, i, f, l in rows], USER_SAVES)


def test_ranged_top_n_keeps_every_row_in_order(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SMALL_TOP_N", 0)
    df = spark.range(0, 3000).select((F.col("id") % 17).alias("n"), F.col("id"))
    ranked = ranking.top_n(df, [F.col("n").desc(), F.col("id").asc()], -1).collect()
    expect = sorted(((r["n"], r["id"]) for r in ranked), key=lambda t: (-t[0], t[1]))
    assert [(r["n"], r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expect


def test_latest_so_far_is_worked_out_in_all_shuffle_partitions(spark):
    rows = spark.range(2000).selectExpr("id % 7 AS user_id", "id AS at", "IF(id % 14 < 7, id, NULL) AS seen")
    found = ranking.latest_so_far(rows, "user_id", ["at"], "seen", "latest")
    assert found.where("latest = IF(at % 14 < 7, at, at - 7)").count() == 2000
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_running_max_before_uses_lower_seq_only(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(1, 400)], "seq bigint, v bigint")
    got = {r["seq"]: r["m"] for r in ranking.running_max_before(df, "seq", "v", "m").collect()}
    best = None
    for i in range(1, 400):
        assert got[i] == best
        best = (i * 37) % 101 if best is None else max(best, (i * 37) % 101)


def test_natural_key_loads_resolve_names_and_refuse_misses(spark):
    f = forum(spark, EDGE)
    batch = spark.createDataFrame([(1, "T1", "B1", "Guy"), (2, "T2", "B2", "Nobody"), (3, "T3", "B3", "guy")],
                                  QUESTION_IMPORTS)
    result = imports.import_questions_by_author_name(f.users, f.questions, batch)
    assert [(r["seq"], r["id"], r["user_id"]) for r in result.accepted.orderBy("seq").collect()] == [(1, 6, 1)]
    assert sorted((r["seq"], r["failed_value"]) for r in result.refused.collect()) == [(2, "Nobody"), (3, "guy")]


def test_reply_parents_resolve_to_stored_or_earlier_imports(spark):
    f = forum(spark, EDGE)
    batch = spark.createDataFrame([
        (1, "new root", "Meow?", None, "Lady"),
        (2, "child of stored", "Meow?", "HISS", "Lady"),
        (3, "child of new", "Why?", "new root", "Third"),
        (4, "parent comes later", "Why?", "later body", "Third"),
        (5, "later body", "Why?", None, "Third"),
        (6, "no such question", "Nope", None, "Third"),
    ], REPLY_IMPORTS)
    out = {r["seq"]: r for r in imports.import_replies_by_natural_key(f.users, f.questions, f.replies, batch).accepted.collect()}
    assert [out[s]["id"] for s in (1, 2, 3, 4, 5)] == [6, 7, 8, 9, 10]
    assert out[2]["parent_id"] == 1 and out[3]["parent_id"] == 6 and out[4]["parent_id"] is None
    assert 6 not in out


def test_edge_imports_split_ids_by_kind(spark):
    f = forum(spark, EDGE)
    batch = spark.createDataFrame([
        (1, "follow", "Guy", "Why?", None), (2, "like", "Lady", None, "Where am I?"),
        (3, "Like", "Lady", "Why?", None), (4, "like", "Third", "Why?", "Where am I?"),
        (5, "follow", "Ghost", "Why?", None),
    ], EDGE_IMPORTS)
    result = imports.import_edges_by_natural_key(f.users, f.questions, f.question_follows, f.question_likes, batch)
    got = sorted((r["seq"], r["kind"], r["id"], r["user_id"], r["question_id"]) for r in result.accepted.collect())
    assert got == [(1, "follow", 6, 1, 3), (2, "like", 7, 2, 2), (4, "like", 8, 3, 3)]
    assert sorted((r["seq"], r["reason"]) for r in result.refused.collect()) == [(3, "invalid_kind"), (5, "unknown_user")]
