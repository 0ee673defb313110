"""Answers derived by hand from the three-row seed, and one case per semantic decision."""

import pytest

from forumlens.operators import integrity, lookups, metrics, rankings, relations
from tests.fixtures import EDGE, by_key, forum, ids


@pytest.fixture(scope="module")
def seed(spark):
    return forum(spark)


@pytest.fixture(scope="module")
def edge(spark):
    return forum(spark, EDGE)


def test_seed_navigation(seed):
    f = seed
    assert by_key(relations.user_authored_questions(f.users, f.questions)) == {1: [2], 2: [3], 3: [1]}
    assert by_key(relations.user_authored_replies(f.users, f.replies)) == {1: [2], 2: [1], 3: [3]}
    assert by_key(relations.question_replies(f.questions, f.replies)) == {1: [1, 2, 3]}
    assert by_key(relations.question_followers(f.questions, f.question_follows, f.users)) == {1: [1], 2: [2, 3]}
    assert by_key(relations.user_followed_questions(f.users, f.question_follows, f.questions)) == {1: [1], 2: [2], 3: [2]}
    assert by_key(relations.question_likers(f.questions, f.question_likes, f.users)) == {1: [1], 3: [2, 3]}
    assert by_key(relations.user_liked_questions(f.users, f.question_likes, f.questions)) == {1: [1], 2: [3], 3: [3]}
    assert by_key(relations.question_author(f.questions, f.users)) == {1: [3], 2: [1], 3: [2]}
    assert by_key(relations.reply_author(f.replies, f.users)) == {1: [2], 2: [1], 3: [3]}
    assert by_key(relations.reply_question(f.replies, f.questions)) == {1: [1], 2: [1], 3: [1]}
    assert by_key(relations.reply_parent(f.replies)) == {1: [None], 2: [1], 3: [1]}
    assert by_key(relations.reply_children(f.replies)) == {1: [2, 3]}


def test_seed_counts_and_karma(seed):
    f = seed
    likes = {r["question_id"]: r["num_likes"] for r in metrics.question_num_likes(f.questions, f.question_likes, f.users).collect()}
    assert likes == {1: 1, 2: 0, 3: 2}
    karma = {r["user_id"]: r["average_karma"] for r in metrics.user_average_karma(f.users, f.questions, f.question_likes).collect()}
    assert karma == {1: None, 2: 2.0, 3: 1.0}


def test_seed_name_lookup_is_exact(spark, seed):
    found = lookups.user_by_name(seed.users, [("Lady", "Here"), ("lady", "Here")]).collect()
    assert [(r["f_name"], r["id"]) for r in found] == [("Lady", 2)]


def test_seed_rankings_ascend_and_reverse(seed):
    f = seed
    asc = rankings.most_followed_questions(f.questions, f.question_follows, 3).orderBy("rank")
    assert [r["id"] for r in asc.collect()] == [1, 2]
    liked = rankings.most_liked_questions(f.questions, f.question_likes, 3).orderBy("rank")
    assert [r["id"] for r in liked.collect()] == [1, 3]
    desc = rankings.most_liked_questions(f.questions, f.question_likes, 3, descending=True).orderBy("rank")
    assert [r["id"] for r in desc.collect()] == [3, 1]


def test_ranking_counts_repeats_and_missing_users(edge):
    f = edge
    out = rankings.most_liked_questions(f.questions, f.question_likes, 10).orderBy("rank").collect()
    assert [(r["id"], r["num_likes"]) for r in out] == [(1, 1), (3, 4)]


def test_first_only_and_all_questions_of_an_author(spark, edge):
    f = edge
    assert ids(lookups.question_by_author(f.questions, [2])) == [3]
    assert ids(lookups.question_by_author(f.questions, [2], first_only=False)) == [3, 4]


def test_karma_ignores_unliked_questions_unless_asked(edge):
    f = edge
    default = {r["user_id"]: r["average_karma"] for r in metrics.user_average_karma(f.users, f.questions, f.question_likes).collect()}
    every = {r["user_id"]: r["average_karma"]
             for r in metrics.user_average_karma(f.users, f.questions, f.question_likes, include_unliked=True).collect()}
    assert default[2] == 4.0 and every[2] == 2.0
    assert default[1] is None and default[5] is None
    assert every[1] == 0.0 and every[5] is None


def test_repeated_edges_are_kept(spark, edge):
    f = edge
    out = relations.likers_for_question(f.question_likes, f.users, [3]).collect()
    assert sorted(r["id"] for r in out) == [2, 3, 3]


def test_like_count_drops_missing_users_but_keeps_missing_questions(spark, edge):
    f = edge
    out = {r["question_id"]: r["num_likes"] for r in metrics.num_likes_for_question(f.question_likes, f.users, [3, 99]).collect()}
    assert out == {3: 3, 99: 1}


def test_orphan_report(edge):
    out = integrity.check_foreign_keys(edge).collect()
    assert sorted((r["table_name"], r["id"]) for r in out) == [
        ("question_follows", 5), ("question_likes", 5), ("question_likes", 6), ("questions", 5), ("replies", 5)]


def test_ties_break_on_lowest_id(spark, edge):
    f = edge
    assert [r["id"] for r in lookups.user_by_name(f.users, [("Guy", "Jones")]).collect()] == [1]
    first = rankings.most_followed_questions(f.questions, f.question_follows, 1).collect()
    assert [r["id"] for r in first] == [1]


def test_zero_and_negative_limits(edge):
    f = edge
    assert rankings.most_liked_questions(f.questions, f.question_likes, 0).count() == 0
    every = rankings.most_liked_questions(f.questions, f.question_likes, -1).orderBy("rank").collect()
    assert [r["id"] for r in every] == [1, 3]


def test_null_keys_match_nothing(spark, edge):
    parents = by_key(relations.reply_parent(edge.replies))
    assert parents[1] == [None] and parents[5] == [None]
    assert lookups.find_by_id(edge.replies, [None], "replies").count() == 0


def test_non_integer_ids_are_rejected_before_any_job(spark, edge):
    with pytest.raises(TypeError):
        lookups.find_by_id(edge.questions, ["abc"])


def test_text_is_returned_unchanged(spark, seed):
    row = lookups.find_by_id(seed.replies, [2], "replies").first()
    assert row["body"] == "What's your problem?"


def test_constraint_report_is_clean_on_the_seed_and_catches_breakage(spark, seed, edge):
    assert integrity.check_constraints(seed).count() == 0
    broken = edge.users.unionByName(spark.createDataFrame([(1, None, "X")], edge.users.schema))
    rows = integrity.constraint_findings("users", broken).collect()
    assert sorted((r["id"], r["column_name"], r["violation"]) for r in rows) == [
        (1, "f_name", "null"), (1, "id", "repeated_id")]
    with pytest.raises(integrity.ConstraintViolation):
        integrity.guard_write("users", broken)


def test_name_folding_groups_variants(spark):
    # Names made up for the test: one spelled with a composed and a decomposed accent.
    users = spark.createDataFrame(
        [(1, "José", "Pérez"), (2, "José", "Pérez "), (3, " JOSÉ", "PÉREZ"), (4, "Ann", "Lee"), (5, "Ann", "Lee")],
        "id bigint, f_name string, l_name string")
    rows = integrity.name_variant_groups(users).collect()
    assert [(r["f_folded"], r["l_folded"], r["stored_forms"], r["users"], r["min_user_id"]) for r in rows] == [
        ("josé", "pérez", 3, 3, 1)]
    shared = integrity.shared_name_report(users).collect()
    assert [(r["f_name"], r["users"], r["chosen_id"]) for r in shared] == [("Ann", 2, 4)]
