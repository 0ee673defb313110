"""The consistent export on rows built here: what goes, what goes with it, and what stays."""

from forumlens.operators.consistency import consistent_store
from forumlens.sources.schema import QUESTION_FOLLOWS, QUESTION_LIKES, QUESTIONS, REPLIES, USERS
from forumlens.sources.tables import Forum


def test_removed_rows_take_their_dependants_along(spark):
    # Forum rows made up for the test.
    tables = Forum(
        users=spark.createDataFrame([(1, "a", "b"), (1, "a", "b"), (2, None, "c")], USERS),
        questions=spark.createDataFrame([(1, "t", "b", 1), (2, "t", "b", 2), (3, "t", "b", 1), (3, "t", "new", 1)], QUESTIONS),
        question_follows=spark.createDataFrame([(1, 1, 1), (2, 1, 2)], QUESTION_FOLLOWS),
        question_likes=spark.createDataFrame([(1, 1, 3), (2, None, 1), (3, 1, 1), (3, 1, 1)], QUESTION_LIKES),
        replies=spark.createDataFrame([
            (1, "x", 1, None, 1), (2, "x", 1, 1, 1), (3, "x", 2, 1, 1), (4, "x", 1, 3, 1), (5, "x", 1, 4, 1),
            (6, "x", 1, 7, 1), (7, "x", 1, 6, 1), (8, "x", 1, 99, 1), (9, None, 1, None, 1), (10, "x", 1, 9, 1)], REPLIES))
    kept, removed = consistent_store(tables)
    assert {tuple(r) for r in removed.collect()} == {
        ("users", 2, "invalid"), ("questions", 2, "reference"), ("questions", 3, "invalid"),
        ("question_follows", 2, "reference"), ("question_likes", 1, "reference"), ("question_likes", 2, "invalid"),
        ("replies", 3, "reference"), ("replies", 4, "reference"), ("replies", 5, "reference"),
        ("replies", 8, "reference"), ("replies", 9, "invalid"), ("replies", 10, "reference")}
    ids = {name: sorted(r["id"] for r in table.collect()) for name, table in kept.items()}
    assert ids == {"users": [1], "questions": [1], "question_follows": [1], "question_likes": [3], "replies": [1, 2, 6, 7]}
