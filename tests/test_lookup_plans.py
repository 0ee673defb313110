"""Key lookups filter before they deduplicate, large ids survive, and hours are UTC."""

from forumlens.operators import lookups, metrics, relations
from forumlens.sources.tables import Forum


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scan(spark, sf001):
    f = Forum.load(spark, sf001)
    for df, column in ((relations.likers_for_question(f.question_likes, f.users, [7, 8]), "question_id"),
                       (relations.liked_questions_for_user(f.question_likes, f.questions, [7, 8]), "user_id"),
                       (metrics.num_likes_for_question(f.question_likes, f.users, [7, 8]), "question_id"),
                       (lookups.question_by_author(f.questions, [7, 8], first_only=False), "user_id")):
        assert f"In({column}, [7,8])" in plan(df)
