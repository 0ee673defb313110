"""Physical plans: no Cartesian products or row-at-a-time Python, filters and columns pushed to the scan."""

import pytest

from forumlens.operators import lookups
from forumlens.plans import checks, reads, threads
from forumlens.sources.tables import Forum


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reads.user_average_karma, reads.question_engagement, reads.user_activity_summary, reads.most_liked_questions,
    reads.front_page_questions, reads.question_likers, reads.reply_parent, reads.user_authored_questions,
    checks.check_foreign_keys, checks.fk_orphan_counts, checks.check_constraints,
    threads.cross_question_replies,
])
def test_no_cartesian_product_or_python_rows(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text, (job.__name__, bad)


def test_lookup_filters_and_columns_reach_the_scan(spark, sf001):
    f = Forum.load(spark, sf001)
    text = plan(lookups.replies_by_user(f.replies, [3, 7]))
    assert "PushedFilters: [In(user_id" in text or "PushedFilters: [IsNotNull(user_id), In(user_id" in text
    counts = plan(reads.user_average_karma(spark, sf001))
    assert "ReadSchema: struct<id:bigint,question_id:bigint>" in counts
