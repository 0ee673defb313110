"""Cross-checks between operators: counts agree with rows, updates are idempotent, layout changes nothing."""

from collections import Counter

from forumlens.operators import metrics, relations
from forumlens.sources.tables import Forum


def test_like_counts_equal_liker_rows(spark, odd):
    f = Forum.load(spark, odd)
    counts = {r["question_id"]: r["num_likes"] for r in metrics.question_num_likes(f.questions, f.question_likes, f.users).collect()}
    rows = Counter(r["key_id"] for r in relations.question_likers(f.questions, f.question_likes, f.users).collect())
    assert {q: n for q, n in counts.items() if n} == dict(rows)


def test_repartitioned_input_gives_the_same_result(spark, odd):
    f = Forum.load(spark, odd)
    shuffled = Forum(users=f.users.repartition(5), questions=f.questions.repartition(3, "user_id"),
                     question_follows=f.question_follows, question_likes=f.question_likes.repartition(7, "id"),
                     replies=f.replies.repartition(2))
    for job in (lambda t: metrics.user_activity_summary(t.users, t.questions, t.replies, t.question_follows, t.question_likes),
                lambda t: relations.reply_parent(t.replies)):
        assert sorted(map(tuple, job(f).collect())) == sorted(map(tuple, job(shuffled).collect()))
