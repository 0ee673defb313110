"""Hops to the nearest expert equal a plain breadth-first search from each user."""

import os

import pytest

from forumlens.operators import contacts
from forumlens.plans import graphs, reads
from tests.conftest import data_dir
from tests.fixtures import forum


def nearest(replies: list[tuple], experts: set) -> dict:
    writer = {i: u for i, _, u in replies}
    near: dict = {}
    for _, parent, user in replies:
        if parent in writer:
            near.setdefault(user, set()).add(writer[parent])
            near.setdefault(writer[parent], set()).add(user)
    found = {}
    for start in near:
        seen, level, hops = {start}, {start}, 0
        while level and not level & experts:
            level = set().union(*(near[u] for u in level)) - seen
            seen |= level
            hops += 1
        found[start] = (hops, min(level & experts)) if level else (None, None)
    return found


@pytest.mark.parametrize("folder,min_karma", [("sf0.001", 20), ("sf0.001", 10_000), ("odd", 5)])
def test_hops_equal_plain_search(spark, folder, min_karma):
    base = os.path.join(data_dir(), folder)
    replies = [(r.id, r.parent_id, r.user_id) for r in spark.read.parquet(f"{base}/replies.parquet").collect() if r.user_id is not None]
    experts = {r.user_id for r in reads.user_average_karma(spark, base).where(f"average_karma >= {min_karma}").collect()}
    found = {r.user_id: (r.hops, r.expert_id) for r in graphs.hops_to_experts(spark, base, min_karma).collect()}
    assert found == nearest(replies, experts)


def test_long_chain_and_loops(spark):
    # Users 10, 11, ... 17 answer each other in a row; user 3 answers only themselves.
    chain = [(100, "first", 1, None, 10)] + [(100 + i, "next", 1, 99 + i, 10 + i) for i in range(1, 8)]
    f = forum(spark, {"users": [(17, "An", "Expert")], "questions": [(9, "Q", "B", 17)], "question_likes": [(50 + i, 1, 9) for i in range(60)],
                      "replies": chain + [(200, "me", 1, None, 33), (201, "me too", 1, 200, 33)]})
    found = {r.user_id: (r.hops, r.expert_id) for r in contacts.hops_to_experts(f.users, f.questions, f.question_likes, f.replies).collect()}
    assert [found[10 + i] for i in range(8)] == [(7 - i, 17) for i in range(8)] and found[33] == (None, None)
    circles = {r.user_id: tuple(r)[1:] for r in contacts.discussion_circles(f.replies).collect()}
    assert circles[10] == (1, 0, None) and circles[12] == (2, 0, 0.0) and 33 not in circles
