"""Thread resolution on built shapes against a plain walk up the parent links."""

import pytest

from forumlens.operators import threads
from forumlens.sources.schema import REPLIES


def shapes():
    # Reply trees made up for the test.
    parent = {1: None}
    for i in range(2, 42):
        parent[i] = i - 1                      # a chain 40 deep
    parent.update({100: None, 101: 100, 102: 100, 103: 101})
    parent.update({200: 200, 201: 200})      # a self-loop with a reply below it
    parent.update({300: 301, 301: 300, 302: 301, 303: 302})   # a two-loop with a tail
    parent.update({400: 402, 401: 400, 402: 401, 404: 403, 403: 401})  # a three-loop, blocker 400
    parent.update({500: 999, 501: 500, 502: 501})            # a lost parent
    return parent


def walk(parent, start):
    seen, cur, hops = [], start, 0
    while True:
        if cur not in parent:
            return ("missing_parent", None, None, cur)
        if cur in seen:
            loop = seen[seen.index(cur):]
            return ("loop", None, None, min(loop))
        seen.append(cur)
        if parent[cur] is None:
            return ("ok", cur, hops, None)
        cur, hops = parent[cur], hops + 1


@pytest.fixture(scope="module")
def replies(spark):
    parent = shapes()
    rows = [(i, f"b{i}", 1 if i < 300 else 2, p, i % 7) for i, p in parent.items()]
    return spark.createDataFrame(rows + rows[:3], REPLIES)


def test_depth_root_and_broken_chains(replies):
    parent = shapes()
    got = {r["id"]: (r["status"], r["root_id"], r["depth"], r["blocker_id"])
           for r in threads.resolve_chains(threads.thread_nodes(replies)).resolved.collect()}
    assert got == {i: walk(parent, i) for i in parent}


def test_ancestors_and_subtrees(replies):
    parent = shapes()
    ok = {i for i in parent if walk(parent, i)[0] == "ok"}
    pairs = {(r["id"], r["ancestor_id"]): r["distance"] for r in threads.reply_ancestors(replies).collect()}
    want = {}
    for i in ok:
        cur, d = parent[i], 1
        while cur is not None:
            want[(i, cur)] = d
            cur, d = parent[cur], d + 1
    assert pairs == want
    sizes = {r["id"]: (r["descendants"], r["height"]) for r in threads.reply_subtree_size(replies).collect()}
    assert sizes[1] == (40, 40) and sizes[100] == (3, 2) and sizes[41] == (0, 0)
    assert set(sizes) == ok


def test_reading_order_is_a_walk_down_the_thread(replies):
    parent = shapes()
    children = {}
    for i in sorted(parent):
        children.setdefault(parent[i], []).append(i)
    want = {}

    def visit(i, root, depth, place):
        want[i] = (root, place, depth)
        place += 1
        for child in children.get(i, []):
            place = visit(child, root, depth + 1, place)
        return place
    for root in children[None]:
        visit(root, root, 0, 1)
    got = {r["id"]: (r["root_id"], r["position"], r["depth"]) for r in threads.thread_reading_order(replies).collect()}
    assert got == want
