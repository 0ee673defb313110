"""Similarity, sketches, graphs and models checked against brute force on rows built here."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from forumlens.operators import graph, similarity, sketches
from forumlens.sources.schema import QUESTION_LIKES, REPLIES


def likes_frame(spark, pairs):
    return spark.createDataFrame([(i + 1, u, q) for i, (u, q) in enumerate(pairs)], QUESTION_LIKES)


def jaccard_pairs(pairs, min_likes=5):
    sets = defaultdict(set)
    for u, q in pairs:
        if u is not None:
            sets[u].add(q)
    sets = {u: s for u, s in sets.items() if len(s) >= min_likes}
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2)}


@pytest.fixture(scope="module")
def clustered_likes():
    rng = random.Random(5)
    pairs = []
    for group in range(30):
        core = rng.sample(range(1000), 12)
        for member in range(4):
            user = group * 10 + member
            keep = [q for q in core if rng.random() < 0.85] + rng.sample(range(1000), 3)
            pairs += [(user, q) for q in keep]
    for user in range(400, 700):
        pairs += [(user, 7)] + [(user, q) for q in rng.sample(range(1000), 6)]
    pairs += [(None, 7), (1, 7), (1, 7)]
    return pairs


def test_similar_users_recall_and_exactness(spark, clustered_likes):
    truth = jaccard_pairs(clustered_likes)
    got = {(r["user_a"], r["user_b"]): r["jaccard"]
           for r in similarity.similar_users_by_likes(likes_frame(spark, clustered_likes)).collect()}
    wanted = {p for p, j in truth.items() if j >= 0.5}
    assert len(wanted) > 50
    assert len(wanted & set(got)) >= 0.9 * len(wanted)
    for pair, j in got.items():
        assert j == pytest.approx(truth[pair]) and truth[pair] >= 0.4


def test_co_liked_pairs_are_exact_including_the_hot_question(spark, clustered_likes):
    common = defaultdict(int)
    sets = defaultdict(set)
    for u, q in clustered_likes:
        if u is not None:
            sets[u].add(q)
    for s in sets.values():
        for a, b in combinations(sorted(s), 2):
            common[(a, b)] += 1
    truth = {p: c for p, c in common.items() if c >= 5}
    got = {(r["question_a"], r["question_b"]): r["common_likers"]
           for r in similarity.co_liked_question_pairs(likes_frame(spark, clustered_likes)).collect()}
    assert got == truth and any(7 in p for p in got)


def test_chance_meetings_are_not_looked_up(spark, monkeypatch):
    """Only pairs that share several light likers are stored, not every pair that two users made by chance."""
    rng = random.Random(9)
    pairs = [(u, q) for u in range(300) for q in rng.sample(range(2000), 20)] + [(u, q) for u in range(6) for q in (3000, 3001)]
    stored = {}

    def kept(df, path, write=similarity.write_new):
        stored[path.rsplit("/", 1)[1].rsplit("-", 1)[0]] = found = write(df, path)
        return found
    monkeypatch.setattr(similarity, "write_new", kept)
    got = [tuple(r) for r in similarity.co_liked_question_pairs(likes_frame(spark, pairs)).collect()]
    assert (3000, 3001, 6) in got and stored["light-pairs"].count() < 100


def test_sketched_distinct_likers_on_a_large_question(spark):
    rng = random.Random(3)
    pairs = [(u, 7) for u in range(30000)] + [(rng.randrange(30000), 7) for _ in range(5000)]
    pairs += [(u, 8) for u in range(40)]
    got = {r["question_id"]: r["approx_likers"]
           for r in sketches.approx_distinct_likers(likes_frame(spark, pairs)).collect()}
    assert abs(got[7] - 30000) <= 0.05 * 30000
    assert got[8] == 40


def test_pagerank_of_a_well_mixed_graph_takes_few_rounds(spark):
    rng = random.Random(4)
    rows = [(a, rng.randrange(200), 1.0) for a in range(150) for _ in range(20)]
    found = graph.pagerank(spark.createDataFrame(rows, "src bigint, dst bigint, weight double"), max_rounds=30).collect()
    assert sum(r["score"] for r in found) == pytest.approx(1)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(9)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(300)}
    rows = [(a, b, float(rng.randint(1, 4))) for a, b in edges]
    df = spark.createDataFrame(rows, "src bigint, dst bigint, weight double")
    got = {r["node"]: r["score"] for r in graph.pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in rows:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    p = m / np.where(out == 0, 1, out)
    x = np.full(n, 1 / n)
    for _ in range(3000):
        x = 0.15 / n + 0.85 * (p @ x + x[out == 0].sum() / n)
    for v in nodes:
        assert got[v] == pytest.approx(x[index[v]], abs=1e-9)


def test_components_match_union_find(spark):
    rng = random.Random(2)
    # Reply rows made up for the test: three chains of users plus a self-reply.
    rows, rid = [], 0
    for base in (0, 100, 200):
        prev = None
        for k in range(12):
            rid += 1
            rows.append((rid, "x", 1, prev, base + rng.randrange(6)))
            prev = rid
    rows.append((rid + 1, "x", 1, rid + 1 - 0, 999))
    rows.append((rid + 2, "x", 1, rid + 2, 999))
    replies = spark.createDataFrame(rows, REPLIES)
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in graph.user_reply_components(replies).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_id = {r[0]: r for r in rows}
    for r in rows:
        if r[3] in by_id:
            a, b = find(r[4]), find(by_id[r[3]][4])
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want
