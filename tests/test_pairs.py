"""Pairs within groups: exactly the brute-force pairs, whatever the block size."""

from itertools import combinations

import pytest

from forumlens.functions.pairs import pairs_within_groups


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_pairs_match_brute_force(spark, block):
    rows = [(g, i) for g, n in ((1, 40), (2, 1), (3, 5), (4, 0)) for i in range(n)] + [(5, 10), (5, 3)]
    df = spark.createDataFrame(rows, "g bigint, item bigint")
    got = sorted(tuple(r) for r in pairs_within_groups(df, ["g"], "item", block=block).collect())
    groups = {}
    for g, i in rows:
        groups.setdefault(g, []).append(i)
    want = sorted((g, a, b) for g, items in groups.items() for a, b in combinations(sorted(items), 2))
    assert got == want
