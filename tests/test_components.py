"""Connected components of long, dense and odd graphs."""

import random

from forumlens.operators.graph import connected_components


def components(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_a_long_path_in_random_id_order_is_one_component(spark):
    ids = list(range(2_000))
    random.Random(1).shuffle(ids)
    found = components(spark, list(zip(ids, ids[1:])))
    assert len(found) == 2_000 and set(found.values()) == {0}


def test_random_graph_loops_repeats_and_nulls(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(900, 900), (None, 5), (7, None)]
    edges += edges[:20]
    label = {}
    for a, b in edges:
        if a is not None and b is not None:
            label.setdefault(a, a), label.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a is not None and b is not None and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    assert components(spark, edges) == label


def test_no_edges(spark):
    assert components(spark, []) == {}
