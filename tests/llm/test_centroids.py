"""Clusters equal those of plain rounds over all vectors and centroids."""

import hashlib
import os

import numpy as np
from pyspark.sql import functions as F

from forumlens.llm import centroids, jobs


def plain(rows: list[tuple], clusters: int, rounds: int, components: int) -> list[tuple]:
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == components and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    vectors = np.array([v for _, v in kept], dtype=np.int64)
    centres = vectors[:clusters].copy()
    for last in [False] * rounds + [True]:
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centres], axis=1)
        own = distances.argmin(axis=1)
        if not last:
            for c in set(own.tolist()):
                centres[c] = vectors[own == c].sum(axis=0) // (own == c).sum()
    least = distances.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return sorted((i, int(c), int(d), int(least[own == c].sum()), int(least.sum()), digest[c]) for (i, _), c, d in zip(kept, own, least))


def test_given_vectors(spark):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
        assert sorted(map(tuple, jobs.cluster_vectors(spark, base).collect())) == plain(rows, 40, 5, 64)


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    spread = (rng.normal(size=(3_000, 3)) + rng.integers(0, 6, size=(3_000, 1)) * 9).tolist()
    rows = [(i, v) for i, v in enumerate(spread)] + [(5_000 + i, [1.0, 2.0, 3.0]) for i in range(500)]
    rows += [(9_000, None), (9_001, []), (9_002, [1.0, None, 2.0]), (9_003, [1.0, float("nan"), 0.0]), (9_004, [float("inf"), 0.0, 0.0]), (9_005, [1.0])]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id bigint, embedding array<double>, cluster int, values string")
    found = centroids.cluster(table, clusters=7, rounds=6, components=3)
    assert sorted(map(tuple, found.collect())) == plain(rows, 7, 6, 3)
    few = centroids.cluster(table.where("vec_id < 3"), clusters=7, components=3).collect()
    assert sorted(r.cluster for r in few) == [0, 1, 2] and {r.inertia for r in few} == {0}
    assert centroids.cluster(table.limit(0), components=3).count() == 0
    huge = spark.createDataFrame([(None, [1e300, 0.0]), (None, [-1e300, 0.0])], "vec_id bigint, embedding array<double>")
    assert centroids.cluster(huge, clusters=1, components=2).count() == 2


def test_settled_vectors_are_not_rescanned():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-9, 9, (200, 4)), rng.integers(-9, 9, (200, 4)) + 10_000])
    bounds = centroids.Bounds(np.array([[0] * 4, [10_000] * 4]))
    heaps, changes = centroids.reassign(vectors, None, bounds)
    assert len(changes) == 400
    _, changes = centroids.reassign(vectors, heaps, bounds.moved_to(bounds.centroids + [[1], [3]]))
    assert len(changes) == 0


def test_vectors_are_not_shuffled_between_rounds(spark):
    tables = centroids._Bucketed(spark)
    rows = spark.range(100).select(F.col("id").alias("block"))
    joined = tables.store(rows, "left_blocks").join(tables.store(rows, "right_blocks").hint("merge"), "block")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    tables.forget()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
