"""Approximate summaries of the like table: distinct likers, count quantiles, heavy hitters.

All three run as ordinary aggregations with map-side partial states:
HyperLogLog++ registers for the distinct likers of large questions, a quantile
summary over per-question counts, and exact per-question counts (one row per
question after the partial aggregate) for the heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id
from forumlens.operators.metrics import edge_counts

# 2^14 registers have a relative standard error of about 0.8%.
LOG_REGISTERS = 14
DEFAULT_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_likers(likes: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Per liked question, the estimated number of distinct non-null likers.

    One pass of mergeable HyperLogLog sketches, so a hot question never gathers its
    likers in one task, and repeated likes need no deduplication.
    """
    sketch = F.hll_sketch_agg("user_id", log_registers)
    return likes.groupBy("question_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_likers"))


def approx_like_count_quantiles(likes: DataFrame, probabilities=DEFAULT_PROBABILITIES,
                                accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of likes per liked question: one row per probability.

    ``accuracy`` bounds the rank error by 1/accuracy of the population.
    """
    counts = edge_counts(likes, "n")
    probs = [float(p) for p in probabilities]
    values = counts.agg(F.percentile_approx(F.col("n").cast("double"), probs, accuracy).alias("_v"))
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("double"))


def approx_top_liked_questions(likes: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Questions holding at least ``phi`` of all likes, with their like counts.

    Counts per question are exact (partial aggregation keeps one row per
    question and partition), which is within any ``eps``; the threshold uses
    the total like count.
    """
    counts = edge_counts(likes, "approx_likes")
    total = counts.agg(F.sum("approx_likes")).first()[0] or 0
    return counts.where(F.col("approx_likes") >= F.lit(phi * total)).select(
        "question_id", F.col("approx_likes").cast("bigint"))
