"""A per-question like count table kept current by merging only new likes.

The table is stored as immutable versions.  Each version holds the counts and
the highest like id merged so far; a merge reads likes above that mark only,
counts them per question, and upserts the changed counts: untouched rows are
carried over, changed rows replaced.  Rerunning a merge with the same likes
finds nothing above the mark and leaves the counts unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id
from forumlens.operators.metrics import edge_counts
from forumlens.sources.sinks import write_new


@dataclass(frozen=True)
class LikeCounts:
    """``counts(question_id, num_likes)`` covering every like with id <= ``merged_through``."""

    counts: DataFrame
    merged_through: int


def count_likes(likes: DataFrame, through: int) -> LikeCounts:
    """A fresh count table over likes with id <= ``through``."""
    kept = likes.where(F.col("id") <= through)
    return LikeCounts(edge_counts(kept, "num_likes").select("question_id", F.col("num_likes").cast("bigint")),
                      through)


def merge_new_likes(state: LikeCounts, likes: DataFrame) -> LikeCounts:
    """Upsert the counts of likes above the mark into ``state``."""
    fresh = once_by_id(likes.select("id", "question_id").where(F.col("id") > state.merged_through))
    top = fresh.agg(F.max("id")).first()[0]
    if top is None:
        return state
    delta = edge_counts(fresh, "_added", dedupe=False)
    changed = (delta.join(state.counts, "question_id", "left")
               .select("question_id", (F.coalesce("num_likes", F.lit(0)) + F.col("_added")).cast("bigint").alias("num_likes")))
    kept = state.counts.join(delta.select("question_id"), "question_id", "left_anti")
    return LikeCounts(kept.unionByName(changed), int(top))


def save_like_counts(state: LikeCounts, path: str) -> LikeCounts:
    """Write a version (counts and mark) to a new folder and return it as written."""
    spark = state.counts.sparkSession
    counts = write_new(state.counts, f"{path}/counts")
    write_new(spark.createDataFrame([(state.merged_through,)], "merged_through bigint"), f"{path}/mark")
    return LikeCounts(counts, state.merged_through)


def load_like_counts(spark: SparkSession, path: str) -> LikeCounts:
    mark = spark.read.parquet(f"{path}/mark").first()["merged_through"]
    return LikeCounts(spark.read.parquet(f"{path}/counts"), int(mark))
