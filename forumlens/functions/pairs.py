"""All pairs of items within each group, with large groups split across many tasks.

A plain self-join on the group key sends a group of s items to one task that
emits s*(s-1)/2 pairs.  Here a group is cut into k = ceil(s / block) blocks by
a hash of the item; every row is copied to the k cells (i, j), i <= j, its
block takes part in, and each cell joins block i with block j.  Every
unordered pair is emitted exactly once and no task handles more than about
block^2 pairs, however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 2_000


def pairs_within_groups(df: DataFrame, keys: list[str], item: str, block: int = DEFAULT_BLOCK,
                        a: str = "a", b: str = "b") -> DataFrame:
    """``(*keys, a, b)`` with a < b for every two distinct items sharing the group ``keys``.

    ``df`` must hold each (keys, item) once.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    tagged = (df.select(*keys, item).join(sizes, keys)
              .withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(block))).cast("int"))
              .withColumn("_blk", F.pmod(F.xxhash64(F.col(item)), F.col("_k")).cast("int")))
    left = tagged.select(*keys, F.col(item).alias("_x"), F.col("_blk").alias("_i"),
                         F.explode(F.sequence(F.col("_blk"), F.col("_k") - 1)).alias("_j"))
    right = tagged.select(*keys, F.col(item).alias("_y"), F.col("_blk").alias("_j"),
                          F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_i"))
    joined = left.join(right, [*keys, "_i", "_j"])
    same_block = F.col("_i") == F.col("_j")
    kept = joined.where((same_block & (F.col("_x") < F.col("_y"))) | (~same_block & (F.col("_x") != F.col("_y"))))
    return kept.select(*keys, F.least("_x", "_y").alias(a), F.greatest("_x", "_y").alias(b))
