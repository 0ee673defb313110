"""Ordering helpers: top-n reports, global ranks and running maxima.

A top-n with a small n runs as a partial top-k on every partition followed by
one merge of at most n rows per partition.  Keeping every row ranked instead
range-partitions the data, numbers rows inside each range and adds the row
counts of the lower ranges, so no task ever holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.rows import dealt
from forumlens.sources.sinks import materialize

# Above this n a top-n is computed as a full global ranking.
SMALL_TOP_N = 100_000
_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without gathering them in one task.

    ``order`` must be a total order over the rows (end it with a unique column).
    Rows are range-partitioned and checkpointed, so the per-range counts and the
    numbering read the same partitioning even if a task is retried.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    numbered = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    numbered = numbered.withColumn("_part", F.shiftright("_row", 33))
    # One row per range partition: a bounded table, safe to broadcast.
    starts = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_start",
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_part", F.coalesce("_start", F.lit(0)).alias("_start"))
    )
    return (
        numbered.join(F.broadcast(starts), "_part")
        .withColumn(rank_col, F.col("_start") + F.col("_row").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_part", "_row", "_start")
    )


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank; n < 0 keeps every row."""
    if n == 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("bigint"))
    if 0 < n <= SMALL_TOP_N:
        head = df.orderBy(*order).limit(n)
        # At most n rows reach this window.
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    ranked = global_rank(df, order, rank_col)
    return ranked if n < 0 else ranked.where(F.col(rank_col) <= n)


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a lower ``order_col`` (null for the first).

    Rows are range-partitioned by ``order_col``; each range takes the maxima of
    the ranges below it from a small per-range table and runs a window over
    its own rows only, so no task sees more than one range.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = materialize(df.repartitionByRange(parts, F.col(order_col)).withColumn("_part", F.spark_partition_id()))
    lower = (ranged.groupBy("_part").agg(F.max(value_col).alias("_part_max"))
             .withColumn("_below", F.max("_part_max").over(
                 Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
             .select("_part", "_below"))
    within = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt(ranged, "_part").join(F.broadcast(lower), "_part")
            .withColumn(out_col, F.greatest(F.col("_below"), F.max(value_col).over(within)))
            .drop("_part", "_below"))


def running_sums_before(df: DataFrame, key: str, order_col: str, sums: dict[str, Column]) -> DataFrame:
    """Add each ``sums`` column: its sum over rows of the same ``key`` with a lower ``order_col`` (0 for the first).

    ``(key, order_col)`` is unique.  Rows are range-partitioned by both, so a key with a large share
    of all rows spreads over many ranges; each range adds the totals its key has in the ranges below.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    valued = df.select("*", *[value.alias(f"_v_{name}") for name, value in sums.items()])
    ranged = materialize(valued.repartitionByRange(parts, key, order_col).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A key has at most one row per range here.
    lower = (ranged.groupBy(key, "_part").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
             .select(key, "_part", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_b_{n}") for n in sums]))
    within = Window.partitionBy(key, "_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt(ranged, key, "_part").join(lower, [key, "_part"])
    return summed.select(*df.columns, *[
        (F.col(f"_b_{n}") + F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0))).alias(n) for n in sums])


def latest_so_far(df: DataFrame, key: str, order: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` of the same ``key`` up to each row in ``order``.

    Rows are range-partitioned by key and order, so a key with a large share of all rows spreads over
    many ranges; each range takes over the last value its key has in the ranges below.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = materialize(df.repartitionByRange(parts, key, *order).withColumn("_part", F.spark_partition_id()))
    latest = F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order)))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # A key has at most one row per range here.
    lower = (ranged.groupBy(key, "_part").agg(latest.alias("_latest"))
             .select(key, "_part", F.last("_latest", ignorenulls=True).over(before).alias("_below")))
    within = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (dealt(ranged, key, "_part").join(lower, [key, "_part"])
            .withColumn(out_col, F.coalesce(F.last(value_col, ignorenulls=True).over(within), "_below")).drop("_part", "_below"))
