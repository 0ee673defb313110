"""Days on which questions got far more likes than their own history explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.operators.activity import epoch_day, timed

HISTORY_DAYS = 28


def _median(numbers: Column) -> Column:
    """The mean of the two middle values of an array of ``HISTORY_DAYS`` numbers."""
    ordered = F.sort_array(numbers)
    return (ordered[HISTORY_DAYS // 2 - 1] + ordered[HISTORY_DAYS // 2]) / 2


def _once(value: Column) -> Column:
    """``value`` worked out once for each row; a plain column is worked out again wherever it is used."""
    return F.explode(F.array(value))


def like_bursts(likes: DataFrame, like_times: DataFrame, times_spread: int = 5) -> DataFrame:
    """``question_id, day, likes, usual_likes, spread`` of each UTC day with a burst of likes.

    ``usual_likes`` is the median of the 28 days before, days without likes included, and ``spread`` the median
    distance from it; neither is moved much by earlier bursts.  A burst is more than ``times_spread`` spreads, at
    least as many likes, above the usual.  Days in the first four weeks after a question's first like
    are not judged.  Likes are counted by day first, so a question has one row for each day at most.
    """
    daily = (timed(likes.select("id", "question_id"), like_times).groupBy("question_id", epoch_day("created_at").alias("_day"))
             .agg(F.count(F.lit(1)).alias("likes")))
    by_day = Window.partitionBy("question_id").orderBy("_day")
    before = F.collect_list("likes").over(by_day.rangeBetween(-HISTORY_DAYS, -1))
    first_day = F.min("_day").over(Window.partitionBy("question_id"))
    judged = (daily.select("*", before.alias("_before"), first_day.alias("_first_day"))
              .where((F.col("likes") > times_spread) & (F.col("_day") - F.col("_first_day") >= HISTORY_DAYS)))
    empty_days = F.array_repeat(F.lit(0).cast("bigint"), F.lit(HISTORY_DAYS) - F.size("_before"))
    usual = judged.withColumn("_history", F.concat("_before", empty_days)).select("*", _once(_median(F.col("_history"))).alias("usual_likes"))
    spread = usual.select("*", _once(_median(F.transform("_history", lambda n: F.abs(n - F.col("usual_likes"))))).alias("spread"))
    return spread.where(F.col("likes") > F.col("usual_likes") + times_spread * F.greatest("spread", F.lit(1.0))).select(
        "question_id", F.date_from_unix_date("_day").alias("day"), "likes", "usual_likes", "spread")
