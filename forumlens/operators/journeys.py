"""What users do one after another: visits, the way from following to replying, and common first steps.

An action is a follow, like or reply with a known user and time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.ranking import latest_so_far
from forumlens.functions.rows import dealt
from forumlens.operators.activity import timed
from forumlens.sources.sinks import materialize

KINDS = {"follow": "question_follows", "like": "question_likes", "reply": "replies"}
IDLE_SECONDS = 30 * 60


def actions(tables, times: dict[str, DataFrame]) -> DataFrame:
    """``user_id, kind, id, question_id, created_at`` of every action; ``times`` is keyed by table."""
    return reduce(DataFrame.unionByName, [
        timed(tables.table(table).select("id", "user_id", "question_id").where("user_id is not null"), times[table])
        .select("user_id", F.lit(kind).alias("kind"), "id", "question_id", "created_at")
        for kind, table in KINDS.items()])


def user_sessions(done: DataFrame) -> DataFrame:
    """Visits: a user's actions with less than 30 minutes between each and the next.

    Actions in the same half hour always share a visit, so they are summed first; only these sums,
    a few thousand for the busiest user, are put in order.
    """
    slot = F.floor(F.unix_seconds("created_at") / IDLE_SECONDS)
    counts = {name: F.count_if(F.col("kind") == kind) for name, kind in (("likes", "like"), ("follows", "follow"), ("replies", "reply"))}
    slots = dealt(done.withColumn("_slot", slot), "user_id", "_slot").groupBy("user_id", "_slot").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), *[n.alias(c) for c, n in counts.items()])
    order = Window.partitionBy("user_id").orderBy("_slot")
    idle = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    starts = dealt(slots, "user_id").withColumn("_new", F.coalesce((idle >= IDLE_SECONDS * 1_000_000).cast("int"), F.lit(1)))
    return (starts.withColumn("_visit", F.sum("_new").over(order)).groupBy("user_id", "_visit")
            .agg(F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), *[F.sum(c).alias(c) for c in counts]).drop("_visit"))


def follow_like_reply_funnel(done: DataFrame) -> DataFrame:
    """``step, action, users, stopped``: users who follow, then like, then reply, all within a week of a follow.

    The latest follow before a like is its best start, and the latest such like before a reply is the
    reply's.  So each action needs only what its user did last, however many actions a user has.
    """
    # Later means strictly later: at one moment, a step comes before the one that would lead to it.
    moments = done.select("user_id", F.col("created_at").alias("_at"), "kind", F.when(F.col("kind") == "follow", F.col("created_at")).alias("_follow"),
                          F.expr("CASE kind WHEN 'reply' THEN 0 WHEN 'like' THEN 1 ELSE 2 END").alias("_place"))
    order = ["_at", "_place"]
    started = latest_so_far(dealt(moments, "user_id", "_at").distinct(), "user_id", order, "_follow", "_start").withColumn(
        "_liked", F.when(F.col("kind") == "like", F.col("_start")))
    liked = latest_so_far(started, "user_id", order, "_liked", "_like_start")
    in_time = {2: (F.col("kind") == "like") & (F.col("_at") <= F.col("_start") + F.expr("INTERVAL 168 HOURS")),
               3: (F.col("kind") == "reply") & (F.col("_at") <= F.col("_like_start") + F.expr("INTERVAL 168 HOURS"))}
    step = F.when(in_time[3], 3).when(in_time[2], 2).when(F.col("kind") == "follow", 1)
    reached = liked.groupBy("user_id").agg(F.max(step).alias("_step"))
    counts = reached.agg(*[F.count_if(F.col("_step") >= n).alias(f"_{n}") for n in (1, 2, 3)], F.lit(0).cast("bigint").alias("_4"))
    rows = [F.struct(F.lit(n).cast("bigint").alias("step"), F.lit(kind).alias("action"), F.col(f"_{n}").alias("users"),
                     (F.col(f"_{n}") - F.col(f"_{n + 1}")).alias("stopped")) for n, kind in enumerate(KINDS, 1)]
    return counts.select(F.inline(F.array(*rows)))


def common_first_steps(done: DataFrame, min_users: int = 20, first: int = 10) -> DataFrame:
    """``path, length, users``: step sequences that at least ``min_users`` users take within their first steps.

    Other steps may lie between.  A path is no more common than its rarest step, so rare steps are left out before
    the paths of a user are listed; with ten first steps there are at most 1,023 for each.
    """
    order = Window.partitionBy("user_id").orderBy("created_at", "kind", "id")
    early = done.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= first).select(
        "user_id", "_n", F.concat_ws(" ", "kind", "question_id").alias("step"))
    early = materialize(early)
    common = early.groupBy("step").agg(F.count_distinct("user_id").alias("_users")).where(F.col("_users") >= min_users).select("step")
    walks = (early.join(common, "step", "left_semi").groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("_n", "step")))["step"].alias("_steps")))
    paths = F.aggregate("_steps", F.array(F.array().cast("array<string>")),
                        lambda found, step: F.array_distinct(F.concat(found, F.transform(found, lambda path: F.array_append(path, step)))))
    taken = walks.select(F.explode(paths).alias("_path")).where(F.size("_path") > 0)
    return (taken.groupBy("_path").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_users)
            .select(F.array_join("_path", " > ").alias("path"), F.size("_path").cast("bigint").alias("length"), "users"))
