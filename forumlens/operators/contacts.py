"""Users who answer each other: how closed their circles are, and how far it is to an expert.

Two users are in contact when a stored reply of one has a stored parent by the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.pairs import pairs_within_groups
from forumlens.operators.graph import reply_network_edges
from forumlens.operators.metrics import user_average_karma
from forumlens.sources.sinks import materialize


def contacts(answered: DataFrame) -> DataFrame:
    """``a, b`` with a < b for every two different users in contact; ``answered`` holds ``from_user, to_user``."""
    return answered.where("from_user != to_user").select(F.least("from_user", "to_user").alias("a"), F.greatest("from_user", "to_user").alias("b")).distinct()


def discussion_circles(replies: DataFrame) -> DataFrame:
    """``user_id, partners, linked_pairs, closeness`` of every user in contact with another.

    Each contact is kept by its less connected user, so even the busiest user keeps few: below the square
    root of twice the number of contacts.  Two contacts that one user keeps make a triangle if they
    are in contact too, and every triangle is found exactly once.
    """
    pairs = materialize(contacts(reply_network_edges(replies)))
    degree = pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("partners"))
    known = (pairs.join(degree.select(F.col("user_id").alias("a"), F.col("partners").alias("_na")), "a")
             .join(degree.select(F.col("user_id").alias("b"), F.col("partners").alias("_nb")), "b"))
    a_keeps = (F.col("_na") < F.col("_nb")) | ((F.col("_na") == F.col("_nb")) & (F.col("a") < F.col("b")))
    kept = materialize(known.select(F.when(a_keeps, F.col("a")).otherwise(F.col("b")).alias("_by"),
                                    F.when(a_keeps, F.col("b")).otherwise(F.col("a")).alias("_other")))
    triangles = pairs_within_groups(kept, ["_by"], "_other").join(pairs, ["a", "b"])
    linked = triangles.select(F.explode(F.array("_by", "a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    all_pairs = F.col("partners") * (F.col("partners") - 1) / 2
    return degree.join(linked, "user_id", "left").select(
        "user_id", "partners", F.coalesce("_n", F.lit(0)).alias("linked_pairs"),
        F.when(F.col("partners") > 1, F.coalesce("_n", F.lit(0)) / all_pairs).alias("closeness"))


def hops_to_experts(users: DataFrame, questions: DataFrame, likes: DataFrame, replies: DataFrame, min_karma: float = 50) -> DataFrame:
    """``user_id, hops, expert_id``: the nearest user with at least ``min_karma`` average karma, by contacts.

    One search starts at all experts at once and takes one more contact in each round, until a round reaches nobody
    new.  A user's contacts are at most one hop nearer or farther, so a round compares with the last two only.
    """
    answered = materialize(reply_network_edges(replies))
    pairs = contacts(answered)
    neighbours = materialize(pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("_from"), F.col("b").alias("user_id")), F.struct(F.col("b").alias("_from"), F.col("a").alias("user_id")))).alias("_e")).select("_e.*"))
    writers = answered.select(F.explode(F.array("from_user", "to_user")).alias("user_id")).where("user_id is not null").distinct()
    experts = user_average_karma(users, questions, likes).where(F.col("average_karma") >= min_karma).select("user_id")
    reached = materialize(writers.join(experts, "user_id", "left_semi").select("user_id", F.lit(0).cast("bigint").alias("hops"), F.col("user_id").alias("expert_id")))
    rounds, before = [reached], reached.where("false")
    while not reached.isEmpty():
        near = neighbours.join(reached.withColumnRenamed("user_id", "_from"), "_from").groupBy("user_id").agg(
            (F.min("hops") + 1).alias("hops"), F.min("expert_id").alias("expert_id"))
        new = near.join(reached.select("user_id").unionByName(before.select("user_id")), "user_id", "left_anti")
        before, reached = reached, materialize(new)
        rounds.append(reached)
    found = rounds[0]
    for later in rounds[1:]:
        found = found.unionByName(later)
    return writers.join(found, "user_id", "left")
