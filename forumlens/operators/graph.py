"""User graphs built from replies and likes: who answers whom, communities, influence.

Edges are aggregated before any iteration, so a user with millions of replies
is one row per neighbour.  Iterative algorithms checkpoint their state each
round (reliably, in the shared folder) to keep plans short and restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import dealt, once_by_id, question_authors
from forumlens.sources.sinks import materialize


def reply_network_edges(replies: DataFrame) -> DataFrame:
    """(from_user, to_user, num_replies): replies from a user to the author of the parent reply."""
    nodes = once_by_id(replies.select("id", "parent_id", "user_id"))
    per_parent = (nodes.where(F.col("parent_id").isNotNull())
                  .groupBy("parent_id", F.col("user_id").alias("from_user"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    parents = nodes.select(F.col("id").alias("_pid"), F.col("user_id").alias("to_user"))
    return (per_parent.join(parents, F.col("parent_id") == F.col("_pid"))
            .groupBy("from_user", "to_user").agg(F.sum("_n").cast("bigint").alias("num_replies")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: each node of an undirected graph with the lowest node id of its component.

    Edges are rewired until every component is a star around its lowest node.  In
    turn, each node links its higher neighbours to the lowest node it knows
    (large star), then its lower neighbours and itself (small star).  Both keep
    components whole, and even one long path needs only a few dozen rounds.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    both = materialize(both)
    nodes = both.select(F.col("a").alias("node")).unionByName(both.select(F.col("b").alias("node"))).distinct()
    links = both.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        known = links.select(F.col("low").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        lowest = known.groupBy(F.col("node").alias("low")).agg(F.min("other").alias("to"))
        large = links.join(lowest, "low").select("high", F.col("to").alias("low")).distinct()
        centres = large.groupBy("high").agg(F.min("low").alias("to"))
        small = large.join(centres, "high").where("low != to").select(F.col("low").alias("high"), F.col("to").alias("low"))
        links = materialize(small.unionByName(centres.select("high", F.col("to").alias("low"))).distinct())
        # Done when no node has two lower neighbours and no centre hangs on another centre.
        roles = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("centre")).unionByName(
            links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("centre")).distinct())
        roles = roles.groupBy("node").agg(F.sum("up").alias("up"), F.sum("centre").alias("centre"))
        if roles.where("up > 1 or (up > 0 and centre > 0)").isEmpty():
            break
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))


def user_reply_components(replies: DataFrame) -> DataFrame:
    """Users in conversation communities: components of the undirected who-replied-to-whom graph."""
    edges = reply_network_edges(replies).select(F.col("from_user").alias("src"), F.col("to_user").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"))


def like_influence_edges(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """(src liker, dst author, weight): likes with a user, on a stored question, per author of it."""
    kept = once_by_id(likes.select("id", "user_id", "question_id")).where(F.col("user_id").isNotNull())
    per_question = kept.groupBy("user_id", "question_id").agg(F.count(F.lit(1)).alias("_n"))
    authors = question_authors(questions).where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("_qid"), F.col("user_id").alias("dst"))
    return (per_question.join(authors, F.col("question_id") == F.col("_qid"))
            .groupBy(F.col("user_id").alias("src"), "dst").agg(F.sum("_n").cast("double").alias("weight")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """Stationary PageRank of a weighted directed graph ``(src, dst, weight)``: ``(node, score)``.

    Nodes without outgoing edges spread their score uniformly, as does the teleport.  The scores sum to
    1 in every round, so an error shrinks by ``damping`` at least, and by far more where the graph mixes
    well.  The state is checkpointed every round, until its L1 change is below ``tol``.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    ends = edges.select(F.col("src").alias("node"), F.lit(False).alias("sink")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(True).alias("sink")))
    nodes = materialize(ends.groupBy("node").agg(F.bool_and("sink").alias("sink")))
    n, sinks = nodes.agg(F.count(F.lit(1)), F.count_if("sink")).first()
    if n == 0:
        return spark.createDataFrame([], "node bigint, score double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    share = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    # Every round reads the shares by source.
    share = materialize(dealt(share, "src").sortWithinPartitions("src"))

    def step(x: DataFrame, spread: float) -> DataFrame:
        """The next scores beside the ``old`` ones; nodes without outgoing edges hold ``spread`` in all."""
        flow = share.join(x.select(F.col("node").alias("src"), "score"), "src").select(
            F.col("dst").alias("node"), (F.col("score") * F.col("p")).alias("inflow"))
        # Every node takes part, with zero inflow when nothing links to it.
        every = flow.unionByName(x.select("node", "sink", F.col("score").alias("old"), F.lit(0.0).alias("inflow")), allowMissingColumns=True)
        base = (1.0 - damping + damping * spread) / n
        return every.groupBy("node").agg(F.max("sink").alias("sink"), F.max("old").alias("old"),
                                         (F.lit(base) + F.lit(damping) * F.sum("inflow")).alias("score"))

    x, spread = nodes.withColumn("score", F.lit(1.0 / n)), sinks / n
    for _ in range(max_rounds):
        x = materialize(step(x, spread))
        total, spread, delta = x.agg(F.sum("score"), F.coalesce(F.sum(F.when(F.col("sink"), F.col("score"))), F.lit(0.0)),
                                     F.sum(F.abs(F.col("score") - F.col("old")))).first()
        if delta < tol:
            return x.select("node", (F.col("score") / F.lit(total)).alias("score"))
    raise RuntimeError(f"PageRank still changes by more than {tol} after {max_rounds} rounds")


def author_influence_rank(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """PageRank of the graph where each like links the liker to the liked question's author."""
    ranks = pagerank(like_influence_edges(likes, questions))
    return ranks.select(F.col("node").alias("user_id"), "score")


def user_reply_reach(replies: DataFrame) -> DataFrame:
    """Per user on the reply network: replies sent to and received from other reply authors.

    One row per user on at least one who-replied-to-whom edge: replies_sent
    (their replies whose parent is stored), replies_received (stored replies
    answering theirs), users_answered and answered_by (distinct counterparts,
    self included when a user answers their own reply).
    """
    edges = reply_network_edges(replies)
    sent = edges.groupBy(F.col("from_user").alias("user_id")).agg(
        F.sum("num_replies").alias("replies_sent"), F.count(F.lit(1)).alias("users_answered"))
    got = edges.groupBy(F.col("to_user").alias("user_id")).agg(
        F.sum("num_replies").alias("replies_received"), F.count(F.lit(1)).alias("answered_by"))
    both = sent.join(got, "user_id", "full")
    return both.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("replies_sent", "replies_received", "users_answered", "answered_by")])
