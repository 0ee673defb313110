"""Reply threads: depth, root, ancestors, subtree sizes and broken chains.

Parent links form a forest with defects: a parent may name no stored reply,
and a few replies form loops.  Chains are resolved by pointer doubling: every
unresolved reply keeps a pointer 2^k hops up and, each round, jumps to the
pointer's own pointer.  A chain of depth d resolves in about log2(d) rounds;
each round is one join of the still-unresolved replies and is checkpointed,
so the plan stays short and survives lost executors.  A round that resolves
nothing proves the rest sit on or below a loop (depths along a chain are
consecutive, so a pending chain always resolves some reply each round).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.ranking import running_sums_before, top_n
from forumlens.functions.rows import once_by_id
from forumlens.sources.sinks import materialize

OK, MISSING, LOOP = "ok", "missing_parent", "loop"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def thread_nodes(replies: DataFrame) -> DataFrame:
    """One row per stored reply: id, parent_id, question_id, user_id."""
    return once_by_id(replies.select("id", "parent_id", "question_id", "user_id"))


@dataclass(frozen=True)
class Chains:
    """Per reply: ``id, root_id, depth, status, blocker_id`` (status ok, missing_parent or loop)."""

    resolved: DataFrame


def resolve_chains(nodes: DataFrame) -> Chains:
    """Follow parent links of ``nodes(id, parent_id)`` to a root, a missing id or a loop."""
    nodes = materialize(nodes.select("id", "parent_id"))
    roots = nodes.where(F.col("parent_id").isNull()).select(
        "id", F.col("id").alias("root_id"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(OK).alias("status"), F.lit(None).cast("bigint").alias("blocker_id"))
    active = nodes.where(F.col("parent_id").isNotNull()).select(
        "id", F.col("parent_id").alias("ptr"), F.lit(1).cast("bigint").alias("dist"))
    resolved_parts = [roots]
    pending = active.count()
    while pending:
        lookup = _union([
            _union(resolved_parts).select(F.col("id").alias("t_id"), F.col("status").alias("t_status"),
                                          F.lit(None).cast("bigint").alias("t_ptr"), F.lit(None).cast("bigint").alias("t_dist"),
                                          F.col("root_id").alias("t_root"), F.col("depth").alias("t_depth"),
                                          F.col("blocker_id").alias("t_blocker")),
            active.select(F.col("id").alias("t_id"), F.lit("active").alias("t_status"), F.col("ptr").alias("t_ptr"),
                          F.col("dist").alias("t_dist"), F.lit(None).cast("bigint").alias("t_root"),
                          F.lit(None).cast("bigint").alias("t_depth"), F.lit(None).cast("bigint").alias("t_blocker")),
        ])
        step = materialize(active.join(lookup, F.col("ptr") == F.col("t_id"), "left"))
        done = step.where(F.col("t_status").isin(OK, MISSING) | F.col("t_id").isNull()).select(
            "id",
            F.when(F.col("t_status") == OK, F.col("t_root")).alias("root_id"),
            F.when(F.col("t_status") == OK, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(F.col("t_status") == OK, F.lit(OK)).otherwise(F.lit(MISSING)).alias("status"),
            F.when(F.col("t_id").isNull(), F.col("ptr")).when(F.col("t_status") == MISSING, F.col("t_blocker"))
            .alias("blocker_id"))
        still = step.where(F.col("t_status") == "active").select(
            "id", F.col("t_ptr").alias("ptr"), (F.col("dist") + F.col("t_dist")).alias("dist"))
        remaining = still.count()
        if remaining == pending:
            active = still
            break
        resolved_parts.append(done)
        active, pending = still, remaining
    loops = _loop_blockers(nodes.join(active.select("id"), "id", "left_semi"), pending)
    return Chains(_union(resolved_parts + [loops]))


def _loop_blockers(on_loops: DataFrame, size: int) -> DataFrame:
    """For replies whose chains never end, the lowest id of the loop each chain runs into.

    After K doubling rounds with 2^K >= the number of such replies, every
    pointer sits on its loop, and the minimum over the next 2^K steps from
    there covers the whole loop and nothing else.
    """
    empty_cols = [F.lit(None).cast("bigint").alias("root_id"), F.lit(None).cast("bigint").alias("depth"),
                  F.lit(LOOP).alias("status")]
    if size == 0:
        return on_loops.select("id", *empty_cols, F.lit(None).cast("bigint").alias("blocker_id")).where(F.lit(False))
    state = materialize(on_loops.select("id", F.col("parent_id").alias("ptr"), F.col("id").alias("low")))
    for _ in range(max(1, math.ceil(math.log2(size + 1)))):
        hop = state.select(F.col("id").alias("h_id"), F.col("ptr").alias("h_ptr"), F.col("low").alias("h_low"))
        state = materialize(state.join(hop, F.col("ptr") == F.col("h_id")).select(
            "id", F.col("h_ptr").alias("ptr"), F.least("low", "h_low").alias("low")))
    hop = state.select(F.col("id").alias("h_id"), F.col("low").alias("h_low"))
    return state.join(hop, F.col("ptr") == F.col("h_id")).select("id", *empty_cols, F.col("h_low").alias("blocker_id"))


def reply_thread_depth(replies: DataFrame) -> DataFrame:
    """Per reply: root_id and depth, both null when the chain hits a missing parent or a loop."""
    chains = resolve_chains(thread_nodes(replies)).resolved
    return chains.select("id", "root_id", "depth")


def broken_threads(replies: DataFrame) -> DataFrame:
    """Replies whose chain never reaches a root, with the reason and the blocking id."""
    chains = resolve_chains(thread_nodes(replies)).resolved
    return chains.where(F.col("status") != OK).select("id", F.col("status").alias("reason"), "blocker_id")


def well_formed(replies: DataFrame) -> DataFrame:
    """Replies whose chain reaches a root, with root_id, depth, parent, question and author."""
    nodes = thread_nodes(replies)
    chains = resolve_chains(nodes).resolved.where(F.col("status") == OK).select("id", "root_id", "depth")
    return materialize(chains.join(nodes, "id"))


def ancestor_pairs(ok: DataFrame) -> DataFrame:
    """Transitive closure of the parent link over well-formed replies: id, ancestor_id, distance.

    Round k joins each reply's ancestor at distance 2^k with that ancestor's
    own closure up to 2^k, doubling the covered distance; each round's new
    pairs are checkpointed and the closure is the union of the rounds.
    """
    first = materialize(ok.where(F.col("depth") >= 1).select(
        "id", F.col("parent_id").alias("ancestor_id"), F.lit(1).cast("bigint").alias("distance")))
    parts = [first]
    frontier, step = first, 1
    while frontier.limit(1).count() > 0:
        closure = _union(parts).select(F.col("id").alias("c_id"), F.col("ancestor_id").alias("c_anc"),
                                       F.col("distance").alias("c_dist"))
        grown = materialize(frontier.join(closure, F.col("ancestor_id") == F.col("c_id")).select(
            "id", F.col("c_anc").alias("ancestor_id"), (F.lit(step) + F.col("c_dist")).alias("distance")))
        parts.append(grown)
        step *= 2
        frontier = grown.where(F.col("distance") == step)
    return _union(parts)


def reply_ancestors(replies: DataFrame) -> DataFrame:
    """Every (reply, ancestor, distance) of well-formed threads."""
    return ancestor_pairs(well_formed(replies))


def reply_subtree_size(replies: DataFrame) -> DataFrame:
    """Per well-formed reply: descendants at any depth and the height of its subtree."""
    return subtree_sizes(well_formed(replies))


def subtree_sizes(ok: DataFrame) -> DataFrame:
    """``(id, descendants, height)`` of the given well-formed replies.

    After k rounds a reply knows its descendants less than 2^k hops below.  Each round adds
    what the replies exactly 2^k hops below know, so there is one row per reply and round.
    """
    sizes = ok.select("id", F.lit(0).cast("bigint").alias("descendants"), F.lit(0).cast("bigint").alias("height"))
    climbing = ok.where(F.col("depth") >= 1).select("id", F.col("parent_id").alias("ptr"), "depth")
    step = 1
    while not climbing.isEmpty():
        below = (climbing.join(sizes, "id").groupBy(F.col("ptr").alias("id"))
                 .agg(F.sum(F.col("descendants") + 1).alias("_more"), F.max(F.col("height") + step).alias("_lower")))
        sizes = materialize(sizes.join(below, "id", "left").select(
            "id", (F.col("descendants") + F.coalesce("_more", F.lit(0))).alias("descendants"),
            F.greatest("height", "_lower").alias("height")))
        step *= 2
        hop = climbing.select(F.col("id").alias("ptr"), F.col("ptr").alias("_up"))
        climbing = materialize(climbing.where(F.col("depth") >= step).join(hop, "ptr")
                               .select("id", F.col("_up").alias("ptr"), "depth"))
    return sizes


def thread_reading_order(replies: DataFrame) -> DataFrame:
    """Per well-formed reply: its position in its thread as a page shows it, and its indentation.

    A reply comes one place after its parent, plus the replies in its earlier siblings' subtrees.
    Those distances are summed up to the root by doubling the hops covered each round.
    """
    ok = well_formed(replies)
    below = ok.where(F.col("depth") >= 1).join(subtree_sizes(ok), "id").select(
        "id", "root_id", "parent_id", "depth", (F.col("descendants") + 1).alias("_size"))
    after_parent = running_sums_before(below, "parent_id", "id", {"_before": F.col("_size")})
    placed = materialize(after_parent.select("id", "root_id", "depth", F.col("parent_id").alias("ptr"),
                                             (F.col("_before") + 1).alias("_offset")))
    deepest = placed.agg(F.max("depth")).first()[0] or 0
    step = 1
    while step < deepest:
        hop = placed.select(F.col("id").alias("ptr"), F.col("ptr").alias("_up"), F.col("_offset").alias("_more"))
        moved = placed.where(F.col("depth") > step).join(hop, "ptr").select(
            "id", "root_id", "depth", F.col("_up").alias("ptr"), (F.col("_offset") + F.col("_more")).alias("_offset"))
        placed = materialize(placed.where(F.col("depth") <= step).unionByName(moved))
        step *= 2
    roots = ok.where(F.col("depth") == 0).select("id", "root_id", F.lit(1).cast("bigint").alias("position"), "depth")
    return roots.unionByName(placed.select("id", "root_id", (F.col("_offset") + 1).alias("position"), "depth"))


def thread_participants(replies: DataFrame) -> DataFrame:
    """Per thread root: question, replies in the thread, distinct writers and greatest depth."""
    ok = well_formed(replies)
    per_root = ok.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("num_replies"), F.countDistinct("user_id").alias("num_users"),
        F.max("depth").alias("max_depth"))
    roots = ok.where(F.col("depth") == 0).select(F.col("id").alias("root_id"), "question_id")
    return roots.join(per_root, "root_id").select(
        "root_id", "question_id", F.col("num_replies").cast("bigint"), F.col("num_users").cast("bigint"),
        F.col("max_depth").cast("bigint"))


def cross_question_replies(replies: DataFrame) -> DataFrame:
    """Replies whose parent reply sits on a different question."""
    nodes = thread_nodes(replies)
    parents = nodes.select(F.col("id").alias("_pid"), F.col("question_id").alias("parent_question_id"))
    return (nodes.where(F.col("parent_id").isNotNull())
            .join(parents, F.col("parent_id") == F.col("_pid"))
            .where(F.col("question_id") != F.col("parent_question_id"))
            .select("id", "question_id", "parent_id", "parent_question_id"))


def largest_threads(replies: DataFrame, questions: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The n well-formed threads with the most replies, ties by the lowest root id.

    One row per kept thread: rank, root_id, question_id, title (one stored
    version, null when the question is missing), root_user_id and the root
    author's names (null when missing), num_replies, num_users, max_depth.
    """
    nodes = thread_nodes(replies)
    sizes = thread_participants(replies)
    ranked = top_n(sizes, [F.col("num_replies").desc(), F.col("root_id").asc()], n)
    roots = nodes.select(F.col("id").alias("root_id"), F.col("user_id").alias("root_user_id"))
    titles = (questions.select(F.col("id").alias("question_id"), "title").where(F.col("question_id").isNotNull())
              .join(ranked.select("question_id"), "question_id", "left_semi")
              .groupBy("question_id").agg(F.min("title").alias("title")))
    names = users.select(F.col("id").alias("root_user_id"), F.col("f_name").alias("author_f_name"),
                         F.col("l_name").alias("author_l_name"))
    out = (ranked.join(roots, "root_id", "left").join(titles, "question_id", "left")
           .join(names, "root_user_id", "left"))
    return out.select("rank", "root_id", "question_id", "title", "root_user_id", "author_f_name", "author_l_name",
                      "num_replies", "num_users", "max_depth")
