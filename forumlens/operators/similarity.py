"""Pairs of users with similar likes, and pairs of questions liked by the same users.

Similar users: MinHash signatures with banding (LSH) propose candidate pairs,
and every candidate's Jaccard similarity is then computed exactly from the
like sets, so no returned value is an estimate.  A band's key combines several
minimum hashes, so only users whose sets agree on all of them share a bucket;
a hot question alone never puts its whole audience in one bucket.

Co-liked questions: the exact count of common likers per question pair.  Both jobs
enumerate pairs inside groups (a user's questions, an LSH bucket's users) with
``pairs_within_groups``, which spreads a huge group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.pairs import pairs_within_groups
from forumlens.functions.rows import once_by_id
from forumlens.sources.sinks import fresh_dir, materialize, write_new

# 40 bands of 3 hashes: a pair with Jaccard 0.5 meets in some band with
# probability 1 - (1 - 0.5**3)**40, about 0.995; at 0.2 about 0.27.
BANDS, ROWS_PER_BAND = 40, 3


def liked_sets(likes: DataFrame) -> DataFrame:
    """Distinct (user_id, question_id) over likes with a user; likes equal in id count once."""
    kept = once_by_id(likes.select("id", "user_id", "question_id")).where(F.col("user_id").isNotNull())
    return kept.select("user_id", "question_id").distinct()


def minhash_signatures(sets: DataFrame, key: str, item: str, hashes: int) -> DataFrame:
    """``(key, h0 .. h{hashes-1})``: per key, the minimum of each seeded hash over its items."""
    mins = [F.min(F.xxhash64(F.col(item), F.lit(i))).alias(f"h{i}") for i in range(hashes)]
    return sets.groupBy(key).agg(*mins)


def candidate_pairs(signatures: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """Distinct ``(a, b)`` with a < b sharing all ``rows`` hashes of at least one band."""
    buckets = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"))
        for b in range(bands)
    ])
    keyed = signatures.select(key, F.explode(buckets).alias("_b")).select(key, "_b.band", "_b.bucket")
    return pairs_within_groups(keyed, ["band", "bucket"], key).select("a", "b").distinct()


def exact_jaccard(pairs: DataFrame, sets: DataFrame, key: str, item: str) -> DataFrame:
    """``(a, b, common, jaccard)`` for the given pairs, from the exact sets."""
    sizes = sets.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    a_items = pairs.join(sets.select(F.col(key).alias("a"), item), "a")
    common = (a_items.join(sets.select(F.col(key).alias("b"), item), ["b", item])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))
    scored = (pairs.join(common, ["a", "b"], "left")
              .join(sizes.select(F.col(key).alias("a"), F.col("size").alias("size_a")), "a")
              .join(sizes.select(F.col(key).alias("b"), F.col("size").alias("size_b")), "b"))
    inter = F.coalesce("common", F.lit(0))
    return scored.select("a", "b", inter.alias("common"),
                         (inter / (F.col("size_a") + F.col("size_b") - inter)).alias("jaccard"))


def similar_users_by_likes(likes: DataFrame, threshold: float = 0.5, min_likes: int = 5,
                           bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """User pairs (user_a < user_b) whose liked-question sets have Jaccard >= ``threshold``."""
    sets = liked_sets(likes)
    big = sets.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_likes)
    # Read three times below (signatures and both sides of the exact check): computed once.
    sets = materialize(sets.join(big, "user_id", "left_semi"))
    pairs = candidate_pairs(minhash_signatures(sets, "user_id", "question_id", bands * rows), "user_id", bands, rows)
    scored = exact_jaccard(pairs, sets, "user_id", "question_id")
    return scored.where(F.col("jaccard") >= threshold).select(
        F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("jaccard").cast("double"))


def co_liked_question_pairs(likes: DataFrame, min_common: int = 5) -> DataFrame:
    """Question pairs (a < b) with at least ``min_common`` common likers, counted exactly.

    Every question sets its few heaviest likers aside, ``min_common // 2`` of them.  Of a qualifying
    pair's common likers the others, the lighter half, are set aside by neither question.  So pairs that
    meet less often within the users' other likes are dropped at once, which is nearly all chance
    meetings, and a user who likes very much is rarely paired at all.  The likers set aside are then
    looked up for each pair left.
    """
    put_aside = min_common // 2
    spark = likes.sparkSession
    sets = write_new(liked_sets(likes), fresh_dir(spark, "liked-sets"))
    popular = sets.groupBy("question_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_common)
    sets = sets.join(popular.select("question_id"), "question_id", "left_semi")
    weights = sets.groupBy("user_id").agg(F.count(F.lit(1)).alias("_likes"))
    heaviest_first = Window.partitionBy("question_id").orderBy(F.col("_likes").desc(), F.col("user_id").desc())
    aside = write_new(sets.join(weights, "user_id").withColumn("_r", F.row_number().over(heaviest_first))
                      .where(F.col("_r") <= put_aside).select("user_id", "question_id"), fresh_dir(spark, "heavy-likes"))
    light = write_new(sets.join(aside, ["user_id", "question_id"], "left_anti"), fresh_dir(spark, "light-likes"))
    met = pairs_within_groups(light, ["user_id"], "question_id", a="question_a", b="question_b")
    found = write_new(met.groupBy("question_a", "question_b").agg(F.count(F.lit(1)).alias("_light"))
                      .where(F.col("_light") >= min_common - put_aside), fresh_dir(spark, "light-pairs"))

    heavy = aside.groupBy("question_id").agg(F.collect_list("user_id").alias("_h"))
    pairs = found
    for side in ("question_a", "question_b"):
        pairs = pairs.join(heavy.select(F.col("question_id").alias(side), F.col("_h").alias(f"_h_{side}")), side, "left")
        pairs = pairs.withColumn(f"_h_{side}", F.coalesce(f"_h_{side}", F.array().cast("array<bigint>")))
    pairs = pairs.withColumn("_known", F.col("_light") + F.size(F.array_intersect("_h_question_a", "_h_question_b")))

    def asked(side: str, other: str) -> Column:
        return F.transform(F.array_except(f"_h_{side}", f"_h_{other}"),
                           lambda u: F.struct(u.alias("user_id"), F.col(other).alias("question_id")))
    lookups = (pairs.select("question_a", "question_b", F.explode(F.concat(
        asked("question_a", "question_b"), asked("question_b", "question_a"))).alias("_l"))
        .select("question_a", "question_b", "_l.*"))
    more = (lookups.join(light, ["user_id", "question_id"]).groupBy("question_a", "question_b")
            .agg(F.count(F.lit(1)).alias("_more")))
    return (pairs.select("question_a", "question_b", "_known").join(more, ["question_a", "question_b"], "left")
            .withColumn("common_likers", F.col("_known") + F.coalesce("_more", F.lit(0)))
            .where(F.col("common_likers") >= min_common)
            .select("question_a", "question_b", F.col("common_likers").cast("bigint")))
