"""Mix sources to target weights by a low-discrepancy schedule of blocks of words.

Slot i of the mix has the point frac(i * golden ratio) in [0, 1), and the cumulative weights of
the sources divide [0, 1): the source whose part holds the point fills the slot.  So every
stretch of the mix, not only the whole, is close to the weights.  A source too small for many
slots of its own has a few of its own at even distances between them.  The documents of each
source are shuffled into one stream of words, which starts over when it ends and stops at the
source's target.  The stream is cut into as many equal blocks as the source has slots, and the
block and slot of the same rank are joined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.ranking import global_rank, latest_so_far, running_sums_before
from forumlens.llm.text import NOT_SPACE, SPACES, with_row_key
from forumlens.sources.sinks import fresh_dir, materialize, write_new

GOLDEN = (math.sqrt(5) - 1) / 2
CHUNK_ROWS = 4096


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``_source, _source_no, source_size, target`` for each source of ``(source, size)`` rows.

    Sources in code point order, null last, take the weights in turn and share the total
    size by them.  No target exceeds ``most_repeats`` times its source; what is over goes to
    the others by weight.  So target = min(cap, level * weight) for one level, which is found
    by going through the sources in the order in which a rising level would reach their caps.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_source_no", F.row_number().over(order) - 1)
               .withColumn("_weight", F.get(F.array(*[F.lit(w) for w in weights]), F.col("_source_no") % len(weights)))
               .withColumn("_cap", F.col("source_size") * most_repeats))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source_no")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    # From running sums, as a sum to the end of the window is begun anew for every row.
    still_open = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = sources.withColumn("_level", left_over / still_open)
    enough = F.when(F.col("_cap") / F.col("_weight") >= F.col("_level"), F.struct(F.col("_cap") / F.col("_weight"), "_source_no", "_level"))
    level = F.min(enough).over(whole)["_level"]
    return levels.select(F.col("source").alias("_source"), "_source_no", "source_size",
                         F.least(F.col("_cap").cast("double"), level * F.col("_weight")).alias("target"))


def _total_before(df: DataFrame, chunk: Column, order: str, value: Column, out: str) -> DataFrame:
    """Sum ``value`` over the rows of the same source that come earlier.

    ``chunk`` cuts each source into runs of rows in that order; the sums of whole chunks are
    added up apart, so no task orders a whole source.
    """
    df = df.withColumn("_chunk", chunk).withColumn("_value", value)
    chunks = (df.groupBy("_source_no", "_chunk").agg(F.sum("_value").alias("_sum"))
              .withColumn("_offset", F.coalesce(F.sum("_sum").over(
                  Window.partitionBy("_source_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_sum"))
    within = Window.partitionBy("_source_no", "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(chunks, ["_source_no", "_chunk"])
            .withColumn(out, F.col("_offset") + F.col("_within")).drop("_chunk", "_value", "_offset", "_within"))


class Mix:
    """The mix of a stored document table.

    ``sizes``: ``_row, doc_id, source, size`` and the source's ``source_size, target``.
    ``pieces``: ``slot, _row, first_word, n_words`` in the mix; a block may cut a document.
    A null or empty text has size 0 and no piece.  Every source with words gives as many as its
    target, in about ``least_slots`` slots or more where it has the words for them.  The order depends
    on ``seed`` and the stored rows only.
    """

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
                 slots_per_source: int = 512, seed: int = 7, least_slots: int = 64):
        spark = docs.sparkSession
        size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(NOT_SPACE + "+")).cast("bigint")
        stored = write_new(with_row_key(docs.select("doc_id", "source", size.alias("size"))), fresh_dir(spark, "mix"))
        targets = write_new(source_targets(stored, weights, most_repeats), fresh_dir(spark, "mix-targets"))
        self.sizes = stored.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        rows, words = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        slots = min(slots_per_source * targets.count(), words)
        wanted = F.greatest(F.round("target").cast("bigint"), F.lit(1))
        schedule = materialize(self._schedule(targets.where("source_size > 0").withColumn("_wanted", wanted), slots, least_slots))
        # The first blocks of a source have one word more where its words do not divide evenly.
        plan = {"_short": F.expr("_wanted div _blocks"), "_longer": F.expr("_wanted % _blocks")}
        blocks_of = schedule.groupBy("_source_no").agg(F.count(F.lit(1)).alias("_blocks"), F.first("_wanted").alias("_wanted")).withColumns(plan)
        bits = max(0, math.ceil(math.log2(max(1, rows) / CHUNK_ROWS)))
        shuffled = self.sizes.where("size > 0").withColumn("_order", F.xxhash64(F.lit(seed), "_row"))
        # The high bits of the shuffling hash cut each source into chunks of about CHUNK_ROWS rows or fewer.
        chunk = F.shiftright("_order", 64 - bits) if bits else F.lit(0)
        streamed = _total_before(shuffled, chunk, "_order", F.col("size"), "_start").join(blocks_of, "_source_no").where("_start < _wanted")
        repeats = F.sequence(F.lit(0).cast("bigint"), F.expr("(_wanted - 1 - _start) div source_size"))
        taken = (streamed.withColumn("_repeat", F.explode(repeats)).withColumn("_from", F.col("_start") + F.col("_repeat") * F.col("source_size"))
                 .withColumn("_to", F.least(F.col("_from") + F.col("size"), "_wanted")))

        def block_of(word: str) -> Column:
            return F.expr(f"if({word} < _longer * (_short + 1), ({word}) div (_short + 1), _longer + ({word} - _longer * (_short + 1)) div _short)")

        def start_of(block: Column) -> Column:
            return block * F.col("_short") + F.least(block, "_longer")

        blocks = taken.withColumn("_block", F.explode(F.sequence(block_of("_from"), block_of("_to - 1"))))
        first = F.greatest("_from", start_of(F.col("_block")))
        last = F.least("_to", start_of(F.col("_block") + 1))
        cut = blocks.select("_source_no", "_block", "_row", (first - F.col("_from")).alias("first_word"), (last - first).alias("n_words"))
        self.pieces = cut.join(schedule.drop("_wanted"), ["_source_no", "_block"]).drop("_source_no", "_block")

    @staticmethod
    def _schedule(sources: DataFrame, slots: int, least_slots: int) -> DataFrame:
        """``slot, _source_no, _block, _wanted``: which block fills each slot, and the words wanted of its source."""
        total = sources.agg(F.sum("target")).first()[0] or 1
        is_small = F.col("target") * slots / total < least_slots
        large = sources.where(~is_small)
        share = (large.agg(F.sum("target")).first()[0] or 0) / total
        n_points = round(slots * share)
        before = Window.orderBy("_source_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each source
        starts = large.select((F.coalesce(F.sum("target").over(before), F.lit(0)) / (share * total or 1)).alias("_at"), F.lit(-1).cast("bigint").alias("_i"),
                              F.struct("_source_no", "_wanted").alias("_start"))
        golden = (F.col("id") + 1) * F.lit(GOLDEN)
        points = sources.sparkSession.range(n_points).select((golden - F.floor(golden)).alias("_at"), F.col("id").alias("_i"), F.lit(None).alias("_start"))
        mapped = latest_so_far(points.unionByName(starts).withColumn("_all", F.lit(0)), "_all", ["_at", "_i"], "_start", "_in").where("_i >= 0")
        ranked = running_sums_before(mapped.select("_in.*", "_i"), "_source_no", "_i", {"_block": F.lit(1).cast("bigint")})
        # A block has a word at least.
        ranked = ranked.where("_block < _wanted").select("_source_no", "_wanted", "_block", ((F.col("_i") + 0.5) / max(1, n_points)).alias("_place"))

        shift, count = (F.col("_source_no") + 1) * F.lit(GOLDEN), F.least("_wanted", F.lit(least_slots))
        small = sources.where(is_small).select("_source_no", "_wanted", count.alias("_count"), (shift - F.floor(shift)).alias("_shift"),
                                               F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("_block"))
        small = small.select("_source_no", "_wanted", "_block", ((F.col("_block") + F.col("_shift")) / F.col("_count")).alias("_place"))
        placed = global_rank(ranked.unionByName(small), [F.col(c) for c in ("_place", "_source_no", "_block")], "_rank")
        return placed.select((F.col("_rank") - 1).alias("slot"), "_source_no", "_block", "_wanted")

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken``: words that the mix takes of every document, repeats counted."""
        words = self.pieces.groupBy("_row").agg(F.sum("n_words").alias("taken"))
        return self.sizes.join(words, "_row", "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))

    def texts(self, docs: DataFrame) -> DataFrame:
        """The mix itself: ``slot``, and the columns of ``docs`` with each piece's text; order by ``slot`` to train.

        A ``slot`` column in ``docs`` gives way to that of the mix.
        """
        text = F.regexp_replace("text", "^" + SPACES, "")
        parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=" + NOT_SPACE + ")")
        piece = F.when((F.col("first_word") == 0) & (F.col("n_words") == F.size(parts)), F.col("text")).otherwise(
            F.array_join(F.slice(parts, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), ""))
        rows = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "text"))
        joined = rows.join(self.pieces, "_row").withColumn("text", piece)
        kept = [F.col("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns if c != "slot"]
        return joined.select("slot", *kept)
