"""Delete repeated runs of lines with a distributed suffix array.

Every line that occurs twice or more becomes a symbol, and a document a sequence of
symbols.  Prefix doubling orders the suffixes of all sequences: a rank by the first 2^k
lines and the rank 2^k lines further on give the order by 2^(k+1) lines.  The suffixes that
begin with one run form an interval of the suffix array, which the ranks of the run's first
and last 2^k lines name.  The first copy of a run stays, the later ones are deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.text import NOT_SPACE, packed, with_row_key
from forumlens.sources.sinks import materialize


def _ranked(distinct: DataFrame, *order: str) -> DataFrame:
    """Number distinct rows in ``order``; numbers rise but have gaps."""
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(distinct.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                       .withColumn("_new", F.monotonically_increasing_id() + 1))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``_row, _pos, _line, _chars, _rank``: the lines that occur twice or more, blank ones aside.

    ``_pos`` numbers the non-blank lines of a document and ``_line`` all of them.  Lines are
    compared by two independent 64-bit hashes.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    lines = docs.select("_row", F.posexplode(F.filter(lines, lambda x: x["line"].rlike(NOT_SPACE))).alias("_pos", "_x"))
    lines = lines.select("_row", "_pos", F.col("_x.i").alias("_line"), F.length("_x.line").alias("_chars"),
                         F.xxhash64("_x.line").alias("_a"), F.xxhash64(F.lit("line"), "_x.line").alias("_b"))
    shared = lines.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return lines.join(_ranked(shared, "_a", "_b").withColumnRenamed("_new", "_rank"), ["_a", "_b"]).drop("_a", "_b")


def later_copies(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``_row, _gone``: for each document with later copies the numbers of their lines.

    A repeated run of any length with ``min_chars`` characters or more in all is deleted whole.
    Each of its lines lies in a short run inside it: one that reaches ``min_chars`` with its last
    line, or would fall below without its first.  So only such runs are compared.  The first copy
    is the first in stored order.
    """
    ahead = Window.partitionBy("_row").orderBy("_pos")
    # The lines after each line, as far as a run of one-character lines could need them.
    near = F.collect_list(F.struct("_pos", "_chars")).over(ahead.rowsBetween(0, min_chars - 1))
    joined = F.filter(near, lambda x, i: x["_pos"] == F.col("_pos") + i)

    def longer(a: Column, x: Column) -> Column:
        chars = a["chars"] + x["_chars"]
        return F.struct(chars.alias("chars"), (a["short"] + (chars < min_chars).cast("int")).alias("short"),
                        (a["needed"] + (chars - F.col("_chars") < min_chars).cast("int")).alias("needed"))

    # How many runs from this line on are too short, and how many would be without this line.
    run = F.aggregate(joined, F.struct(*[F.lit(0).alias(c) for c in ("chars", "short", "needed")]), longer)
    suffixes = repeated_lines(docs).withColumn("_run", run)
    least = F.when(F.col("_run.chars") >= min_chars, F.col("_run.short") + 1)
    suffixes = materialize(suffixes.select("_row", "_pos", "_line", "_rank", least.alias("_least"), F.greatest(least, "_run.needed").alias("_most")))
    longest = suffixes.agg(F.max(F.when(F.col("_least").isNotNull(), F.col("_most")))).first()[0] or 1
    covered, runs = 1, []
    while True:
        # Runs of ``covered`` to twice as many lines, named by their first and last ``covered`` lines.
        near = F.collect_list(F.struct("_rank", "_line")).over(ahead.rowsBetween(0, 2 * covered - 2))
        low, high = F.greatest("_least", F.lit(covered)), F.least("_most", F.lit(2 * covered - 1))
        fitting = suffixes.withColumn("_near", near).where(F.col("_least").isNotNull() & (low <= high))
        runs.append(fitting.withColumn("_length", F.explode(F.sequence(low, high))).select(
            "_row", "_pos", "_length", "_rank", F.get("_near", F.col("_length") - covered)["_rank"].alias("_last"),
            F.slice("_near._line", F.lit(1), F.col("_length")).alias("_lines")))
        if 2 * covered > longest:
            break
        follows = F.lead("_pos", covered).over(ahead) == F.col("_pos") + covered
        pairs = suffixes.withColumn("_next", F.when(follows, F.lead("_rank", covered).over(ahead)).otherwise(0))
        named = _ranked(pairs.select("_rank", "_next").distinct(), "_rank", "_next")
        suffixes = materialize(pairs.join(named, ["_rank", "_next"]).drop("_rank", "_next").withColumnRenamed("_new", "_rank"))
        covered *= 2
    found, name = materialize(reduce(DataFrame.unionByName, runs)), ["_length", "_rank", "_last"]
    firsts = materialize(found.groupBy(name).agg(F.min(F.struct("_row", "_pos")).alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    copies = found.join(firsts, name).where(F.struct("_row", "_pos") > F.col("_kept"))
    return copies.select("_row", F.explode("_lines").alias("_line")).groupBy("_row").agg(F.collect_set("_line").alias("_gone"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, count_as: str = "n_removed") -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and how many lines went as ``count_as``.

    A column of that name in ``docs`` gives way to the count; name it otherwise to keep both.
    A null text stays null; a text of later copies only becomes empty.  ``docs`` must be a
    stored table.
    """
    rows = with_row_key(packed(docs, "text"))
    gone = later_copies(rows.select("_row", "text"), min_chars)
    lines = F.split("text", "\n")
    stay = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda i: F.get(lines, i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    joined = rows.join(gone, "_row", "left").withColumn("text", text)
    kept = [F.col("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns if c != count_as]
    return joined.select(*kept, F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint").alias(count_as))
