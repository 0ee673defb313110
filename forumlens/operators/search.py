"""Keyword search over questions and replies, for whole batches of searches at once.

The words of every document are counted once.  Documents are dealt into blocks, and each block lists for
each word that a search names the documents that hold it.  All searches are scored with BM25 against each
block, which returns its ``k`` best documents for each, so single matches are never shuffled.  Searches
with the same words are answered once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from forumlens.functions.rows import once_wide, text_digest
from forumlens.functions.text import folded
from forumlens.sources.sinks import fresh_dir, write_new

NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, marks and numbers, in Unicode NFC and lower case."""
    return F.array_remove(F.split(folded(text), NOT_WORD), "")


def documents(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """``kind, id, _doc, words`` of every distinct stored question (title, then body) and reply."""
    asked = once_wide(questions).select(
        F.lit("question").alias("kind"), "id", text_digest("title", "body", "user_id").alias("_doc"),
        words(F.concat_ws(" ", "title", "body")).alias("words"))
    answers = once_wide(replies).select(
        F.lit("reply").alias("kind"), "id", text_digest("body", "question_id", "parent_id", "user_id").alias("_doc"),
        words(F.coalesce("body", F.lit(""))).alias("words"))
    return asked.unionByName(answers)


@F.arrow_udf(ArrayType(StructType([StructField("word", StringType()), StructField("times", IntegerType())])))
def counted(texts: pa.Array) -> pa.Array:
    """Each different word of a text with its number of occurrences."""
    rows = np.repeat(np.arange(len(texts)), pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False))
    found = pa.table({"row": rows, "word": texts.flatten()}).group_by(["row", "word"]).aggregate([([], "count_all")]).sort_by("row")
    ends = np.searchsorted(found["row"].to_numpy(), np.arange(len(texts) + 1)).astype("int32")
    fields = [found["word"].combine_chunks().cast(pa.string()), found["count_all"].combine_chunks().cast(pa.int32())]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["word", "times"]))


def _best_in_block(postings: pa.Table, searches: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of one block for each search that finds any."""
    searches = searches["asked"].combine_chunks()
    postings = postings.sort_by([("kind", "ascending"), ("id", "ascending"), ("_doc", "ascending")])
    new = np.arange(postings.num_rows) == 0
    for name in ("kind", "id", "_doc"):
        new[1:] |= pc.not_equal(postings[name][1:], postings[name][:-1]).to_numpy()
    # Documents are numbered in the order that settles equal scores.
    docs, place = postings.select(["kind", "id", "_doc"]).filter(pa.array(new)), np.cumsum(new) - 1
    word = postings["word"].combine_chunks().dictionary_encode()
    codes = word.indices.to_numpy()
    by_word = np.argsort(codes, kind="stable")
    ends = np.searchsorted(codes[by_word], np.arange(len(word.dictionary) + 1))
    places, weights = place[by_word], postings["weight"].to_numpy()[by_word]
    lists = {w: slice(ends[i], ends[i + 1]) for i, w in enumerate(word.dictionary.to_pylist())}
    asked, best, scores, total = [], [], [], np.zeros(docs.num_rows)
    for number, terms in enumerate(searches.to_pylist()):
        for found in (lists[w] for w in terms if w in lists):
            total[places[found]] += weights[found]
        held = np.flatnonzero(total)
        rounded = np.floor(total[held] * 1e6 + 0.5)
        if len(held) > k:
            held = held[rounded >= np.partition(rounded, -k)[-k]]
            rounded = np.floor(total[held] * 1e6 + 0.5)
        first = held[np.lexsort((held, -rounded))[:k]]
        asked.append(np.full(len(first), number))
        best.append(first)
        scores.append(total[first])
        total[:] = 0
    nothing = np.empty(0, np.int64)
    docs = docs.take(pa.array(np.concatenate([nothing, *best])))
    return pa.table({"asked": searches.take(pa.array(np.concatenate([nothing, *asked]))), "kind": docs["kind"], "id": docs["id"],
                     "_doc": docs["_doc"], "score": np.concatenate([np.empty(0), *scores])})


class Index:
    """Documents by word, for the words in ``wanted`` (a column ``word``).

    ``frequency``: ``word, n``, how many documents hold it.
    """

    def __init__(self, docs: DataFrame, wanted: DataFrame):
        spark = docs.sparkSession
        stored = write_new(docs.select("kind", "id", "_doc", counted("words").alias("words")), fresh_dir(spark, "searched"))
        stored = stored.withColumn("length", F.aggregate(F.col("words")["times"], F.lit(0), lambda a, b: a + b))
        # Stored, so that Spark knows its size: where it is small, the texts' words are not moved to meet it.
        wanted = write_new(wanted.distinct(), fresh_dir(spark, "search-words"))
        self.size, self.mean_length = stored.agg(F.count(F.lit(1)), F.avg("length")).first()
        self.postings = stored.select("kind", "id", "_doc", "length", F.inline("words"))
        found = self.postings.select("word").join(wanted, "word", "left_semi")
        self.frequency = write_new(found.groupBy("word").agg(F.count(F.lit(1)).alias("n")), fresh_dir(spark, "word-frequency"))

    def best_of_blocks(self, searches: DataFrame, k: int, docs_per_block: int = 1 << 15) -> DataFrame:
        """``asked, kind, id, _doc, score``: the ``k`` best documents of each block for each search."""
        blocks = -(-self.size // docs_per_block) or 1
        rarity = F.log(1 + (F.lit(self.size) - F.col("n") + 0.5) / (F.col("n") + 0.5))
        relative_length = F.col("length") / F.lit(self.mean_length)
        weight = F.col("times") * (SATURATION + 1) / (
            F.col("times") + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * relative_length)
        terms = self.frequency.join(searches.select(F.explode("asked").alias("word")), "word", "left_semi")
        postings = self.postings.join(terms, "word").select(
            F.pmod(F.xxhash64("kind", "id", "_doc"), F.lit(blocks)).cast("int").alias("_block"),
            "kind", "id", "_doc", "word", (rarity * weight).alias("weight"))
        everywhere = searches.select("asked", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))

        def score(listed: pa.Table, asked: pa.Table) -> pa.Table:
            return _best_in_block(listed.drop_columns("_block"), asked, k)
        return postings.groupBy("_block").cogroup(everywhere.groupBy("_block")).applyInArrow(
            score, "asked array<string>, kind string, id bigint, _doc binary, score double")

    def best(self, searches: DataFrame, k: int) -> DataFrame:
        """``asked, rank, kind, id, score``: the ``k`` best documents for each array of distinct words ``asked``."""
        scored = self.best_of_blocks(searches, k).withColumn("score", F.round("score", 6))
        order = Window.partitionBy("asked").orderBy(F.col("score").desc(), "kind", "id", "_doc")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "asked", F.col("rank").cast("bigint").alias("rank"), "kind", "id", "score")


def search_titles(questions: DataFrame, replies: DataFrame, asked: DataFrame, k: int = 10, most_words: int = 3) -> DataFrame:
    """``seq, rank, kind, id, score``: what the forum already holds on each title of ``asked`` (``seq, title``).

    A title is searched for by its ``most_words`` rarest words.  Equal scores put questions before
    replies, then lower ids.  Titles that share no such word with any document give no row.
    """
    spark = asked.sparkSession
    titles = write_new(asked.select("seq", F.array_distinct(words(F.coalesce("title", F.lit("")))).alias("words")), fresh_dir(spark, "searches"))
    index = Index(documents(questions, replies), titles.select(F.explode("words").alias("word")))
    different = titles.select("words").distinct()
    by_rarity = (different.select("words", F.explode("words").alias("word")).join(index.frequency, "word", "left")
                 .groupBy("words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("_w")))
    chosen = by_rarity.select("words", F.array_sort(F.slice("_w", 1, most_words)["word"]).alias("asked"))
    chosen = write_new(chosen, fresh_dir(spark, "chosen-words"))
    found = index.best(chosen.select("asked").distinct(), k)
    return titles.join(chosen, "words").join(found, "asked").select("seq", "rank", "kind", "id", "score")
