"""How the sources of a language differ from each other and from the language in what words they use.

Tasks count the words of blocks of documents, and send each term to the one of many buckets that sums it up
and drops it if too few documents of its language have it.  Terms carry their language, so one CountVectorizer
numbers the vocabularies of all languages, and its sparse vectors hold the terms of each source.
Each group then gives each term of its language a smoothed share p of its words, in parts per
1,000,000,000; ``(p - q)**2 / (p + q)``, rounded down, is how far two shares differ.

Most terms are missing in most sources.  Two groups are therefore compared as if each term had in both
the share of a missing one, and only terms that one or both hold correct that sum: terms of
one group by their distinct shares, terms of both by a join on the term.

All numbers are exact.  The vocabulary passes through Spark's driver once, as CountVectorizer requires;
nothing else that grows with the documents does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.language_model import words_of
from forumlens.llm.text import slices
from forumlens.sources.sinks import fresh_dir, write_new

# Lower-cases A-Z and puts a space for all other ASCII; bytes of other characters stay.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
BLOCK_BYTES = 12_000_000
ALL_TERMS = 2**31 - 1
SCALE = 1_000_000_000
GROUP = ["lang", "source"]
COUNTED = "_bucket int, lang array<string>, source array<string>, term array<string>, times array<bigint>, docs array<bigint>"
LISTS = "lang string, source string, n bigint, _words array<string>"


def _numbered(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column, and the number of each row's value."""
    coded = column.combine_chunks().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents in runs of about ``BLOCK_BYTES``."""
    held, size = [], 0
    for part in slices(batches):
        held.append(part)
        size += part.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _counted(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each block and bucket, the terms of each source: how often they occur, and in how many documents."""
    for docs in _blocks(batches):
        words, doc = words_of([text.translate(LETTERS) for text in docs["text"].cast(pa.binary()).to_pylist()])
        terms, word = words.dictionary, words.indices.to_numpy()
        size = max(1, len(terms))
        (langs, lang), (sources, source) = (_numbered(docs[c]) for c in GROUP)
        group = lang * len(sources) + source
        # Both have the same pairs of a group and a term, in the same order.
        pairs, times = np.unique(group[doc] * size + word, return_counts=True)
        in_doc, _ = np.unique(doc * size + word, return_counts=True)
        _, n_docs = np.unique(group[in_doc // size] * size + in_doc % size, return_counts=True)
        bucket = np.array([crc32(t) % buckets for t in terms.to_pylist()], np.int32)[pairs % size]
        order = np.argsort(bucket, kind="stable")
        bucket, (group, term) = bucket[order], np.divmod(pairs[order], size)
        lang, source = np.divmod(group, len(sources))
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = pa.array(np.append(starts, len(bucket)), pa.int32())
        columns = [langs.take(pa.array(lang)), sources.take(pa.array(source)), terms.view(pa.string()).take(pa.array(term)),
                   pa.array(times[order]), pa.array(n_docs[order])]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *(pa.ListArray.from_arrays(ends, c) for c in columns)],
                                         ["_bucket", *GROUP, "term", "times", "docs"])


def _kept_lists(counted: pa.Table, min_docs: int) -> pa.Table:
    """For each source, lists of the kept terms that occur ``n`` times in it, each after its language and a space."""
    (langs, lang), (sources, source), (terms, term) = (_numbered(pc.list_flatten(counted[c])) for c in (*GROUP, "term"))
    times, docs = (pc.list_flatten(counted[c]).to_numpy() for c in ("times", "docs"))
    _, place = np.unique(lang * len(terms) + term, return_inverse=True)
    kept = (np.bincount(place, docs) >= min_docs)[place]
    pairs, place = np.unique(((lang * len(sources) + source) * len(terms) + term)[kept], return_inverse=True)
    n = np.bincount(place, times[kept]).astype(np.int64)
    group, term = np.divmod(pairs, len(terms))
    order = np.lexsort((n, group))
    n, group, term = n[order], group[order], term[order]
    starts = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(n, prepend=0) != 0))
    lang, source = np.divmod(group, len(sources))
    words = pc.binary_join_element_wise(langs.take(pa.array(lang)), terms.take(pa.array(term)), " ")
    return pa.table([langs.take(pa.array(lang[starts])), sources.take(pa.array(source[starts])), pa.array(n[starts]),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, len(n)), pa.int32()), words)], [*GROUP, "n", "_words"])


def _share(count: str | Column, total: str, kept_terms: str) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * kept_terms)), exact for any counts."""
    top = (F.col(count) if isinstance(count, str) else count) + 2
    return F.call_function("div", top.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                           (F.col(total) + 2 * F.col(kept_terms)).cast("decimal(20,0)")) + 1


def _apart(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """``lang, source, _term, n`` of kept terms that a group holds, and ``_term, term``; both stored."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("text", *GROUP).mapInArrow(partial(_counted, buckets=buckets), COUNTED)
    lists = write_new(counted.groupBy("_bucket").applyInArrow(lambda held: _kept_lists(held, min_docs), LISTS), fresh_dir(spark, "term-lists"))
    model = CountVectorizer(inputCol="_words", outputCol="_vector", vocabSize=ALL_TERMS).fit(lists)
    counts = model.transform(lists).select(*GROUP, F.explode(F.unwrap_udt("_vector")["indices"]).alias("_term"), "n")
    vocabulary = model.vocabulary
    names = spark.createDataFrame(pa.table({"_term": pa.array(range(len(vocabulary)), pa.int32()), "_word": pa.array(vocabulary, pa.string())}))
    # A term holds no space, its language may.
    names = names.select("_term", F.substring_index("_word", " ", -1).alias("term"))
    return write_new(counts, fresh_dir(spark, "term-counts")), write_new(names, fresh_dir(spark, "terms"))


def _distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, a, b, value`` for every two sources a < b of a language."""
    left = groups.select("lang", F.col("source").alias("a"), F.col("_none").alias("_none_a"), "_kept")
    right = groups.select("lang", F.col("source").alias("b"), F.col("_none").alias("_none_b"))
    all_missing = left.join(right, "lang").where("a < b").select(
        "lang", "a", "b", (F.col("_kept") * _apart("_none_a", "_none_b")).alias("value"))
    # Terms that a holds, as if b did not: one row for each distinct share.
    distinct = shares.groupBy("lang", F.col("source").alias("a"), "_p", F.col("_none").alias("_none_a")).agg(F.count(F.lit(1)).alias("_terms"))
    one_holds = distinct.join(right, "lang").where("a != b").select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("_terms") * (_apart("_p", "_none_b") - _apart("_none_a", "_none_b"))).alias("value"))
    held = shares.select("lang", "_term", F.col("source").alias("a"), F.col("_p").alias("_p_a"), F.col("_none").alias("_none_a"))
    also = shares.select("lang", "_term", F.col("source").alias("b"), F.col("_p").alias("_p_b"), F.col("_none").alias("_none_b"))
    both_hold = held.join(also, ["lang", "_term"]).where("a < b").select(
        "lang", "a", "b", (_apart("_p_a", "_p_b") - _apart("_p_a", "_none_b") - _apart("_none_a", "_p_b")
                           + _apart("_none_a", "_none_b")).alias("value"))
    return all_missing.unionByName(one_holds).unionByName(both_hold).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source in ``docs``.

    Part ``pair`` ranks the other sources of the language by how far they differ from the source;
    part ``term`` lists the ``top_terms`` terms that the source uses more than its language does and that
    differ most.  Terms in fewer than ``min_docs`` documents of the language are left out.  Null texts,
    languages and sources count as empty.  Ties go by item.  A source without terms has pairs but no terms.
    Other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    counts, names = term_counts(docs, min_docs)
    of_lang = counts.groupBy("lang", "_term").agg(F.sum("n").alias("_n_lang"))
    langs = of_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("_kept"), F.sum("_n_lang").alias("_total_lang"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("_total"))
    groups = (docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left")
              .na.fill(0, ["_total", "_kept", "_total_lang"]))
    # Without kept terms there is nothing to share out.
    groups = write_new(groups.withColumn("_none", F.when(F.col("_kept") > 0, _share(F.lit(0), "_total", "_kept")).otherwise(1)),
                       fresh_dir(spark, "sources"))
    shares = counts.join(groups, GROUP).withColumn("_p", _share("n", "_total", "_kept"))
    pairs = _distances(shares, groups)
    both_ways = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                       F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("_p"), "value")
    typical = shares.join(of_lang, ["lang", "_term"]).withColumn("_q", _share("_n_lang", "_total_lang", "_kept")).where("_p > _q")
    typical = typical.join(names, "_term").select(*GROUP, F.col("term").alias("item"), _apart("_p", "_q").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
        return rows.withColumn("rank", F.row_number().over(order)).select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")

    pair_rows = ranked(both_ways.select("lang", "_p.source", "_p.item", "value"), "pair")
    # The limit on its own lets each task drop all but its first terms of a source before they are shuffled.
    return pair_rows.unionByName(ranked(typical, "term").where(F.col("rank") <= top_terms))
