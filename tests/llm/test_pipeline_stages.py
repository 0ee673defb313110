"""Pipeline stages on made-up documents: repeated ids, clashing columns, odd benchmark items, and a whole run."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from forumlens.llm import quality
from forumlens.sources.sinks import fresh_dir, write_new

SCHEMA = "doc_id bigint, text string, lang string, source string, n_removed string, slot int"


def prose(n, words=40):
    return " ".join(f"w{(n * 7919 + i * i) % 997}" for i in range(words))


def stored(spark, rows):
    # One file, so that rows are read in this order.
    table = spark.createDataFrame([(i, t, "en", "s", "mine", 5) for i, t in rows], SCHEMA).coalesce(1)
    return write_new(table, fresh_dir(spark, "test-docs"))


def test_unrelated_texts_with_one_id_all_stay(spark):
    docs = stored(spark, [(7, prose(1)), (7, prose(2)), (8, prose(3)), (9, prose(3)), (None, prose(4)), (None, None)])
    left = corpus_pipeline.near_dedup(spark, docs, "").collect()
    assert sorted(r.text or "" for r in left) == sorted(["", prose(1), prose(2), prose(3), prose(4)])


def test_line_stage_keeps_a_column_named_like_its_count(spark):
    docs = stored(spark, [(1, "A line that is long enough\nB"), (2, "A line that is long enough\nB\nC"), (3, None)])
    found = {r.doc_id: (r.text, r.n_removed) for r in corpus_pipeline.line_dedup_stage(spark, docs, "").collect()}
    assert found == {1: ("A line that is long enough\nB", "mine"), 2: ("C", "mine"), 3: (None, "mine")}


def test_items_that_only_spark_takes_for_words(spark):
    base = fresh_dir(spark, "test-benchmark")
    write_new(spark.createDataFrame([(1, "‿"), (2, prose(5)), (3, None), (4, "")], "item_id bigint, text string"), f"{base}/benchmark.parquet")
    docs = stored(spark, [(1, "before " + prose(5) + " after"), (2, prose(6)), (3, "‿"), (4, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.decontaminate(spark, docs, base).collect()) == [2, 3, 4]


@pytest.mark.parametrize("sizes", [(199, 201), (20, 21)])
def test_limits_change_smoothly_with_the_size_of_a_group(spark, sizes):
    rows = [(f"{prose(i)} {'#' * (1 + i % 9)}", "en", str(n)) for n in sizes for i in range(n)]
    rows += [(prose(i), "en", "large") for i in range(600)]
    ranges = {r.source: r for r in quality.usual_ranges(quality.with_counts(spark.createDataFrame(rows, "text string, lang string, source string"))).collect()}
    few, more = (ranges[str(n)] for n in sizes)
    assert few.symbol_rate_high == pytest.approx(more.symbol_rate_high, rel=0.05)
    assert few.word_length_low == pytest.approx(more.word_length_low, rel=0.05)


def test_whole_run(spark):
    base = fresh_dir(spark, "test-tables")
    write_new(spark.createDataFrame([(1, prose(900))], "item_id bigint, text string"), f"{base}/benchmark.parquet")
    rows = [(i, prose(i), "en", "s") for i in range(40)] + [(50, prose(3), "en", "s"), (51, prose(900), "en", "s"), (52, "too short", "en", "s"), (53, None, None, None)]
    write_new(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").coalesce(1), f"{base}/documents.parquet")
    mixed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} == set(range(40))
    assert mixed.agg(F.count_distinct("slot")).first()[0] > 1
    empty = fresh_dir(spark, "test-tables")
    for name in ("documents", "benchmark"):
        write_new(spark.read.parquet(f"{base}/{name}.parquet").limit(0), f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
