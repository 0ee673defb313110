"""The source report equals plain SQL, on the given tables and on made-up odd rows."""

import os

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forumlens.llm import jobs, source_audit


def expected(documents: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"create view documents as select * from {documents}")
    return con.execute(jobs.SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = [tuple(r) for r in jobs.compare_sources(spark, base).collect()]
    want = expected(f"read_parquet('{base}/documents.parquet')")
    assert len(found) > 100 and sorted(found) == sorted(want)


def test_odd_rows(spark, tmp_path):
    rows = [(i, "Word Ünï wörd-two x" if i % 3 else "other ÜNÏ", "en fr" if i % 2 else None, ["a", "b", None][i % 3], "x") for i in range(60)]
    rows += [(100, None, "en fr", "silent", "x"), (101, "rare", "de", "a", "x"), (102, "", "de", "b", "x"), (103, "tie " * 50_000, "es", "", "x")]
    rows += [(200 + i, "same", "it", f"s{i % 4}", "x") for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, term string")
    path = str(tmp_path / "documents.parquet")
    table.write.parquet(path)
    found = [tuple(r) for r in source_audit.divergence(table).collect()]
    assert sorted(found) == sorted(expected(f"read_parquet('{path}/*.parquet')"))
    assert ("de", "a", "pair", "b", 0, 1) in found and ("it", "s0", "pair", "s1", 0, 1) in found
    assert source_audit.divergence(table.limit(0)).count() == 0


def test_vocabulary_is_made_of_summed_terms(spark, monkeypatch):
    """It takes each term of a source once, not every word of every text."""
    taken = []

    class Watched(source_audit.CountVectorizer):
        def fit(self, dataset, params=None):
            taken.append(dataset.select(F.sum(F.size("_words"))).first()[0])
            return super().fit(dataset, params)

    monkeypatch.setattr(source_audit, "CountVectorizer", Watched)
    rows = [("one two two" if i % 2 else "one three", "en", "ab"[i % 2]) for i in range(400)]
    found = source_audit.divergence(spark.createDataFrame(rows, "text string, lang string, source string")).collect()
    assert taken == [4]
    assert {(r["source"], r["item"]) for r in found if r["part"] == "term"} == {("a", "one"), ("a", "three"), ("b", "two")}


def test_documents_are_counted_over_blocks(monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 1)
    texts = [" ".join(["all"] + ["ten ten"] * (i % 60 == 0) + ["nine"] * (i % 60 == 1 and i > 1)) for i in range(600)]
    docs = pa.table({"text": texts, "lang": ["en"] * 600, "source": ["a", "b"] * 300})
    counted = list(source_audit._counted(iter(docs.to_batches()), buckets=1))
    assert len(counted) == 3
    lists = source_audit._kept_lists(pa.Table.from_batches(counted), min_docs=10).to_pylist()
    assert sorted((r["source"], r["n"], r["_words"]) for r in lists) == [("a", 20, ["en ten"]), ("a", 300, ["en all"]), ("b", 300, ["en all"])]
