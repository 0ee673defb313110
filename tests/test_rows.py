"""Key-first deduplication gives exactly the distinct rows."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from forumlens.functions.rows import once_by_id, once_wide
from forumlens.operators import integrity

ROW = st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["a", "b", None]), st.integers(0, 2))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=25))
def test_once_wide_equals_distinct(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, body string, n bigint")
    got = Counter(tuple(r) for r in once_wide(df).collect())
    assert got == Counter(set(rows))


def test_one_row_per_id_is_worked_out_in_all_shuffle_partitions(spark):
    ids = spark.range(5000).selectExpr("id % 4000 AS id", "id % 4000 AS user_id")
    found = once_by_id(ids)
    assert found.count() == 4000 and found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_referenced_ids_are_worked_out_in_all_shuffle_partitions(spark):
    found = integrity._parent_ids({"users": spark.range(5000)}, "users")
    assert found.count() == 5000 and found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_distinct_wide_rows_are_worked_out_in_all_shuffle_partitions(spark):
    found = once_wide(spark.range(5000).selectExpr("id % 4000 AS id", "'text' AS body"))
    assert found.count() == 4000 and found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeated_ids_are_counted_in_all_shuffle_partitions(spark):
    users = spark.range(5000).selectExpr("id % 4999 AS id", "'a' AS f_name", "'b' AS l_name")
    found = integrity.constraint_findings("users", users)
    assert [tuple(r) for r in found.collect()] == [("users", 0, "id", "repeated_id")]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
