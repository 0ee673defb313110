"""Reading exports: declared types are enforced before any job, and conformed tables round-trip."""

import os
import tempfile

import pytest

from forumlens.plans import checks
from forumlens.sources import conform
from forumlens.sources.schema import USERS
from forumlens.sources.tables import SchemaMismatch, read_table


def test_incompatible_file_is_refused(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "users.parquet")
    spark.createDataFrame([("1", "a", "b")], "id string, f_name string, l_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, USERS, "users")


def test_narrower_integers_are_widened(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "users.parquet")
    spark.createDataFrame([(1, "a", "b")], "id int, f_name string, l_name string").write.parquet(path)
    df = read_table(spark, path, USERS, "users")
    assert df.schema == USERS and df.first()["id"] == 1


def test_conformed_tables_hold_exactly_the_kept_rows(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "forum")
    summary = {r["table_name"]: r for r in conform.load_forum_tables(spark, odd, out).collect()}
    for name, row in summary.items():
        assert row["rows_read"] == row["repeats_dropped"] + row["rows_quarantined"] + row["rows_written"]
        assert spark.read.parquet(f"{out}/{name}.parquet").count() == row["rows_written"]
        assert spark.read.parquet(f"{out}/quarantine/{name}.parquet").count() == row["rows_quarantined"]
    # The conformed folder has the layout every job reads, and it passes every key and not-null rule.
    assert checks.check_constraints(spark, out).count() == 0
