"""Conform the forum exports: drop verbatim repeats, quarantine rule breakers, write clean tables.

Per table: rows identical in every column collapse to one; then a remaining row
is quarantined when a required column is null or its id is held by more than
one remaining row (every such row goes).  References are not checked here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.rows import once_wide
from forumlens.operators.integrity import guard_write
from forumlens.sources.schema import FORUM_TABLES, REQUIRED
from forumlens.sources.sinks import materialize, write_new
from forumlens.sources.tables import read_forum_table, table_path


# The column most lookups and joins filter each table on.
LOOKUP_KEYS = {
    "users": ["id"],
    "questions": ["id"],
    "question_follows": ["question_id", "id"],
    "question_likes": ["question_id", "id"],
    "replies": ["question_id", "id"],
}


def mark_rule_breakers(table_name: str, df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``broken_rule``: null for clean rows."""
    rows = once_wide(df)
    per_id = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_holders"))
    null_rule = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED[table_name]])
    return (rows.join(per_id, "id", "left")
            .withColumn("broken_rule", F.coalesce(null_rule, F.when(F.col("_holders") > 1, F.lit("repeated_id"))))
            .drop("_holders"))


def load_table(spark: SparkSession, base: str, table_name: str, out: str) -> DataFrame:
    """Conform one export, write it and its quarantine under ``out``; return its one-row summary."""
    raw = read_forum_table(spark, base, table_name)
    rows_read = raw.count()
    marked = materialize(mark_rule_breakers(table_name, raw))
    columns = FORUM_TABLES[table_name].names
    clean = guard_write(table_name, marked.where(F.col("broken_rule").isNull()).select(*columns))
    # Rows sorted by the lookup key inside each file let Parquet row-group statistics skip data.
    write_new(clean.sortWithinPartitions(*LOOKUP_KEYS[table_name]), table_path(out, table_name))
    write_new(marked.where(F.col("broken_rule").isNotNull()), table_path(f"{out}/quarantine", table_name))
    counts = marked.agg(F.count(F.lit(1)).alias("kept"),
                        F.count(F.col("broken_rule")).alias("rows_quarantined")).first()
    kept, quarantined = int(counts["kept"]), int(counts["rows_quarantined"])
    return spark.createDataFrame(
        [(table_name, rows_read, rows_read - kept, quarantined, kept - quarantined)],
        "table_name string, rows_read bigint, repeats_dropped bigint, rows_quarantined bigint, rows_written bigint",
    )


def load_forum_tables(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Conform all five exports into ``out`` and return one summary row per table."""
    summaries = [load_table(spark, base, name, out) for name in FORUM_TABLES]
    return reduce(lambda a, b: a.unionByName(b), summaries)
