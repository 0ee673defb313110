"""Jobs that load the store: conformed exports and natural-key imports.

Import jobs write the grown tables and the refused rows to a fresh folder and
return the accepted rows as written.  The seed job runs the three imports in
script order; each step sees the rows earlier steps added, and the folder is
marked complete only after every step succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import imports
from forumlens.sources.conform import load_forum_tables as conform_all
from forumlens.sources.sinks import fresh_dir, write_new
from forumlens.sources.tables import Forum, read_batch, table_path

COMPLETE_MARKER = "_complete"


def load_forum_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return conform_all(spark, base, out or fresh_dir(spark, "forum"))


def _write(result: imports.ImportResult, out: str) -> DataFrame:
    for name, table in result.tables.items():
        write_new(table, table_path(out, name))
    write_new(result.refused, f"{out}/refused")
    return write_new(result.accepted, f"{out}/accepted")


def import_questions_by_author_name(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    f = Forum.load(spark, base)
    result = imports.import_questions_by_author_name(f.users, f.questions, read_batch(spark, base, "question_imports"))
    return _write(result, out or fresh_dir(spark, "question_imports"))


def import_replies_by_natural_key(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    f = Forum.load(spark, base)
    result = imports.import_replies_by_natural_key(f.users, f.questions, f.replies,
                                                   read_batch(spark, base, "reply_imports"))
    return _write(result, out or fresh_dir(spark, "reply_imports"))


def import_edges_by_natural_key(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    f = Forum.load(spark, base)
    result = imports.import_edges_by_natural_key(f.users, f.questions, f.question_follows, f.question_likes,
                                                 read_batch(spark, base, "edge_imports"))
    return _write(result, out or fresh_dir(spark, "edge_imports"))


def seed_forum_from_imports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Questions, then replies, then edges; returns rows added and refused per target table."""
    out = out or fresh_dir(spark, "seed")
    f = Forum.load(spark, base)
    step1 = imports.import_questions_by_author_name(f.users, f.questions, read_batch(spark, base, "question_imports"))
    questions = write_new(step1.tables["questions"], table_path(out, "questions"))
    refused1 = write_new(step1.refused, f"{out}/refused/questions")
    step2 = imports.import_replies_by_natural_key(f.users, questions, f.replies, read_batch(spark, base, "reply_imports"))
    write_new(step2.tables["replies"], table_path(out, "replies"))
    refused2 = write_new(step2.refused, f"{out}/refused/replies")
    step3 = imports.import_edges_by_natural_key(f.users, questions, f.question_follows, f.question_likes,
                                                read_batch(spark, base, "edge_imports"))
    for name in ("question_follows", "question_likes"):
        write_new(step3.tables[name], table_path(out, name))
    edges_refused = write_new(step3.refused, f"{out}/refused/edges")

    def count(df: DataFrame) -> int:
        return df.count()

    a1 = count(write_new(step1.accepted, f"{out}/accepted/questions"))
    a2 = count(write_new(step2.accepted, f"{out}/accepted/replies"))
    edges = write_new(step3.accepted, f"{out}/accepted/edges")
    per_kind = {r["kind"]: int(r["n"]) for r in edges.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    refused_kind = {r["k"]: int(r["n"]) for r in edges_refused.groupBy(
        F.when(F.col("reason") == "invalid_kind", F.lit("invalid_kind")).otherwise(F.col("kind")).alias("k")
    ).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [
        ("questions", a1, count(refused1)),
        ("replies", a2, count(refused2)),
        ("question_follows", per_kind.get("follow", 0), refused_kind.get("follow", 0)),
        ("question_likes", per_kind.get("like", 0), refused_kind.get("like", 0)),
        ("invalid_kind", 0, refused_kind.get("invalid_kind", 0)),
    ]
    summary = spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_refused bigint")
    written = write_new(summary, f"{out}/summary")
    write_new(spark.createDataFrame([(out,)], "folder string"), f"{out}/{COMPLETE_MARKER}")
    return written


class IncompleteLoad(RuntimeError):
    """A seed folder whose steps did not all finish."""


def read_seeded(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The four grown tables of a finished seed run; refuses a folder without its completion marker."""
    try:
        spark.read.parquet(f"{out}/{COMPLETE_MARKER}")
    except Exception as err:
        raise IncompleteLoad(f"{out} has no completed seed run") from err
    return {name: spark.read.parquet(table_path(out, name))
            for name in ("questions", "replies", "question_follows", "question_likes")}
