"""Jobs that report integrity problems of the stored forum and its batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators import integrity
from forumlens.sources.sinks import fresh_dir, write_new
from forumlens.sources.tables import Forum, read_batch


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_constraints(Forum.load(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return integrity.check_foreign_keys(Forum.load(spark, base))


def fk_orphan_counts(spark: SparkSession, base: str) -> DataFrame:
    return integrity.fk_orphan_counts(Forum.load(spark, base))


def exact_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return integrity.exact_duplicate_rows(Forum.load(spark, base))


def conflicting_versions(spark: SparkSession, base: str) -> DataFrame:
    return integrity.conflicting_versions(Forum.load(spark, base))


def duplicate_edges_report(spark: SparkSession, base: str) -> DataFrame:
    f = Forum.load(spark, base)
    return integrity.duplicate_edges_report(f.question_follows, f.question_likes)


def shared_name_report(spark: SparkSession, base: str) -> DataFrame:
    return integrity.shared_name_report(Forum.load(spark, base).users)


def name_variant_groups(spark: SparkSession, base: str) -> DataFrame:
    return integrity.name_variant_groups(Forum.load(spark, base).users)


def refused_saves_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the refused-save report of all three batches and return it as written."""
    batches = {name: read_batch(spark, base, name) for name in ("user_saves", "question_saves", "reply_saves")}
    report = integrity.refused_saves_report(Forum.load(spark, base), batches)
    return write_new(report, out or fresh_dir(spark, "refused_saves"))
