"""Jobs that apply save batches and write the resulting tables to fresh folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.rows import once_by_id
from forumlens.operators import writes
from forumlens.sources.schema import SAVE_TARGETS
from forumlens.sources.sinks import fresh_dir, write_new
from forumlens.sources.tables import read_batch, read_forum_table, table_path


def _apply(spark: SparkSession, base: str, batch_name: str, out: str | None, **how) -> tuple[writes.SaveResult, str]:
    stored = read_forum_table(spark, base, SAVE_TARGETS[batch_name])
    result = writes.apply_saves(batch_name, stored, read_batch(spark, base, batch_name), **how)
    out = out or fresh_dir(spark, batch_name)
    write_new(result.refused, f"{out}/refused")
    return result, out


def _apply_and_write(spark, base, batch_name, out):
    result, out = _apply(spark, base, batch_name, out)
    return write_new(result.table, table_path(out, SAVE_TARGETS[batch_name]))


def apply_user_saves(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Users after the whole user save batch, as written."""
    return _apply_and_write(spark, base, "user_saves", out)


def apply_question_saves(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Questions after the question save batch, as written."""
    return _apply_and_write(spark, base, "question_saves", out)


def apply_reply_saves(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replies after the reply save batch, as written."""
    return _apply_and_write(spark, base, "reply_saves", out)


def save_insert_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Accepted user inserts with their new ids; refused inserts are written as a report."""
    result, out = _apply(spark, base, "user_saves", out, inserts=True, updates=False)
    return write_new(result.inserted.select("seq", "id", "f_name", "l_name"), f"{out}/inserted")


def save_update_users(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Users after the update saves only; refused and unmatched updates are written as a report."""
    result, out = _apply(spark, base, "user_saves", out, inserts=False, updates=True)
    return write_new(result.table, table_path(out, "users"))


def apply_edge_saves(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Likes and follows after their save batches, as written, one row per table and id."""
    out = out or fresh_dir(spark, "edge_saves")
    tables = []
    for batch_name in ("like_saves", "follow_saves"):
        name = SAVE_TARGETS[batch_name]
        stored = once_by_id(read_forum_table(spark, base, name))
        result = writes.apply_saves(batch_name, stored, read_batch(spark, base, batch_name))
        write_new(result.refused, f"{out}/refused_{batch_name}")
        tables.append(write_new(result.table, table_path(out, name)).select(F.lit(name).alias("table_name"), "id", "user_id", "question_id"))
    return tables[0].unionByName(tables[1])


def bulk_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Append the new rows of all five save batches to their tables; the ids that they got."""
    out = out or fresh_dir(spark, "bulk_load")
    loaded = []
    for batch_name, name in SAVE_TARGETS.items():
        fresh = read_batch(spark, base, batch_name).where("id is null").dropDuplicates(["seq"])
        result = writes.bulk_insert(name, read_forum_table(spark, base, name), fresh)
        write_new(result.refused, f"{out}/refused_{batch_name}")
        inserted = write_new(result.inserted, f"{out}/inserted_{batch_name}")
        write_new(read_forum_table(spark, base, name).unionByName(inserted.drop("seq")), table_path(out, name))
        loaded.append(inserted.select(F.lit(name).alias("table_name"), "seq", "id"))
    return reduce(DataFrame.unionByName, loaded)
