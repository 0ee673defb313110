"""Integrity reports: key and not-null rules, orphaned references, repeats and versions.

Each report scans a table once.  Per-row rule checks become an array of the
broken rules that is exploded, and reference checks aggregate the child
column per value before joining, so a hot value is one row in the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import dealt, once, once_by_id, once_keys, repeated_keys
from forumlens.functions.text import folded
from forumlens.sources.schema import FOREIGN_KEYS, FORUM_TABLES, REQUIRED, SAVE_REQUIRED, SAVE_TARGETS


class ConstraintViolation(RuntimeError):
    """A table breaks a key or not-null rule and must not be written."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _tables(tables) -> list[tuple[str, DataFrame]]:
    return list(tables.items())


def constraint_findings(table_name: str, df: DataFrame) -> DataFrame:
    """``(table_name, id, column_name, violation)`` for one table."""
    required = REQUIRED[table_name]
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    nulls = (df.select("id", broken.alias("_cols")).where(F.size("_cols") > 0)
             .select("id", F.explode("_cols").alias("column_name"), F.lit("null").alias("violation")))
    repeated = (dealt(df.select("id").where(F.col("id").isNotNull()), "id").groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .select("id", F.lit("id").alias("column_name"), F.lit("repeated_id").alias("violation")))
    return (nulls.unionByName(repeated).distinct()
            .select(F.lit(table_name).alias("table_name"), "id", "column_name", "violation"))


def check_constraints(tables) -> DataFrame:
    """Every repeated primary key and every null in a required column, over the given tables."""
    return _union([constraint_findings(name, df) for name, df in _tables(tables)])


def guard_write(table_name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` if it satisfies its key and not-null rules; raise otherwise."""
    bad = constraint_findings(table_name, df).limit(5).collect()
    if bad:
        raise ConstraintViolation(f"{table_name}: refusing to write, e.g. {[tuple(r) for r in bad]}")
    return df


def _parent_ids(tables: dict, parent: str) -> DataFrame:
    return dealt(tables[parent].select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull()), "_pid").distinct()


def check_foreign_keys(tables) -> DataFrame:
    """Each stored reference that names no row of the referenced table."""
    tables = dict(_tables(tables))
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        refs = tables[child].select("id", F.col(column).alias("missing_id")).where(F.col("missing_id").isNotNull())
        values = refs.select("missing_id").distinct()
        missing = values.join(_parent_ids(tables, parent), F.col("missing_id") == F.col("_pid"), "left_anti")
        frames.append(refs.join(missing, "missing_id", "left_semi").distinct().select(
            F.lit(child).alias("table_name"), "id", F.lit(column).alias("column_name"), "missing_id"))
    return _union(frames)


def fk_orphan_counts(tables) -> DataFrame:
    """Per declared reference: orphaned rows, null rows and distinct missing values (always 8 rows)."""
    tables = dict(_tables(tables))
    references = {child: [c for t, c, _ in FOREIGN_KEYS if t == child] for child, _, _ in FOREIGN_KEYS}
    rows = {child: once_keys(tables[child], columns) for child, columns in references.items()}
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        per_value = rows[child].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        marked = per_value.join(_parent_ids(tables, parent).withColumn("_found", F.lit(True)),
                                F.col("_v") == F.col("_pid"), "left")
        orphan = F.col("_v").isNotNull() & F.col("_found").isNull()
        frames.append(marked.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
            F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("distinct_missing"),
        ).select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                 "orphan_rows", "null_rows", "distinct_missing"))
    return _union(frames)


def exact_duplicate_rows(tables) -> DataFrame:
    """Rows stored two or more times verbatim, with their number of copies."""
    frames = []
    for name, df in _tables(tables):
        cols = FORUM_TABLES[name].names
        # Verbatim copies share their id: only rows with a repeated or null id can qualify.
        df = df.select(*cols)
        df = df.join(repeated_keys(df), "id", "left_semi").unionByName(df.where(F.col("id").isNull()))
        frames.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
                      .select(F.lit(name).alias("table_name"), "id", F.col("copies").cast("bigint")))
    return _union(frames)


def conflicting_versions(tables) -> DataFrame:
    """Ids that carry two or more different stored rows in one table."""
    frames = []
    for name, df in _tables(tables):
        rows = df.select(*FORUM_TABLES[name].names)
        # Only an id held by several rows can carry several versions.
        frames.append(once(rows.join(repeated_keys(rows), "id", "left_semi")).groupBy("id")
                      .agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
                      .select(F.lit(name).alias("table_name"), "id", F.col("versions").cast("bigint")))
    return _union(frames)


def duplicate_edges_report(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """(user, question) pairs held by two or more edge ids of one kind."""
    frames = []
    for kind, edges in (("follow", follows), ("like", likes)):
        frames.append(once_by_id(edges.select("id", "user_id", "question_id")).where(F.col("user_id").isNotNull())
                      .groupBy("user_id", "question_id")
                      .agg(F.count(F.lit(1)).alias("edges"), F.min("id").alias("min_edge_id"))
                      .where(F.col("edges") >= 2)
                      .select(F.lit(kind).alias("kind"), "user_id", "question_id",
                              F.col("edges").cast("bigint"), "min_edge_id"))
    return _union(frames)


def shared_name_report(users: DataFrame) -> DataFrame:
    """Exact name pairs held by several users, with the id the name lookup returns."""
    return (users.groupBy("f_name", "l_name")
            .agg(F.count(F.lit(1)).alias("users"), F.min("id").alias("chosen_id"))
            .where(F.col("users") >= 2)
            .select("f_name", "l_name", F.col("users").cast("bigint"), "chosen_id"))


def name_variant_groups(users: DataFrame) -> DataFrame:
    """Folded name pairs covering two or more distinct stored spellings."""
    spellings = users.select("id", "f_name", "l_name").withColumn("f_folded", folded("f_name")).withColumn(
        "l_folded", folded("l_name"))
    return (spellings.groupBy("f_folded", "l_folded")
            .agg(F.count_distinct("f_name", "l_name").alias("stored_forms"),
                 F.count(F.lit(1)).alias("users"), F.min("id").alias("min_user_id"))
            .where(F.col("stored_forms") >= 2)
            .select("f_folded", "l_folded", F.col("stored_forms").cast("bigint"),
                    F.col("users").cast("bigint"), "min_user_id"))


def refused_saves(batch_name: str, saves: DataFrame, stored: DataFrame) -> DataFrame:
    """``(batch, seq, reason)`` for each save of one batch that is refused or changes nothing."""
    distinct = saves.dropDuplicates(["seq"])
    required = SAVE_REQUIRED[batch_name]
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    nulls = distinct.where(has_null).select("seq", F.lit("null_field").alias("reason"))
    ids = stored.select(F.col("id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    unknown = (distinct.where(~has_null & F.col("id").isNotNull())
               .join(ids, F.col("id") == F.col("_sid"), "left_anti")
               .select("seq", F.lit("unknown_id").alias("reason")))
    return nulls.unionByName(unknown).select(F.lit(batch_name).alias("batch"), "seq", "reason")


def refused_saves_report(tables, batches: dict[str, DataFrame]) -> DataFrame:
    """Refused and idle saves of every given batch, before any batch is applied."""
    tables = dict(_tables(tables))
    return _union([refused_saves(name, saves, tables[SAVE_TARGETS[name]]) for name, saves in batches.items()])
