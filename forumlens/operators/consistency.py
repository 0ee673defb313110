"""The part of the store that keeps every declared key, and what had to go.

Rows are judged on narrow columns (ids, references and a digest of the whole row); full
rows are read once, when the consistent tables are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.rows import text_digest
from forumlens.operators.threads import LOOP, OK, resolve_chains
from forumlens.sources.schema import FOREIGN_KEYS, FORUM_TABLES, REQUIRED
from forumlens.sources.sinks import materialize


def _judged(name: str, table: DataFrame) -> DataFrame:
    """``(id, references, _valid)``, one row per id: not valid with a required null or several versions."""
    references = [c for child, c, _ in FOREIGN_KEYS if child == name]
    has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
    versions = table.select("id", *references, has_null.alias("_null"), text_digest(*table.columns).alias("_row")).distinct()
    return versions.groupBy("id").agg(*[F.min(c).alias(c) for c in references],
                                      ((F.count(F.lit(1)) == 1) & ~F.bool_or("_null")).alias("_valid"))


def consistent_store(tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five tables without rows that break a key, and ``(table_name, id, reason)`` of the removed ids.

    ``invalid`` rows have a null in a required column or an id with several versions.
    ``reference`` rows name, directly or through other rows, a row that is not kept.
    """
    kept, removed = {}, []
    for name in FORUM_TABLES:
        judged = materialize(_judged(name, tables.table(name)))
        left = judged.where("_valid")
        for child, column, parent in FOREIGN_KEYS:
            if child == name and parent != name:
                left = left.join(kept[parent].withColumnRenamed("id", column), column, "left_semi")
        if name == "replies":
            # A reply stays when its chain of kept parents ends at a root or never ends.
            left = resolve_chains(left).resolved.where(F.col("status").isin(OK, LOOP))
        kept[name] = materialize(left.select("id"))
        reason = F.when(F.col("_valid"), F.lit("reference")).otherwise(F.lit("invalid"))
        gone = judged.join(kept[name].withColumn("_kept", F.lit(True)), "id", "left").where(F.col("_kept").isNull())
        removed.append(gone.select(F.lit(name).alias("table_name"), "id", reason.alias("reason")))
    # The copies left of a kept id are equal in every column.
    whole = {name: tables.table(name).join(ids, "id", "left_semi").dropDuplicates(["id"]) for name, ids in kept.items()}
    return whole, reduce(DataFrame.unionByName, removed)
