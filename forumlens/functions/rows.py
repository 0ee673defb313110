"""Row identity rules of the store.

Stored rows identical in every column are one row.  Likes and replies equal in
id are verbatim copies, so dropping repeats of the id alone is enough for them
and avoids hashing long text columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame) -> DataFrame:
    """Distinct rows, nulls equal to nulls."""
    return df.distinct()


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` to all shuffle partitions.

    Ids compress so well that Spark, which goes by bytes, would put many millions of them into one
    task.  It leaves a given number of partitions as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def once_by_id(df: DataFrame) -> DataFrame:
    """One row per id, for tables whose rows equal in id are copies."""
    return dealt(df, "id").dropDuplicates(["id"])


def question_authors(questions: DataFrame) -> DataFrame:
    """Distinct (id, user_id) pairs of the stored questions."""
    return questions.select("id", "user_id").distinct()


def stored_ids(df: DataFrame, name: str = "id") -> DataFrame:
    return df.select(name).where(df[name].isNotNull()).distinct()


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Non-null values of ``key`` held by two or more rows (only the key column is shuffled)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(key))


def once_wide(df: DataFrame, key: str = "id", copies_share_key: bool = False) -> DataFrame:
    """Distinct rows of a table with long text columns: one scan and one shuffle by ``key``.

    A later join on ``key`` uses the same partitioning.  With ``copies_share_key`` rows
    equal in key are known copies and one row per key is kept.
    """
    spread = dealt(df, key)
    if not copies_share_key:
        return spread.distinct()
    # Rows without a key are not copies of each other.
    return spread.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(df.where(F.col(key).isNull()).distinct())


def text_digest(*columns: str) -> Column:
    """SHA-256 of the columns, nulls told apart: stands for long text in comparisons and shuffles."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def once_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of ``df`` cut to ``columns``; the other columns travel as a digest."""
    rest = [c for c in df.columns if c not in columns]
    return df.select(*columns, text_digest(*rest).alias("_rest")).distinct().select(*columns)
