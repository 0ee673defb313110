"""Read the forum exports with their declared schemas.

A file is read with its declared schema only when each declared column is
present and can be widened losslessly to the declared type; otherwise it is
refused before any job runs.  Only Parquet footers are touched by the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, IntegerType, LongType, ShortType, StringType, StructType,
    TimestampNTZType, TimestampType,
)

from forumlens.sources.schema import BATCH_TABLES, FORUM_TABLES


class SchemaMismatch(ValueError):
    """A file's columns cannot be read as the declared types."""


_WIDENS_TO: dict[type, tuple[type, ...]] = {
    LongType: (LongType, IntegerType, ShortType, ByteType),
    StringType: (StringType,),
    TimestampType: (TimestampType, TimestampNTZType),
}


def _readable_as(found: DataType, declared: DataType) -> bool:
    return isinstance(found, _WIDENS_TO.get(type(declared), (type(declared),)))


def conform(df: DataFrame, schema: StructType, name: str = "input") -> DataFrame:
    """Select the declared columns of ``df`` in order, widened to the declared types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType, name: str = "table") -> DataFrame:
    """Read one Parquet dataset as ``schema``, refusing incompatible files."""
    return conform(spark.read.parquet(path), schema, name)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_forum_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name), FORUM_TABLES[name], name)


def read_batch(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base, name), BATCH_TABLES[name], name)


class Forum:
    """The five store tables as DataFrames, exactly as stored (repeats and nulls kept).

    Built from DataFrames, or from a folder with ``load``; a loaded table is
    read (and its schema checked) the first time a job touches it.
    """

    def __init__(self, users: DataFrame | None = None, questions: DataFrame | None = None,
                 question_follows: DataFrame | None = None, question_likes: DataFrame | None = None,
                 replies: DataFrame | None = None, *, spark: SparkSession | None = None, base: str | None = None):
        self._frames = {"users": users, "questions": questions, "question_follows": question_follows,
                        "question_likes": question_likes, "replies": replies}
        self._spark, self._base = spark, base

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Forum":
        return cls(spark=spark, base=base)

    def table(self, name: str) -> DataFrame:
        if name not in FORUM_TABLES:
            raise ValueError(f"unknown forum table {name!r}; expected one of {sorted(FORUM_TABLES)}")
        if self._frames[name] is None:
            if self._base is None:
                raise ValueError(f"no {name} table given")
            self._frames[name] = read_forum_table(self._spark, self._base, name)
        return self._frames[name]

    users = property(lambda self: self.table("users"))
    questions = property(lambda self: self.table("questions"))
    question_follows = property(lambda self: self.table("question_follows"))
    question_likes = property(lambda self: self.table("question_likes"))
    replies = property(lambda self: self.table("replies"))

    def items(self):
        return [(name, self.table(name)) for name in FORUM_TABLES]
