"""What the corpus operators share: words, lines, row keys and batches of rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def words(text: str | Column) -> Column:
    """Runs of anything but ASCII white space, in order; a null text has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(column, F.lit("")), SPACES), lambda w: w != "")


def with_row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """Number the rows of a stored table, also where ids are null or repeated.

    A key holds the row's file split and place, so reading the same files again,
    as after the loss of an executor, gives the same keys.  A computed table must
    be written first.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def packed(df: DataFrame, *wanted: str) -> DataFrame:
    """Each whole row as the struct ``_doc`` beside the ``wanted`` columns, so that no name can clash."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_doc"), *wanted)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Small slices of Arrow batches, so that few texts exist as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
