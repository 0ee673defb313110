"""Requested keys: a Python list for a handful of lookups, or a DataFrame for many."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Keys = "Iterable[int | None] | DataFrame"


def check_ids(ids: Iterable[object]) -> list[int | None]:
    """Reject anything that is not an integer id before a job is planned."""
    out: list[int | None] = []
    for value in ids:
        if value is None:
            out.append(None)
        elif isinstance(value, bool) or not isinstance(value, int):
            raise TypeError(f"ids must be integers, got {value!r}")
        else:
            out.append(value)
    return out


def key_frame(spark: SparkSession, ids, name: str = "key_id") -> DataFrame:
    """A one-column frame of distinct requested ids named ``name``.

    ``ids`` is either a list of integers (``None`` allowed, it matches nothing)
    or a DataFrame whose first column holds the ids.
    """
    if isinstance(ids, DataFrame):
        first = ids.columns[0]
        return ids.select(F.col(first).cast("bigint").alias(name)).distinct()
    rows = [(value,) for value in dict.fromkeys(check_ids(ids))]
    return spark.createDataFrame(rows, f"{name} bigint")


def pair_frame(spark: SparkSession, pairs, names: tuple[str, str]) -> DataFrame:
    """Distinct requested text pairs, from a list of tuples or a two-column DataFrame."""
    a, b = names
    if isinstance(pairs, DataFrame):
        c0, c1 = pairs.columns[:2]
        return pairs.select(F.col(c0).cast("string").alias(a), F.col(c1).cast("string").alias(b)).distinct()
    rows = []
    for pair in dict.fromkeys(tuple(p) for p in pairs):
        if len(pair) != 2 or not all(v is None or isinstance(v, str) for v in pair):
            raise TypeError(f"name pairs must be two strings, got {pair!r}")
        rows.append(pair)
    return spark.createDataFrame(rows, f"{a} string, {b} string")
