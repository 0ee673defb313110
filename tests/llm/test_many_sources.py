"""Targets of very many sources."""

import time

from pyspark.sql import functions as F

from forumlens.llm import mixing


def test_targets_of_a_hundred_thousand_sources(spark):
    sized = spark.range(100_000).select(F.format_string("site-%06d", "id").alias("source"), (F.col("id") % 97 * 10).alias("size"))
    started = time.monotonic()
    rows = mixing.source_targets(sized).collect()
    assert time.monotonic() - started < 60
    total = sum(r.source_size for r in rows)
    assert len(rows) == 100_000 and abs(sum(r.target for r in rows) - total) < 1e-6 * total
    # One level of words for each unit of weight, except where three times the source is less.
    (level,) = {round(r.target / (1 + r._source_no % 3), 6) for r in rows if r.target < 3 * r.source_size}
    assert all(r.target <= level * (1 + r._source_no % 3) + 1e-3 for r in rows)
