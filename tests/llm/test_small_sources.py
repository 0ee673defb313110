"""Small sources reach their share of a mix and are spread over it."""

from pyspark.sql import functions as F

from forumlens.llm import mixing
from forumlens.sources.sinks import fresh_dir, write_new


def test_every_source_reaches_its_target(spark):
    sizes = {"a": [1000] * 300, "b": [1000] * 300, "c": [7] * 13, "d": [1], "e": [5000]}
    rows = [(f"{s}{i}", s, "w " * n) for s, own in sizes.items() for i, n in enumerate(own)]
    table = write_new(spark.createDataFrame(rows, "doc_id string, source string, text string").coalesce(2), fresh_dir(spark, "test"))
    mix = mixing.Mix(table)
    found = mix.taken().groupBy(F.substring("doc_id", 1, 1).alias("s")).agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 5 and all(abs(r.taken - r.target) <= 0.5 for r in found), found
    assert mix.taken().where("taken > 3 * size").count() == 0
    slots = mix.pieces.agg(F.max("slot")).first()[0] + 1
    small = mix.pieces.join(mix.sizes.where("source = 'c'"), "_row").agg(F.min("slot"), F.max("slot")).first()
    assert small[0] < 0.05 * slots and small[1] > 0.95 * slots
