"""Judge urls by nested host and path rules with a sorted sweep.

With its labels reversed, a host sorts beside all its subdomains: ``www.example.net`` becomes
``net.example.www.``, and the rule for ``example.net`` covers the interval of keys that start
with ``net.example.``.  Urls are sorted by key over many tasks.  Each task walks through its
range with a stack of the rules whose interval is open, the innermost on top.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.sources.sinks import materialize


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(keys: list[str], paths: list[str], rules: list[tuple[str, str, str, str]]) -> list[tuple[str | None, str | None]]:
    """``(rule, verdict)`` of each url; ``rules``: key, path, rule and verdict."""
    found: list[tuple[str | None, str | None]] = [(None, None)] * len(keys)
    rules = sorted(rules)
    open_rules: list[tuple[str, str, str, str]] = []
    upcoming = 0
    for i in sorted(range(len(keys)), key=keys.__getitem__):
        while upcoming < len(rules) and rules[upcoming][0] <= keys[i]:
            while open_rules and not rules[upcoming][0].startswith(open_rules[-1][0]):
                open_rules.pop()
            open_rules.append(rules[upcoming])
            upcoming += 1
        while open_rules and not keys[i].startswith(open_rules[-1][0]):
            open_rules.pop()
        fitting = [r for r in open_rules if paths[i].startswith(r[1])]
        if fitting:
            found[i] = max(fitting, key=lambda r: (len(r[0]), len(r[1])))[2:]
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all subdomains where the
    path starts with the rule's.  Of several, the one with the longest host, then path, wins.
    A url without a fitting rule, a null url among them, gets a null rule and ``otherwise``.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The path and page keep the pages of one busy host from landing in one range.
    ranged = materialize(urls.withColumn("_key", host_key(F.col("host"))).repartitionByRange(parts, "_key", "path", "page_id")
                         .withColumn("_part", F.spark_partition_id()))
    bounds = ranged.groupBy("_part").agg(F.min("_key").alias("low"), F.max("_key").alias("high")).collect()  # one row for each range
    ranges = F.array(*[F.struct(F.lit(b["_part"]).alias("part"), F.lit(b["low"]).alias("low"), F.lit(b["high"]).alias("high")) for b in bounds])
    keyed = rules.select(host_key(F.col("host")).alias("_key"), "path", F.concat("host", "path").alias("rule"), "verdict")
    if not bounds:
        return ranged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    meets = F.filter(ranges, lambda r: (F.col("_key") <= r["high"]) & ((F.col("_key") >= r["low"]) | r["low"].startswith(F.col("_key"))))
    dealt = keyed.withColumn("_part", F.explode(F.transform(meets, lambda r: r["part"])))

    def run(urls: pa.Table, rules: pa.Table) -> pa.Table:
        listed = list(zip(*[rules.column(c).to_pylist() for c in ("_key", "path", "rule", "verdict")]))
        found = sweep(urls.column("_key").to_pylist(), urls.column("path").to_pylist(), listed)
        return pa.table({"page_id": urls.column("page_id"), "host": urls.column("host"), "path": urls.column("path"),
                         "rule": pa.array([r for r, _ in found], pa.string()), "verdict": pa.array([v or otherwise for _, v in found], pa.string())})

    kind = pages.schema["page_id"].dataType.simpleString()
    return ranged.groupBy("_part").cogroup(dealt.groupBy("_part")).applyInArrow(
        run, f"page_id {kind}, host string, path string, rule string, verdict string")
