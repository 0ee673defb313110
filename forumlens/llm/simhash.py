"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints of 64 bits within a few bits of each other are linked, and documents that
links connect form a group.  The bits are split into two blocks more than may differ, so two
close fingerprints agree on two whole blocks at least: only fingerprints that share a pair of
blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.text import slices, with_row_key
from forumlens.operators.graph import connected_components
from forumlens.sources.sinks import fresh_dir, write_new

SEED = 42
BUCKET = 4_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bit i is set when it is set in over half of the shingles' hashes; a text without words has 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``_row, doc_id, _print`` for rows with a ``_row`` key; the 64 bits as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["_row", "doc_id", "_print"])

    return docs.select("_row", F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "_row bigint, doc_id bigint, _print bigint")


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever links of at most ``distance`` bits connect, one fewer than members."""
    found, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found += [(int(one), int(other)) for other in rest[near]]
                reached.extend(rest[near])
                rest = rest[~near]
    return found


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """``src, dst``: enough links between the distinct fingerprints ``_print`` to connect every group."""
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keyed = prints.select("_print", F.posexplode(F.array(*[F.col("_print").bitwiseAND(F.lit(m)) for m in signed])).alias("_table", "_key"))
    shared = (keyed.groupBy("_table", "_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .withColumn("_parts", F.ceil(F.col("_n") / BUCKET).cast("int")))
    # A large bucket is cut into parts, and every two parts meet in a cell of bounded size.
    cells = (keyed.join(shared, ["_table", "_key"])
             .withColumn("_part", F.pmod(F.xxhash64("_print"), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .groupBy("_table", "_key", F.least("_part", "_other").alias("_i"), F.greatest("_part", "_other").alias("_j"))
             .agg(F.collect_list("_print").alias("_prints")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for members in batch.column("_prints"):
                found += spanning_links(np.asarray(members.values), distance)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return cells.select("_prints").mapInArrow(run, "src bigint, dst bigint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``_row, doc_id, fingerprint, component_id, _group`` for every row of the stored table ``docs``.

    ``component_id`` is the smallest doc_id that links reach.  Where ids repeat, unlinked texts may share it;
    ``_group`` tells them apart.  Texts without words, null
    texts among them, have fingerprint zero and link like any others; null ids are never
    smallest.
    """
    prints = write_new(fingerprints(with_row_key(docs.select("doc_id", "text")), shingle), fresh_dir(docs.sparkSession, "fingerprints"))
    distinct = prints.groupBy("_print").agg(F.min("doc_id").alias("_least"))
    groups = connected_components(_links(distinct.select("_print"), distance)).withColumnRenamed("node", "_print")
    placed = distinct.join(groups, "_print", "left").withColumn("_group", F.coalesce("component", "_print"))
    least = placed.groupBy("_group").agg(F.min("_least").alias("component_id"))
    ids = placed.select("_print", "_group").join(least, "_group")
    return prints.join(ids, "_print").select("_row", "doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id", "_group")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the row with the smallest id stays."""
    groups = near_duplicate_groups(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    kept = groups.groupBy("_group").agg(F.min(order)["_row"].alias("_row"))
    packed = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")))
    return packed.join(kept.select("_row"), "_row", "left_semi").select("_doc.*")
