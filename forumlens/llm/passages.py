"""Find passages that repeat across documents, also where words differ.

A seed is a run of ``SEED_WORDS`` words; every one of them counts.  Texts are taken in blocks
of about ``BLOCK_WORDS`` words.  Each block sends the distinct hashes of its seeds, sorted and
packed, to tasks that hold one range of hashes each, and hears where a seed occurs first.  A
seed found in an earlier document is a match, and matches that follow each other in both texts
are joined.  Per document and source, a Fenwick tree finds the best chain of matches, with the
gaps between them as cost.  The words in the gaps are then aligned with those of the source, and
neighbouring chains of enough equal words make a passage.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.text import slices, with_row_key
from forumlens.sources.sinks import fresh_dir, write_new

SEED_WORDS, LONGEST_GAP = 8, 32
GAP_COST = 0.1
BLOCK_WORDS = BUCKET_WORDS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
# Bits of a hash inside its range: of about a million seeds in a range, one in 260,000 meets another by chance.
OWN_BITS = 38


class Match(NamedTuple):
    """``n`` words from ``place`` on that equal those of ``source`` from ``source_place`` on."""

    place: int
    n: int
    source: int
    source_place: int


class Block(NamedTuple):
    """Word codes of neighbouring texts end to end, with each text's row key and end."""

    rows: np.ndarray
    ends: np.ndarray
    codes: np.ndarray

    def seeds(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of ``OWN_BITS + bits`` bits, text number and place in the text of every seed."""
        n = len(self.codes) - SEED_WORDS + 1
        hashes, whole = np.zeros(n, np.uint64), np.ones(n, bool)
        for i in range(SEED_WORDS):
            hashes = (hashes ^ self.codes[i:i + n]) * MIX
            hashes ^= hashes >> np.uint64(31)
            if i:
                whole[self.ends[:-1] - i] = False
        at = np.flatnonzero(whole)
        text = np.searchsorted(self.ends, at, "right")
        return hashes[at] >> np.uint64(64 - OWN_BITS - bits), text, at - np.append(0, self.ends)[text]


def word_codes(text: str) -> np.ndarray:
    """A 16-bit code of every word, A-Z in lower case."""
    words = text.encode().lower().split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint16)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Texts of ``_row, text`` in blocks; where one ends depends on the texts alone."""
    rows, codes, size = [], [], 0
    for batch in slices(batches):
        for row, text in zip(batch.column("_row").to_pylist(), batch.column("text").to_pylist()):
            found = word_codes(text)
            if len(found) < SEED_WORDS:
                continue
            rows.append(row)
            codes.append(found)
            size += len(found)
            if size >= BLOCK_WORDS:
                yield Block(np.array(rows), np.cumsum([len(c) for c in codes]), np.concatenate(codes))
                rows, codes, size = [], [], 0
    if rows:
        yield Block(np.array(rows), np.cumsum([len(c) for c in codes]), np.concatenate(codes))


def packed(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Unsigned numbers by byte place, so that high bytes, mostly zero, compress well."""
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def unpacked(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _asked(docs: DataFrame, bits: int) -> DataFrame:
    """``bucket, block, hashes, texts, places``: the distinct seeds of each block by range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, text, place = block.seeds(bits)
            hashes, first = np.unique(hashes, return_index=True)
            offsets, places = (block.rows - block.rows[0])[text[first]], place[first]
            cuts = np.searchsorted(hashes, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(OWN_BITS))
            out = [(b, packed(np.diff(hashes[i:j] & np.uint64((1 << OWN_BITS) - 1), prepend=np.uint64(0)), "<u8"), packed(offsets[i:j]), packed(places[i:j]))
                   for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
            bucket, *columns = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array([int(block.rows[0])] * len(out), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
                                             ["bucket", "block", "hashes", "texts", "places"])

    return docs.mapInArrow(run, "bucket int, block bigint, hashes binary, texts binary, places binary")


def _answer(asked: pa.Table) -> pa.Table:
    """For one range of hashes, which seeds of each block an earlier block holds, and where first."""
    asked = asked.sort_by("block")
    hashes = [np.cumsum(unpacked(h, "<u8"), dtype=np.uint64) for h in asked["hashes"].to_pylist()]
    ends = np.cumsum([len(h) for h in hashes])
    rows = np.repeat(asked["block"].to_numpy(), [len(h) for h in hashes]) + np.concatenate([unpacked(t) for t in asked["texts"].to_pylist()])
    places = np.concatenate([unpacked(p) for p in asked["places"].to_pylist()])
    # Blocks are in order and hold a seed once, so its first place in the list is its earliest.
    _, first, each = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    first = first[each]
    known = first != np.arange(len(first))
    out = []
    for block, i, j in zip(asked["block"].to_pylist(), np.append(0, ends), ends):
        if known[i:j].any():
            at = first[i:j][known[i:j]]
            out.append((block, asked["bucket"][0].as_py(), np.packbits(known[i:j]).tobytes(), rows[at].tobytes(), packed(places[at])))
    kinds = {"block": pa.int64(), "bucket": pa.int32(), "known": pa.binary(), "sources": pa.binary(), "places": pa.binary()}
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, kinds.values())], list(kinds))


def matches(block: Block, answers: list[dict], bits: int) -> Iterator[tuple[int, np.ndarray, list[Match]]]:
    """``(row key, word codes, matches)`` of every text of a block that shares seeds with an earlier one."""
    hashes, text, place = block.seeds(bits)
    hashes, first, each = np.unique(hashes, return_index=True, return_inverse=True)
    sources, places = block.rows[text[first]], place[first]
    for a in answers:
        i, j = np.searchsorted(hashes, np.array([a["bucket"], a["bucket"] + 1], np.uint64) << np.uint64(OWN_BITS))
        at = i + np.flatnonzero(np.unpackbits(np.frombuffer(a["known"], np.uint8), count=j - i))
        sources[at], places[at] = np.frombuffer(a["sources"], np.int64), unpacked(a["places"])
    sources, places = sources[each], places[each]
    shared = sources != block.rows[text]
    text, place, sources, places = text[shared], place[shared], sources[shared], places[shared]
    if not len(text):
        return
    starts = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(place) != 1) | (np.diff(sources) != 0) | (np.diff(places) != 1)))
    lengths = np.diff(np.append(starts, len(text))) + SEED_WORDS - 1
    own = defaultdict(list)
    for t, *match in zip(*(c.tolist() for c in (text[starts], place[starts], lengths, sources[starts], places[starts]))):
        own[t].append(Match(*match))
    for t, found in own.items():
        yield int(block.rows[t]), block.codes[block.ends[t - 1] if t else 0:block.ends[t]], found


def chains(found: list[Match]) -> list[list[Match]]:
    """Split the matches of a document and one source into chains that rise in both.

    A chain scores its words, less ``GAP_COST`` for each word skipped on either side.  With the
    cost of a gap split between its ends, the best predecessor is the largest value among
    smaller source places, which a Fenwick tree of maxima holds.
    """
    found = sorted(found, key=lambda m: (m.place, -m.source_place))
    rank = {y: n for n, y in enumerate(sorted({m.source_place for m in found}), 1)}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    score, before = [0.0] * len(found), [-1] * len(found)
    for i, m in enumerate(found):
        at, best = rank[m.source_place] - 1, (float("-inf"), -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gained = best[0] - GAP_COST * (m.place + m.source_place)
        score[i] = m.n + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
        at, value = rank[m.source_place], (score[i] + GAP_COST * (m.place + m.source_place + 2 * (m.n - SEED_WORDS)), i)
        while at < len(tree):
            tree[at] = max(tree[at], value)
            at += at & -at
    out, used = [], set()
    for i in sorted(range(len(found)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(found[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def aligned(a: bytes, b: bytes) -> int:
    """How many words of two stretches match in an alignment."""
    x, y = np.frombuffer(a, np.uint16).tolist(), np.frombuffer(b, np.uint16).tolist()
    last = [0] * (len(y) + 1)
    for word in x:
        row = [0]
        for j, other in enumerate(y):
            row.append(last[j] + 1 if word == other else max(last[j + 1], row[j]))
        last = row
    return last[-1]


def passages(codes: np.ndarray, found: list[Match], min_words: int, at_least: float) -> list[tuple[int, int, int, list[int], list[dict]]]:
    """``(first word, words, equal words, sources, gaps)`` of passages that may be equal enough.

    A gap holds words between matches that are still to be aligned with those of the source.
    """
    by_source = defaultdict(list)
    for m in found:
        by_source[m.source].append(m)
    equal = np.zeros(len(codes), bool)
    pieces, gaps = [], {}
    for source, own in sorted(by_source.items()):
        for chain in chains(own):
            for one, after in zip(chain, chain[1:] + [None]):
                end, source_end = one.place + one.n, one.source_place + one.n
                equal[one.place:end] = True
                pieces.append((one.place, end, source))
                if after is None:
                    continue
                here, there = after.place - end, after.source_place - source_end
                if 0 < here <= LONGEST_GAP and there <= LONGEST_GAP:
                    pieces.append((end, after.place, source))
                    if there > 0:
                        gaps.setdefault(end, {"source": source, "place": source_end, "n": there, "words": codes[end:after.place].tobytes()})
    runs: list[list] = []
    for start, end, source in sorted(pieces):
        if runs and start <= runs[-1][1] + SEED_WORDS:
            runs[-1][1] = max(runs[-1][1], end)
            runs[-1][2].add(source)
        else:
            runs.append([start, end, {source}])
    out = []
    for start, end, sources in runs:
        if end - start < min_words:
            continue
        # Words that a match with another source covers need no alignment.
        open_gaps = [g for at, g in gaps.items() if start <= at < end and not equal[at:at + len(g["words"]) // 2].any()]
        same = int(equal[start:end].sum())
        if same + sum(min(g["n"], len(g["words"]) // 2) for g in open_gaps) >= at_least * (end - start):
            # Next to a match of full length stands a differing word, so one or two such words need no look.
            out.append((start, end - start, same, sorted(sources), [g for g in open_gaps if max(g["n"], len(g["words"]) // 2) > 2]))
    return out


def _with_identity(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Align the open gaps of every passage with the words of their sources."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array([word_codes(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())], ["source", "codes"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [aligned(a, b) for a, b in zip(batch.column("words").to_pylist(), batch.column("source_words").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("first_word"), pa.array(same, pa.int64())], ["_row", "first_word", "same"])

    gaps = runs.select("_row", "first_word", F.inline("gaps"))
    found = gaps.join(texts.mapInArrow(code, "source bigint, codes binary"), "source").select(
        "_row", "first_word", "words", F.expr("substring(codes, 2 * place + 1, 2 * n)").alias("source_words"))
    found = found.mapInArrow(align, "_row bigint, first_word bigint, same bigint").groupBy("_row", "first_word").agg(F.sum("same").alias("more"))
    return runs.drop("gaps").join(found, ["_row", "first_word"], "left").withColumn("identity", (F.col("same") + F.coalesce("more", F.lit(0))) / F.col("n_words"))


def repeated_passages(docs: DataFrame, min_words: int = 50, at_least: float = 0.8) -> DataFrame:
    """``doc_id, first_word, n_words, identity, source_ids`` for every passage that an earlier document holds.

    ``docs`` is a stored table; earlier means earlier stored.  Every passage of ``min_words`` or
    more is reported once for each document but its first, with the documents it was matched to.
    Fewer than ``SEED_WORDS`` equal words beside an edit at either end go unseen, so passages
    shorter by as much are reported as well.  A passage ends where more than ``LONGEST_GAP`` words
    hold no shared seed.  Texts of under ``SEED_WORDS`` words, null ones among them, have no passage.
    """
    spark = docs.sparkSession
    rows = with_row_key(docs.select("doc_id", "text"))
    texts = rows.where("text is not null").select("_row", "text")
    # Ranges of hashes hold about as many seeds at any size.
    n_words = texts.agg(F.sum(F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]+")) + 1)).first()[0] or 0
    bits = (n_words // BUCKET_WORDS).bit_length()
    answers = _asked(texts, bits).groupBy("bucket").applyInArrow(_answer, "block bigint, bucket int, known binary, sources binary, places binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "known", "sources", "places")).alias("answers"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            yield pa.RecordBatch.from_pydict({"block": [int(b.rows[0])], "rows": [b.rows.tobytes()], "ends": [b.ends.tobytes()], "codes": [b.codes.tobytes()]})

    shortest = max(SEED_WORDS, min_words - 2 * (SEED_WORDS - 1))
    gap = pa.struct([("source", pa.int64()), ("place", pa.int64()), ("n", pa.int64()), ("words", pa.binary())])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(gap)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            given = batch.to_pylist()[0]
            block = Block(*(np.frombuffer(given[c], t) for c, t in (("rows", np.int64), ("ends", np.int64), ("codes", np.uint16))))
            out = [(row, *p) for row, codes, found in matches(block, given["answers"] or [], bits) for p in passages(codes, found, shortest, at_least)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 6, kinds)], ["_row", "first_word", "n_words", "same", "sources", "gaps"])

    packs = texts.mapInArrow(pack, "block bigint, rows binary, ends binary, codes binary")
    runs = packs.join(answers, "block", "left").mapInArrow(
        run, "_row bigint, first_word bigint, n_words bigint, same bigint, sources array<bigint>, gaps array<struct<source: bigint, place: bigint, n: bigint, words: binary>>")
    runs = _with_identity(write_new(runs, fresh_dir(spark, "passages")), texts).where(F.col("identity") >= at_least)
    runs = write_new(runs.select("_row", "first_word", "n_words", "identity", "sources"), fresh_dir(spark, "passages"))
    ids = rows.select("_row", "doc_id")
    sources = (runs.select("_row", "first_word", F.explode("sources").alias("_source"))
               .join(ids.select(F.col("_row").alias("_source"), F.col("doc_id").alias("_id")), "_source")
               .groupBy("_row", "first_word").agg(F.sort_array(F.collect_set("_id")).alias("source_ids")))
    return runs.drop("sources").join(sources, ["_row", "first_word"]).join(ids, "_row").select("doc_id", "first_word", "n_words", "identity", "source_ids")
