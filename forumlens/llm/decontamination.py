"""Find benchmark items in documents.

A document is read in windows as long as the items, or whole where it is shorter.  Each window and item has a SimHash of its
words.  Items are indexed by four blocks of their fingerprint, with every block value within
three bits: fingerprints within fifteen bits differ by three or fewer in some block, so the
index returns all of them.  Candidates are then verified by the exact similarity of their
weighted five-word shingles.

A window can only be that similar when it shares a shingle with an item, so windows without
one are skipped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.text import slices, with_row_key

WORD = re.compile(r"\w+")
RADIUS, BLOCK_BITS = 15, 16
SHINGLE = 5
SLICE_WORDS = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)
NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // 4 + 1) for bits in combinations(range(BLOCK_BITS), n)], np.int64)


def shingles(codes: np.ndarray, length: int) -> np.ndarray:
    """One number for every run of ``length`` word codes."""
    n = len(codes) - length + 1
    found = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        found = (found ^ codes[i:i + n]) * MIX
        found ^= found >> np.uint64(29)
    return found


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each counted as often as it occurs."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / max(1, (a | b).total())


def _signs(words: list[str]) -> np.ndarray:
    hashes = np.array([xxhash.xxh64_intdigest(w.encode()) for w in words], np.uint64)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1


def _prints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


class Items:
    """A bounded slice of the benchmark, ready for search."""

    def __init__(self, rows: list[tuple[object, str]]):
        self.ids, texts = [i for i, _ in rows], [WORD.findall(t.lower()) for _, t in rows]
        self.codes = {w: n for n, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        self.lengths = np.array([len(t) for t in texts])
        self.spans = np.minimum(self.lengths, SHINGLE)
        self.shingles = [shingles(np.array([self.codes[w] for w in t], np.uint64), k) for t, k in zip(texts, self.spans)]
        self.known = {int(k): np.unique(np.concatenate([s for s, own in zip(self.shingles, self.spans) if own == k])) for k in set(self.spans)}
        self.prints = _prints(np.stack([_signs(t).sum(axis=0) for t in texts]))
        self.index = {}
        for length in set(self.lengths.tolist()):
            members = np.nonzero(self.lengths == length)[0]
            blocks = [defaultdict(list) for _ in range(4)]
            for m in members:
                for b, block in enumerate(blocks):
                    for key in ((int(self.prints[m]) >> (BLOCK_BITS * b) & 0xFFFF) ^ NEAR).tolist():
                        block[key].append(int(m))
            filled = np.zeros((4, 1 << BLOCK_BITS), bool)
            for b, block in enumerate(blocks):
                filled[b, list(block)] = True
            self.index[length] = list(zip(blocks, filled))

    def search(self, text: str, at_least: float) -> list[tuple[int, float, int, int]]:
        """``(item, similarity, first word, words)``: the best window of every item that the text holds."""
        words = WORD.findall(text.lower())
        codes = np.fromiter(map(self.codes.get, words, [0] * len(words)), np.uint64, len(words))
        best: dict[int, tuple[float, int]] = {}
        for k, known in self.known.items():
            runs = shingles(codes, k)
            # Only runs of words that items use can be theirs.
            strange = np.concatenate([[0], np.cumsum(codes == 0)])
            hits = np.nonzero(strange[k:] == strange[:-k])[0]
            hits = hits[known[np.minimum(np.searchsorted(known, runs[hits]), len(known) - 1)] == runs[hits]]
            lengths = set(self.lengths[self.spans == k].tolist())
            longest = max(lengths)
            for near in np.split(hits, np.nonzero(np.diff(hits) > longest)[0] + 1) if len(hits) else []:
                low, high = max(0, int(near[0]) - longest), min(len(words), int(near[-1]) + k + longest)
                votes = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(_signs(words[low:high]), axis=0, dtype=np.int32)])
                for length in lengths:
                    # A text shorter than the item is one window, unless it is too short to be that similar.
                    width = min(length, high - low)
                    if width - k + 1 >= at_least * (length - k + 1):
                        self._match(_prints(votes[width:] - votes[:-width]), low, length, k, runs, at_least, best)
        return [(item, score, first, min(int(self.lengths[item]), len(words) - first)) for item, (score, first) in best.items()]

    def _match(self, prints, low, length, k, runs, at_least, best) -> None:
        for b, (block, filled) in enumerate(self.index[length]):
            keys = (prints >> np.uint64(BLOCK_BITS * b)) & np.uint64(0xFFFF)
            for at in np.nonzero(filled[keys])[0].tolist():
                for item in block[int(keys[at])]:
                    if (int(prints[at]) ^ int(self.prints[item])).bit_count() <= RADIUS:
                        first = low + at
                        score = similarity(runs[first:first + length - k + 1], self.shingles[item])
                        if score >= at_least and (score, -first) > (best.get(item, (0, 0))[0], -best.get(item, (0, 0))[1]):
                            best[item] = (score, first)


def _item_slices(benchmark: DataFrame) -> Iterator[Items]:
    rows = benchmark.select("item_id", "text").where(F.col("text").rlike(r"(?U)\w")).toLocalIterator()
    held, size = [], 0
    for row in rows:
        if not WORD.search(row["text"]):  # a few characters are words to Spark only
            continue
        held.append((row["item_id"], row["text"]))
        size += 1 + row["text"].count(" ")
        if size >= SLICE_WORDS:
            yield Items(held)
            held, size = [], 0
    if held:
        yield Items(held)


def find_leaks(docs: DataFrame, benchmark: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``_row, doc_id, item_id, similarity, first_word, n_words``: a row for each item that a document holds.

    ``docs`` is a stored table.  Null and empty texts hold nothing, and items without a word are
    in no document.  A benchmark too large for one task's memory is searched for in slices of
    ``SLICE_WORDS`` words, each in its own pass over the documents.
    """
    rows = with_row_key(docs.select("doc_id", "text")).where("text is not null")
    kinds = {c: df.schema[c].dataType.simpleString() for c, df in (("doc_id", docs), ("item_id", benchmark))}
    schema = f"_row bigint, doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, similarity double, first_word bigint, n_words bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _item_slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in slices(batches):
                hits = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist()) for hit in items.search(text, at_least)]
                at = pa.array([h[0] for h in hits], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_row").take(at), batch.column("doc_id").take(at), pa.array([items.ids[h[1]] for h in hits], pa.int64() if kinds["item_id"] == "bigint" else None),
                     pa.array([h[2] for h in hits], pa.float64()), pa.array([h[3] for h in hits], pa.int64()), pa.array([h[4] for h in hits], pa.int64())],
                    ["_row", "doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, at_least: float = 0.8) -> DataFrame:
    """The rows of the stored table ``docs`` that hold no benchmark item."""
    packed = with_row_key(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")))
    return packed.join(find_leaks(docs, benchmark, at_least).select("_row").distinct(), "_row", "left_anti").select("_doc.*")
