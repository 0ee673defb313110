"""Token ids of documents in compact binary files, and back.

Ids are coded with Simple-8b: a selector in the top four bits of each 64-bit word says how many ids
share the other 60 bits.  Every file is a series of records of whole documents.  A record is
a series of little-endian 64-bit words:

    partition, number in the partition, documents, ids, coded words, wide ids   (header)
    id of each document; length of each document, with the top bit set where its id is null
    first coded word of each block of ``BLOCK`` ids                             (to decode from any block on)
    wide ids, then coded words, then the eight bytes ``SIMPLE8B``

Records sort by (partition, number) into the order of the document ids.  Spark writes and reads the
files, so they can lie in any store it reaches, and a failed or repeated task leaves no half-written one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.text import slices
from forumlens.sources.sinks import fresh_dir, write_new

END_OF_RECORD = "SIMPLE8B"
BLOCK = 1024
RECORD_IDS = 1 << 16
RECORDS_PER_FILE = 128
# By selector: ids in a word, and bits for each.  Selector 0 is the escape: the word holds the place of one id among the wide ones.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
NULL_ID = np.uint64(1 << 63)
HEADER = 6
LETTER_AND_MARK = "([A-Za-z])([.,;:!?])"


def _places(starts: np.ndarray, count: int) -> np.ndarray:
    return starts[:, None] + np.arange(count)


def _shifts(selector: int) -> np.ndarray:
    return (np.arange(COUNTS[selector]) * BITS[selector]).astype("<u8")


def _runs(true: np.ndarray, count: int) -> np.ndarray:
    """Whether ``count`` values in a row are true, from each place on that has as many."""
    size = 1
    while size < count:
        step = min(size, count - size)
        true, size = true[:-step] & true[step:], size + step
    return true


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code unsigned 64-bit ids as ``(words, first word of each block, wide ids)``.

    A word takes as many ids as fit and never reaches into the next block.
    """
    n = len(ids)
    room = BLOCK - np.arange(n, dtype=np.int32) % BLOCK
    chosen = np.zeros(n, dtype=np.uint8)
    for selector in range(15, 0, -1):  # from few ids to many, so the fullest word that fits stays
        narrow = ids < np.uint64(1 << int(BITS[selector]))
        if not narrow.any():
            break
        fits = _runs(narrow, COUNTS[selector])
        chosen[:len(fits)][fits & (room[:len(fits)] >= COUNTS[selector])] = selector
    steps, starts, place = COUNTS[chosen].tolist(), [], 0
    while place < n:
        starts.append(place)
        place += steps[place]
    starts = np.array(starts, dtype=np.int64)
    selectors = chosen[starts]
    words = np.zeros(len(starts), dtype="<u8")
    for selector in np.unique(selectors):
        mine = selectors == selector
        if selector == 0:
            words[mine] = np.arange(mine.sum())
        else:
            group = ids[_places(starts[mine], COUNTS[selector])]
            words[mine] = np.bitwise_or.reduce(group << _shifts(selector), axis=1)
    return words | selectors.astype("<u8") << np.uint64(60), np.searchsorted(starts, np.arange(0, n, BLOCK)), ids[starts[selectors == 0]]


def unpack(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ids of any run of coded words, all words of one selector at a time."""
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    ends = np.cumsum(COUNTS[selectors])
    starts = ends - COUNTS[selectors]
    ids = np.empty(ends[-1] if len(ends) else 0, dtype="<u8")
    payload = words & np.uint64((1 << 60) - 1)
    for selector in np.unique(selectors):
        mine = selectors == selector
        if selector == 0:
            ids[starts[mine]] = wide[payload[mine].astype(np.int64)]
        else:
            mask = np.uint64((1 << int(BITS[selector])) - 1)
            ids[_places(starts[mine], COUNTS[selector])] = (payload[mine][:, None] >> _shifts(selector)) & mask
    return ids


class Record:
    """One record, as views on the words of a file from ``start`` on."""

    def __init__(self, file: np.ndarray, start: int = 0):
        self.order = tuple(int(x) for x in file[start:start + 2])
        docs, self.n_ids, words, wide = (int(x) for x in file[start + 2:start + HEADER])
        parts = np.cumsum([start + HEADER, docs, docs, -(-self.n_ids // BLOCK), wide, words])
        self.doc_ids, lengths, self.block_starts, self.wide, self.words = (file[a:b] for a, b in zip(parts, parts[1:]))
        self.no_id = lengths >= NULL_ID
        self.lengths = (lengths & ~NULL_ID).astype(np.int64)
        self.end = int(parts[-1]) + 1  # after the mark that ends a record

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive) of the record; only their blocks are decoded."""
        if first >= last:
            return np.empty(0, dtype="<u8")
        block, after = first // BLOCK, -(-last // BLOCK)
        stop = int(self.block_starts[after]) if after < len(self.block_starts) else len(self.words)
        return unpack(self.words[int(self.block_starts[block]):stop], self.wide)[first - block * BLOCK:last - block * BLOCK]


def records(content: bytes) -> Iterator[Record]:
    file, start = np.frombuffer(content, dtype="<u8"), 0
    while start < len(file):
        record = Record(file, start)
        yield record
        start = record.end


def record_bytes(order: tuple[int, int], doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """One record, without its end mark, of documents given as little-endian 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), dtype="<u4").astype("<u8")
    words, block_starts, wide = pack(ids)
    lengths = np.array([len(d) // 4 for d in documents], dtype="<u8")
    lengths[[i is None for i in doc_ids]] |= NULL_ID
    header = np.array([*order, len(documents), len(ids), len(words), len(wide)], dtype="<u8")
    numbers = np.array([i or 0 for i in doc_ids], dtype="<i8")
    return b"".join(part.tobytes() for part in (header, numbers, lengths, block_starts.astype("<u8"), wide, words))


class Encoder:
    """Encode texts with a tokenizer of the tokenizers library, given as JSON.

    With ``by_word``, texts are cut at ASCII white space and each different word is encoded once,
    which gives the same ids where the tokenizer drops white space and merges nothing across it.
    Marks like a comma are words of their own where the tokenizer keeps them apart from letters.
    """

    MOST_REMEMBERED = 90_000_000  # about the bytes of the words met lately, and of those met before them
    TOGETHER = 64

    def __init__(self, tokenizer: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self._tokenizer, self._by_word = Tokenizer.from_str(tokenizer), by_word
        self._marks_apart = by_word and self._keeps_marks_apart()
        self._lately: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._size = 0

    def _keeps_marks_apart(self) -> bool:
        before = self._tokenizer.pre_tokenizer
        pieces = [piece for piece, _ in before.pre_tokenize_str("a.b,c;d:e!f?")] if before else []
        added = self._tokenizer.get_added_tokens_decoder().values()
        return len(pieces) == 12 and not any(re.search(LETTER_AND_MARK, token.content) for token in added)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Some are encoded together, which is faster, and told apart by where they start."""
        groups, ids_of = [words[i:i + self.TOGETHER] for i in range(0, len(words), self.TOGETHER)], []
        for group, found in zip(groups, self._tokenizer.encode_batch(list(map(" ".join, groups)), add_special_tokens=False)):
            starts = np.cumsum([0, *[len(word) + 1 for word in group]])
            stops = (4 * np.searchsorted([start for start, _ in found.offsets], starts)).tolist()
            ids = np.array(found.ids, dtype="<u4").tobytes()
            ids_of += [ids[start:stop] for start, stop in zip(stops, stops[1:])]
        return ids_of

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of different words, from memory where they were met lately."""
        if self._size > self.MOST_REMEMBERED:
            self._before, self._lately, self._size = self._lately, {}, 0
        missing = [word for word in words if word not in self._lately]
        new = [word for word in missing if word not in self._before]
        self._lately.update((word, self._before[word]) for word in missing if word in self._before)
        for start in range(0, len(new), 256):
            some = new[start:start + (256)]
            self._lately.update(zip(some, self._encode_words(some)))
        self._size += sum(map(len, missing)) + 150 * len(missing)
        return [self._lately[word] for word in words]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self._by_word:
            return self._encode(texts)
        spaced = pa.array(texts, pa.string())
        if self._marks_apart:
            spaced = pc.replace_substring_regex(spaced, LETTER_AND_MARK, r"\1 \2")
        cut = pc.ascii_split_whitespace(spaced)
        places = cut.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(places.dictionary.to_pylist()), pa.binary()).take(places.indices)
        return pc.binary_join(pa.ListArray.from_arrays(cut.offsets, ids), b"").to_pylist()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, by_word: bool) -> Encoder:
    """Kept by each Python worker, so that later tasks find the words of earlier ones."""
    return Encoder(tokenizer, by_word)


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None, by_word: bool = False) -> None:
    """Write the token ids of every whole text to a new folder, in ascending order of ``doc_id``.

    ``end_id`` is added after each document.  Null texts count as empty; null ids come first; documents
    with the same id follow each other in an order that depends on their texts only.  Other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, number = _encoder(tokenizer, by_word), TaskContext.get().partitionId(), 0
        doc_ids, documents, size = [], [], 0
        for batch in slices(batches, 1024):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                documents.append(ids + end)
                size += len(documents[-1])
                if size >= 4 * RECORD_IDS:
                    yield pa.RecordBatch.from_pydict({"record": [record_bytes((partition, number), doc_ids, documents)]})
                    doc_ids, documents, size, number = [], [], 0, number + 1
        if documents:
            yield pa.RecordBatch.from_pydict({"record": [record_bytes((partition, number), doc_ids, documents)]})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("text")]
    coded = texts.repartitionByRange(*order[:2]).sortWithinPartitions(*order).mapInArrow(encode, "record binary")
    # The text writer stores the bytes of a string as they are.
    (coded.select(F.col("record").cast("string")).write.mode("errorifexists")
     .option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        found = list(records(batch.column("content")[0].as_buffer()))
        if found:
            yield pa.RecordBatch.from_pylist([{"_path": batch.column("path")[0].as_py(), "_partition": found[0].order[0],
                                               "_number": found[0].order[1], "_ids": sum(r.n_ids for r in found)}])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        path, before = batch.column("path")[0].as_py(), 0
        for record in records(batch.column("content")[0].as_buffer()):
            ids = record.ids(0, record.n_ids).astype("<u4").tobytes()
            ends = np.cumsum(record.lengths)
            starts = ends - record.lengths
            yield pa.RecordBatch.from_pydict({
                "_path": pa.array([path] * len(ends), pa.string()),
                "doc_id": pa.array(record.doc_ids.astype("<i8"), mask=record.no_id),
                "_start": pa.array(before + starts), "n_tokens": pa.array(record.lengths),
                "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})
            before += record.n_ids


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    sizes = files.mapInArrow(_file_sizes, "_path string, _partition bigint, _number bigint, _ids bigint")
    # Stored, so that Spark knows its size and joins it without moving any ids where it is small.
    sizes = write_new(sizes, fresh_dir(spark, "token-file-sizes"))
    earlier = Window.orderBy("_partition", "_number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = sizes.select("_path", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_offset"))
    found = files.mapInArrow(_documents, "_path string, doc_id bigint, _start bigint, n_tokens bigint, ids binary")
    return found.join(offsets, "_path").select("doc_id", (F.col("_offset") + F.col("_start")).alias("start"), "n_tokens", "ids")
