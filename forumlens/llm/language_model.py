"""Score documents with prediction by partial matching.

The model is a trie of byte contexts.  A symbol's probability comes from the longest context
seen in training; a symbol new there pays an escape, whose size follows from the number of
distinct symbols of the context, and is looked up one byte shorter, without the symbols the
longer context already offered.

Stored documents are taken in blocks of bounded size.  A block asks for the distinct symbol strings
and words it holds, the trie answers with their code lengths, and the block adds them up per
document.  No task holds the whole trie, however large it grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.text import slices, with_row_key
from forumlens.sources.sinks import fresh_dir, write_new

ORDER = 5
BLOCK_BYTES = 24_000_000
SORTED_AT_ONCE = 4_000_000
# UTF-8 never uses these bytes: one stands before the start of a text, one for its end.
BEFORE, END = 0xFE, 0xFF
SYMBOLS = 256


def normal(text: str | None) -> bytes:
    """UTF-8 with the letters A-Z in lower case."""
    return (text or "").encode().lower()


def words_of(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, and for each the place of its text."""
    found = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    words, places = found.flatten(), pc.list_parent_indices(found)
    full = pc.not_equal(words, "")
    return words.filter(full).view(pa.binary()).dictionary_encode(), places.filter(full).to_numpy()


def strings(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For every symbol, each text's end included, the number made of it and the ``order`` bytes before, and the place of its text."""
    start = bytes([BEFORE] * order)
    symbols = b"".join(part for t in texts for part in (start, t, bytes([END]))) + bytes(8)
    # Eight bytes from every place on, read as one number.
    numbers = np.ndarray(len(symbols) - 8 - order, ">u8", symbols, strides=(1,)).astype(np.uint64) >> np.uint64(8 * (7 - order))
    sizes = [len(t) + 1 + order for t in texts]
    inside = np.frombuffer(symbols, np.uint8)[order:-8] != BEFORE
    return numbers[inside], np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)[order:][inside]


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``_block``: the key of the first row of each run of stored rows that hold about ``block_bytes``.

    A file split is cut into equal runs: a small rest would ask for most strings again.
    """
    rows = with_row_key(docs).withColumn("_split", F.shiftright("_row", 33))
    runs = F.greatest(F.lit(1), F.round(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / block_bytes))
    splits = rows.groupBy("_split").agg(F.ceil(F.count(F.lit(1)) / runs).alias("_length"))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    # One small row per file split, and a broadcast join keeps the stored order.
    return rows.join(F.broadcast(splits), "_split").withColumn("_block", F.col("_row") - place % F.col("_length")).drop("_row", "_split", "_length")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Small batches of rows of one block each, with its key."""
    for batch in slices(batches):
        blocks = batch.column("_block").to_numpy()
        for part in np.split(np.arange(len(blocks)), np.nonzero(np.diff(blocks))[0] + 1):
            if len(part):
                yield int(blocks[part[0]]), batch.slice(int(part[0]), len(part))


def _packed(blocks: DataFrame) -> DataFrame:
    """``_block, ids, trained, texts, size``: neighbouring texts compressed together, each with its end symbol."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _runs(batches):
            texts = b"".join(normal(t) + bytes([END]) for t in rows.column("text").to_pylist())
            ids, trained = (pa.ListArray.from_arrays([0, len(rows)], rows.column(c)) for c in ("doc_id", "_trained"))
            yield pa.RecordBatch.from_arrays([pa.array([block]), ids, trained, pa.array([pa.compress(texts, "zstd", asbytes=True)]), pa.array([len(texts)])],
                                             ["_block", "ids", "trained", "texts", "size"])

    kind = blocks.schema["doc_id"].dataType.simpleString()
    return blocks.select("_block", "doc_id", "_trained", "text").mapInArrow(run, f"_block bigint, ids array<{kind}>, trained array<boolean>, texts binary, size bigint")


def _requests(blocks: DataFrame, order: int) -> DataFrame:
    """``_block, string, word, n``: what each block holds, and how often in training documents."""
    def counted(marked: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct strings and their counts in training texts, which the lowest bit marks."""
        every = np.concatenate(marked)
        every.sort()
        trained = (every & np.uint64(1)).astype(np.int64)
        every >>= np.uint64(1)
        at = _firsts(every)
        return every[at], np.add.reduceat(trained, at)

    def summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        found, n = (np.concatenate(c) for c in zip(*counts))
        by = np.argsort(found, kind="stable")  # fast, as each part is sorted
        found = found[by]
        at = _firsts(found)
        return found[at], np.add.reduceat(n[by], at)

    def merged(block: int, counts: list[tuple[np.ndarray, np.ndarray]], known: list[pa.Table]) -> pa.RecordBatch:
        found, n = summed(counts)
        words = pa.concat_tables(known).group_by("word", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
        columns = [pa.array(np.full(len(found) + len(words), block)),
                   pa.concat_arrays([pa.array(found.astype(np.int64)), pa.nulls(len(words), pa.int64())]),
                   pa.concat_arrays([pa.nulls(len(found), pa.binary()), *words.column("word").chunks]),
                   pa.concat_arrays([pa.array(n), *words.column("n_sum").chunks])]
        return pa.RecordBatch.from_arrays(columns, ["_block", "string", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a block are neighbours, so one block at a time is open.
        at, marked, counts, known = None, [], [], []
        for block, rows in _runs(batches):
            if at is not None and at != block:
                yield merged(at, counts + [counted(marked)] if marked else counts, known)
                marked, counts, known = [], [], []
            at = block
            texts = [normal(t) for t in rows.column("text").to_pylist()]
            trained = rows.column("_trained").to_numpy(zero_copy_only=False)
            found, places = strings(texts, order)
            marked.append(found << np.uint64(1) | trained.astype(np.uint64)[places.astype(np.int64)])
            if sum(map(len, marked)) > SORTED_AT_ONCE:
                counts.append(counted(marked))
                marked = []
            words, places = words_of(texts)
            n = np.bincount(words.indices.to_numpy(), trained[places], len(words.dictionary)).astype(np.int64)
            known.append(pa.table({"word": pa.concat_arrays([words.dictionary, pa.array([b""])]), "n": np.append(n, trained.sum())}))
        if at is not None:
            yield merged(at, counts + [counted(marked)] if marked else counts, known)

    return blocks.select("_block", "_trained", "text").mapInArrow(run, "_block bigint, string bigint, word binary, n bigint")


def _share(n: str, kinds: str, total: Column, after: Column) -> Column:
    """log10 probability of a symbol seen n times in a context, or of an escape and what comes ``after`` it.

    Each kind of symbol gives half a count to the escape.
    """
    escape = F.when(F.col(kinds) > 0, F.log10(F.col(kinds) / (2 * total))).otherwise(0.0)
    return F.when(F.col(n) > 0, F.log10((2 * F.col(n) - 1) / (2 * total))).otherwise(escape + after)


def code_lengths(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``string, value``: log10 probability of a string's last symbol after its first ``order`` bytes.

    ``counts`` has ``string, n``; strings with n = 0 are only asked for.  Shorter contexts follow
    from the counts.  What a longer context offered is taken out of the shorter one's counts.
    """
    def level(k: int) -> DataFrame:
        """Per context of k bytes and symbol: n, and of the context: total and kinds."""
        rows = counts.groupBy(F.col("string").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("string")).agg(F.sum("n").alias("n"))
        context = Window.partitionBy(F.shiftright("string", 8))  # at most 256 rows
        return rows.withColumns({"total": F.sum("n").over(context), "kinds": F.count(F.when(F.col("n") > 0, 1)).over(context)})

    # "after": log10 probability once the next longer context has escaped.
    shorter = level(0).withColumn("after", -F.log10(SYMBOLS - F.col("kinds")))
    for k in range(1, order + 1):
        below = shorter.select(F.col("string").alias("_suffix"), *[F.col(c).alias(f"_{c}") for c in ("n", "total", "kinds", "after")])
        joined = level(k).withColumn("_suffix", F.col("string").bitwiseAND(F.lit((1 << 8 * k) - 1))).join(below, "_suffix")
        offered = F.sum(F.when(F.col("n") > 0, F.col("_n")).otherwise(0)).over(Window.partitionBy(F.shiftright("string", 8)))
        joined = joined.withColumn("_free", F.col("_total") - offered).withColumn("_new", F.col("_kinds") - F.col("kinds"))
        after = F.when(F.col("n") > 0, 0.0).otherwise(_share("_n", "_new", F.col("_free"), F.col("_after")))
        shorter = joined.select("string", "n", "total", "kinds", after.alias("after"))
    return shorter.select("string", _share("n", "kinds", F.col("total"), F.col("after")).alias("value"))


def score(docs: DataFrame, trained, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of a stored table.

    ``trained``: a condition on ``docs``, true for the rows to learn from.  ``score`` is the log10
    probability of the whole text, its end included.  ``base_score`` is that of its tokens under
    smoothed word counts.  A null text counts as empty.
    """
    blocks = _blocks(docs.select("doc_id", "text", F.coalesce(trained, F.lit(False)).alias("_trained")), block_bytes)
    spark = docs.sparkSession
    requests = write_new(_requests(blocks, order), fresh_dir(spark, "language-model"))
    asked, named = requests.where("string is not null"), requests.where("word is not null")
    counts = write_new(asked.groupBy("string").agg(F.sum("n").alias("n")), fresh_dir(spark, "trie"))
    # Six digits of a code length are enough, and shorter numbers make smaller shuffles.
    lengths = code_lengths(counts, order).withColumn("value", F.col("value").cast("float"))
    answers = asked.select("_block", "string").join(lengths, "string").select("_block", "string", F.lit(None).cast("binary").alias("word"), "value", F.lit(None).cast("bigint").alias("n"))
    # Most distinct words occur once in all training texts: a word without an answer is one of these.
    seen = named.select("_block", "word", F.sum("n").over(Window.partitionBy("word")).alias("n")).where("n != 1")
    answers = answers.unionByName(seen.select("_block", F.lit(None).cast("bigint").alias("string"), "word", F.lit(None).cast("float").alias("value"), "n"))

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        is_word = answers.column("word").is_valid()
        words, texts = answers.filter(is_word), answers.filter(pc.invert(is_word))
        known = dict(zip(words.column("word").to_pylist(), words.column("n").to_pylist()))
        found, costs = texts.column("string").to_numpy(), texts.column("value").to_numpy()
        by = np.argsort(found)
        found, costs = found[by], costs[by].astype(float)
        end = known.get(b"", 1)
        rows = []
        for pack, size in zip(docs.column("texts"), docs.column("size").to_pylist()):
            texts = pa.decompress(pack.as_buffer(), size, "zstd", asbytes=True).split(bytes([END]))[:-1]
            own, places = strings(texts, order)
            own = own << np.uint64(8) | places  # a pack has at most 256 texts
            own.sort()
            places = (own & np.uint64(255)).astype(np.int64)
            own >>= np.uint64(8)
            at = _firsts(own)
            cost = np.repeat(costs[np.searchsorted(found, own[at].astype(np.int64))], np.diff(at, append=len(own)))
            words, of = words_of(texts)
            n = np.array([known.get(w, 1) for w in words.dictionary.to_pylist()], float)
            with np.errstate(divide="ignore"):
                parts = [np.ones(len(n)), n > 0, np.log10(n + 1), np.where(n > 0, 1 / n, 0)]
            ends = [1, end > 0, math.log10(end + 1), 1 / end if end else 0]
            which = words.indices.to_numpy()
            rows.append(np.array([np.bincount(of, part[which], len(texts)) + e for part, e in zip(parts, ends)] + [np.bincount(places, cost, len(texts))]))
        return pa.table([pc.list_flatten(docs.column("ids")), pc.list_flatten(docs.column("trained")), *map(pa.array, np.concatenate([np.zeros((5, 0)), *rows], axis=1))],
                        ["doc_id", "_trained", "n_tokens", "n_known", "_logs", "_kinds", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = write_new(_packed(blocks).groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(
        run, f"doc_id {kind}, _trained boolean, n_tokens double, n_known double, _logs double, _kinds double, score double"), fresh_dir(spark, "scores"))
    # A word that training texts hold n times adds 1/n at each place, so one in all.
    total, kinds = scored.where("_trained").agg(F.coalesce(F.sum("n_tokens"), F.lit(0.0)), F.coalesce(F.sum("_kinds"), F.lit(0.0))).first()
    floor = math.log10(total + round(kinds) + 1)
    return scored.select("doc_id", F.col("n_tokens").cast("bigint").alias("n_tokens"), F.col("n_known").cast("bigint").alias("n_known"),
                         F.lit(int(total)).cast("bigint").alias("train_tokens"), (F.col("_logs") - floor * F.col("n_tokens")).alias("base_score"), "score")
