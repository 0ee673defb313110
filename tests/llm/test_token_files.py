"""Token files give back what the tokenizer made of every text, in order of the ids."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from forumlens.llm import token_files
from forumlens.sources.sinks import fresh_dir

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(WORD_BPE)
BY_WORD = token_files.Encoder(TOKENIZER.to_str(), by_word=True)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 49_000), st.integers(0, 2**64 - 1)), max_size=60), st.integers(0, 90))
def test_coding_is_exact_for_any_ids(some, repeats):
    ids = np.array(some * repeats + [0] * 300 + some, dtype="<u8")
    words, block_starts, wide = token_files.pack(ids)
    assert (token_files.unpack(words, wide) == ids).all()
    for block, start in enumerate(block_starts):
        later = ids[block * token_files.BLOCK:]
        assert (token_files.unpack(words[start:], wide) == later).all()


def test_usual_ids_take_four_to_a_word():
    words, _, wide = token_files.pack(np.full(40_000, 30_000, dtype="<u8"))
    assert len(words) == 10_000 and len(wide) == 0


def test_any_range_of_a_record():
    ids = np.arange(5_000, dtype="<u4")
    record = token_files.Record(np.frombuffer(token_files.record_bytes((0, 0), [5, None], [ids[:10].tobytes(), ids[10:].tobytes()]), "<u8"))
    for first, last in [(0, 0), (0, 5_000), (1023, 1025), (2048, 3072), (4_999, 5_000), (17, 4_000)]:
        assert (record.ids(first, last) == ids[first:last]).all()
    assert record.no_id.tolist() == [False, True] and record.lengths.tolist() == [10, 4_990]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(), st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "é", " ", "\x1c", "\x85", "don't stop 12.5%"])), max_size=8))
def test_words_apart_give_the_ids_of_the_whole_text(parts):
    text = "".join(parts)
    assert np.frombuffer(BY_WORD([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(list("aZé.,;:!?'\"1 <|>\u0301\x02\u00a0"))))
def test_marks_beside_letters_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(BY_WORD([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_mark_follows(monkeypatch):
    encoder, encoded = token_files.Encoder(TOKENIZER.to_str(), by_word=True), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: encoded.extend(words) or encode(words))
    monkeypatch.setattr(encoder, "MOST_REMEMBERED", 1)  # so that only words of the last two calls are known
    for text in ["one one, one. one!", "one, two", "two one"]:
        assert np.frombuffer(encoder([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert sorted(encoded) == ["!", ",", ".", "one", "two"]


def test_marks_stay_where_the_tokenizer_joins_them_to_letters():
    joining = Tokenizer(models.WordLevel({"?": 0, "end": 1, "end.": 2}, unk_token="?"))
    joining.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    found = token_files.Encoder(joining.to_str(), by_word=True)(["the end. end"])
    assert np.frombuffer(found[0], "<u4").tolist() == [0, 2, 1]


def test_files_round_trip(spark):
    texts = ["two words", None, "", "  ", "long " * 90_000, "x" * 5_000, "two words"] + [f"number {i}" for i in range(300)]
    rows = [(None if i == 3 else 1_000 - i if i != 6 else 994, t, "kept out", -1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, start int").repartition(5)
    path = fresh_dir(spark, "tokens")
    token_files.write(table, path, WORD_BPE, end_id=1, by_word=True)
    found = token_files.read(spark, path).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    before = 0
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    by_id = {r[0]: r[1] for r in rows}
    for r in found:
        ids = np.array([*TOKENIZER.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (r.start, r.n_tokens, bytes(r.ids), r.crc) == (before, len(ids), ids.tobytes(), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_an_empty_table(spark):
    path = fresh_dir(spark, "tokens")
    token_files.write(spark.createDataFrame([], "doc_id bigint, text string"), path, WORD_BPE)
    assert token_files.read(spark, path).count() == 0
