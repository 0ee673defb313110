"""Passages do not depend on the order of their matches, and edited ones are found."""

import random

import numpy as np

from forumlens.llm import passages
from forumlens.sources.sinks import fresh_dir, write_new


def test_passages_are_the_same_in_any_order_of_matches():
    rng = random.Random(6)
    codes = np.arange(600, dtype=np.uint16)
    matches = [passages.Match(9 * i, 8, rng.randrange(3), 9 * rng.randrange(60)) for i in range(60)]
    want = passages.passages(codes, matches, 20, 0.5)
    assert want
    for _ in range(20):
        assert passages.passages(codes, rng.sample(matches, len(matches)), 20, 0.5) == want


def test_passages_with_one_word_in_ten_changed_are_found(spark):
    rng = random.Random(9)

    def prose(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    firsts, copies = [], []
    for i in range(300):
        shared = prose(60)
        edited = [f"new{i}" if at % 10 == i % 10 else w for at, w in enumerate(shared)]
        firsts.append((i, " ".join(prose(40) + shared + prose(40))))
        copies.append((1000 + i, " ".join(prose(30) + edited + prose(50))))
    docs = firsts + copies + [(5000 + i, " ".join(prose(200))) for i in range(50)] + [(None, None), (1, ""), (2, "x " * 3000)]
    table = write_new(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1), fresh_dir(spark, "test"))
    found = {r.doc_id: r for r in passages.repeated_passages(table).collect()}
    assert set(found) <= {i for i, _ in copies} and len(found) >= 0.9 * len(copies)
    assert all(r.source_ids == [i - 1000] and 0.88 <= r.identity <= 0.94 for i, r in found.items())
    assert passages.repeated_passages(table.where("doc_id > 9999")).count() == 0


def test_matches_reach_across_blocks_and_ranges_of_hashes(spark, monkeypatch):
    rng = random.Random(3)
    shared = " ".join(f"s{rng.randrange(900)}" for _ in range(70))
    docs = [(i, " ".join(f"w{rng.randrange(9000)}" for _ in range(100)) + (f" {shared}" if i % 7 == 3 else "")) for i in range(100)]
    table = write_new(spark.createDataFrame(docs, "doc_id bigint, text string").repartitionByRange(4, "doc_id"), fresh_dir(spark, "test"))
    want = sorted(map(tuple, passages.repeated_passages(table).collect()))
    assert len(want) == 13 and all(w[0] % 7 == 3 for w in want)
    monkeypatch.setattr(passages, "BUCKET_WORDS", 500)
    assert sorted(map(tuple, passages.repeated_passages(table).collect())) == want
