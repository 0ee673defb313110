"""Operators that compare texts with each other, on made-up rows with nulls, repeats and ties."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from forumlens.llm import decontamination, line_dedup, mixing, passages, simhash
from forumlens.sources.sinks import fresh_dir, write_new

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def stored(spark, texts, sources=None):
    rows = [(i, t, (sources or ["s"])[i % len(sources or "s")], "x") for i, t in enumerate(texts)]
    return write_new(spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_removed string").coalesce(1), fresh_dir(spark, "test"))


def test_line_dedup_keeps_first_copies_only(spark):
    long_a, long_b = "a line of more than twenty characters", "another line of more than twenty"
    texts = [f"{long_a}\nown one\nab\ncd", None, f"own two\n{long_a}", f"{long_a}\n{long_b}", f"x\n{long_b}\nab\ncd", "", long_a, "\n".join(["same text here"] * 9)]
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(stored(spark, texts)).collect()}
    assert [found[i].text for i in range(8)] == [texts[0], None, "own two", long_b, "x\nab\ncd", "", "", "same text here\nsame text here"[:14]]
    assert found[6].n_removed == 1 and line_dedup.without_repeated_lines(stored(spark, ["only"])).first().text == "only"


def test_line_dedup_deletes_whole_runs(spark):
    rng = random.Random(4)
    lines = ["a", "bc", "def", "ghijk", "a line of 20 letters", "eleven char", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(60)]
    kept = [[x for x in t.split("\n") if x] for t in texts]
    gone, seen = [set() for _ in texts], set()
    for i, own in enumerate(kept):
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(own[start:end])
                if sum(map(len, run)) >= 20 and run in seen:
                    gone[i].update(range(start, end))
            seen.update(tuple(own[start:end]) for end in range(start + 1, len(own) + 1))
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(stored(spark, texts)).collect()}
    for i, own in enumerate(kept):
        assert [x for x in found[i].text.split("\n") if x] == [x for k, x in enumerate(own) if k not in gone[i]], texts[i]
        assert found[i].n_removed == len(gone[i])


def test_texts_without_a_word_left_go(spark):
    text = "a line of more than twenty characters\n\n\nshort end"
    left = corpus_pipeline.line_dedup_stage(spark, stored(spark, [text, text, " ", None]), "")
    assert {r.doc_id for r in left.collect()} == {0, 2, 3}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(5)
    base = prose(rng, 400)
    texts = [None, "", "one", "ONE", base, base] + [base.replace(w, "zz", 1) for w in WORDS[:20]] + [prose(rng, 60) for _ in range(40)]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(stored(spark, texts)).collect()}
    prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints.tolist()
    label = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            label[i] = min(label[j] for j in np.nonzero(np.bitwise_count(prints ^ p) <= 3)[0])
    assert [found[i].component_id for i in range(len(texts))] == label
    assert simhash.one_per_group(stored(spark, texts)).count() == len(set(label))


def test_leaks_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (14, 37, 37, 60)] + ["two words", None, "!"]
    edited = items[3].split()
    edited[2] = "changed"
    texts = [f"{prose(rng, 50)} {items[i].upper()}, {prose(rng, 300)}" for i in range(3)] + [prose(rng, 900), None, "", " ".join(edited), "xx two words yy"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(stored(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (6, 3), (7, 4)}
    assert decontamination.without_leaks(stored(spark, texts), benchmark).count() == 3
    assert decontamination.find_leaks(stored(spark, texts), benchmark.limit(0)).count() == 0


def test_repeated_passages_also_with_edits(spark):
    rng = random.Random(7)
    shared = prose(rng, 80)
    edited = shared.split()
    edited[40] = "changed"
    texts = [prose(rng, 100) + " " + shared, prose(rng, 200), None, "", "few words", f"{prose(rng, 70)} {shared} {prose(rng, 30)}", f"{prose(rng, 20)} {' '.join(edited)}"]
    found = passages.repeated_passages(stored(spark, texts)).collect()
    assert {r.doc_id for r in found} == {5, 6} and all(r.source_ids == [0] for r in found)
    exact = next(r for r in found if r.doc_id == 5)
    assert 70 <= exact.first_word < 84 and 142 < exact.first_word + exact.n_words <= 150


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(400)] + [None, "", "  "]
    table = stored(spark, texts, ["b", "a", None, "c"])
    mix = mixing.Mix(table)
    rows = mix.taken().collect()
    total = sum(r.size for r in rows)
    assert len(rows) == len(texts) and all(r.taken <= 3 * r.size for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for size, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source_size == size) - target) < 0.02 * target
    assert sorted(map(tuple, mixing.Mix(table).taken().collect())) == sorted(map(tuple, rows))
    words = mix.texts(table).agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r.taken for r in rows)
    assert mixing.Mix(table.limit(0)).taken().count() == 0
