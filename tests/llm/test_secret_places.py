"""Secrets at any place of a long run of key characters.  All keys and texts are made up for the tests."""

import random
import string

from forumlens.llm import secrets


def test_a_key_is_found_at_the_end_of_a_long_path(spark):
    rng = random.Random(7)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=36)) for _ in range(40)]
    path = "/".join(["files", "reports", "archive", "monthly", "summary", "download"] * 3)
    texts = [f"see {path}/{key} for more" for key in keys] + [f"see {path}/{rng.choice(path.split('/'))} for more" for _ in keys]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_model for r in secrets.find_secrets(rows.where("doc_id >= 40").union(rows.where("doc_id < 3"))).collect()}
    assert sum(found[i] for i in range(40, 80)) == 0
    network = secrets.train([(w, 0) for w in secrets.made_up_plain(200, seed=8)])
    lines = [secrets.in_context(t, 4, len(t) - 9) for t in texts]
    likely = network.probability(lines) >= network.threshold
    assert likely[:40].mean() >= 0.95 and not likely[40:].any()


def test_every_place_of_a_candidate_lies_in_a_window():
    for n in (16, 24, 25, 48, 49, 500):
        text = "before " + "k" * n + " after"
        line = secrets.in_context(text, 7, 7 + n)
        assert (len(line) - secrets.WIDTH) % secrets.STEP == 0
        assert sum(c > 127 for c in line) == n and b" after" in line


def test_candidates_are_judged_alone(spark):
    network = secrets.train([])
    lines = [secrets.in_context(t, 0, len(t)) for t in ("a" * 16, "b1C2" * 40, "word" * 9, "x/" * 1_000)]
    together = network.probability(lines)
    assert [round(float(p), 5) for p in together] == [round(float(network.probability([x])[0]), 5) for x in lines]


def test_empty_tables_and_findings_that_patterns_cover(spark):
    rows = spark.createDataFrame([(1, "password=abcd1234EFGH5678ijkl"), (2, None)], "doc_id long, text string")
    assert secrets.find_secrets(rows.limit(0)).count() == 0
    found = {r.doc_id: r for r in secrets.find_secrets(rows).collect()}
    assert (found[1].spans, found[1].n_model, found[2].spans) == ("assign:0:29", 0, "")
