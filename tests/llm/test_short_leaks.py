"""Benchmark items are also found in texts that hold a little less than the item."""

import random

from forumlens.llm.decontamination import Items


def test_a_text_shorter_than_the_item_is_compared_whole():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    item = rng.sample(words, 50)
    items = Items([(1, " ".join(item)), (2, "w1 w2 w3"), (3, " ".join(rng.sample(words, 20)))])
    assert items.search(" ".join(item[:-2]), 0.8) == [(0, 44 / 46, 0, 48)]
    assert items.search(" ".join(item[3:]), 0.8) == [(0, 43 / 46, 0, 47)]
    assert items.search(" ".join(item[:30]), 0.8) == [] and items.search("w1 w2", 0.8) == []
