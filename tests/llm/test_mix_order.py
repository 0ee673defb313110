"""Every stretch of a mix is close to the target weights, and blocks of a source are of one length."""

from forumlens.llm import mixing
from forumlens.sources.sinks import fresh_dir, write_new


def test_every_stretch_of_a_mix_has_the_shares_of_the_whole(spark):
    rows = [(i, "abc"[i % 3], "w " * (50 + i % 41)) for i in range(900)]
    mix = mixing.Mix(write_new(spark.createDataFrame(rows, "doc_id bigint, source string, text string").coalesce(2), fresh_dir(spark, "test")))
    slots = mix.pieces.join(mix.sizes.select("_row", "source", "target"), "_row").groupBy("slot", "source", "target").sum("n_words").orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(len(slots)))
    for source in "abc":
        lengths = {r["sum(n_words)"] for r in slots if r.source == source}
        assert max(lengths) - min(lengths) <= 1
        wanted = next(r.target for r in slots if r.source == source) / sum({r.source: r.target for r in slots}.values())
        for start in range(0, len(slots) - 100, 37):
            assert abs(sum(r.source == source for r in slots[start:start + 100]) - 100 * wanted) <= 4
