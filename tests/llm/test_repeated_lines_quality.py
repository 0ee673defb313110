"""Whether repeated lines are too many depends on the document's own source."""

from forumlens.llm import quality


def test_repeated_lines_are_judged_by_source(spark):
    def text(i, menu):
        return "\n".join(" ".join(f"w{i}x{k}x{j}" for j in range(10)) + menu for k in range(10))

    rows = [(i, text(i, ""), "en", "plain") for i in range(250)] + [(999, text(999, "\nmenu"), "en", "plain")]
    rows += [(1000 + i, text(i, "\nmenu"), "en", "lists") for i in range(250)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    judged = quality.judge(quality.with_counts(table))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {999}
    assert judged.where("base_failed").count() == 0
