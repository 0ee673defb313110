"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Each document gets counts of words, symbols, repeated lines and repeated word
windows.  Per language and source, mergeable quantile sketches of the derived
rates give the usual range of each rate; a document far outside the range of its
own group is rejected.  Sources with few documents borrow the merged sketch of
their language, and languages with few documents that of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.text import NOT_SPACE, words

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
# For each rate the smallest spread between quartiles that counts as real.  Where
# nearly all documents share one value (no symbols, no repeats) the measured spread
# is zero, and any other value would look extreme.
SPREADS = {"symbol_rate": 0.01, "word_length": 0.6}
# Most documents repeat nothing, so quartiles say nothing about these rates.  Their limit is the
# value that one document in a hundred exceeds, but never under the one given here.
TAILS = {"dup_line_rate": 0.05, "repeat_rate": 0.05}
RATES = [*SPREADS, *TAILS]
SKETCH_SIZE = 1600  # ranks are right to about a fifth of a hundredth


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``COUNTS`` to the rows of ``docs``.

    A null or empty text counts as no words.  ``n_dup_lines`` counts lines equal to an
    earlier line, blank lines aside, and ``n_lines`` all but blank ones.  ``n_repeat_words`` counts the words inside any
    five-word window that the text holds twice or more, the first one included.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    hashes = docs.withColumns({
        "_lines": F.filter(F.split(source, "\n"), lambda line: line.rlike(NOT_SPACE)),
        "_words": words(text),
        "n_symbols": F.regexp_count(source, F.lit(r"[#*$%&|<>]")).cast("bigint"),
    }).withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")

    def joined(left: str, right: str, shift: int) -> Column:
        """Hash every item of ``left`` with the item of ``right`` that stands ``shift`` places later."""
        n = F.greatest(F.size(right) - shift, F.lit(0))
        return F.zip_with(F.slice(left, 1, n), F.slice(right, shift + 1, n), lambda x, y: F.xxhash64(x, y))

    # A window of five words is two pairs and a word.
    windows = (hashes.withColumn("_pairs", joined("_hashes", "_hashes", 1))
               .withColumn("_fours", joined("_pairs", "_pairs", 2))
               .withColumn("_windows", joined("_fours", "_hashes", WINDOW - 1)))
    # Most texts repeat no window; only the others are sorted to find which ones do.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def twin(entry: Column, i: Column) -> Column:
        before, after = F.get("_sorted", i - 1)["h"], F.get("_sorted", i + 1)["h"]
        return F.coalesce(entry["h"] == before, F.lit(False)) | F.coalesce(entry["h"] == after, F.lit(False))

    starts = ordered.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", twin), lambda e: e["i"])))
    # Overlapping windows share words: each start adds the words up to the next start, five at most.
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return (starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
            .drop("_hashes", "_pairs", "_fours", "_windows", "_sorted", "_starts"))


def _rates() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {"symbol_rate": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "dup_line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_rate": F.col("n_repeat_words") / n,
            "word_length": F.col("word_chars") / n}


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def usual_ranges(counted: DataFrame, full_weight: int = 200, reach: float = 4.0) -> DataFrame:
    """``lang, source`` and ``<rate>_low``, ``<rate>_high`` for every group of documents.

    The range reaches ``reach`` spreads beyond the quartiles, or up to the top hundredth for rates
    of repeats.  A group of n documents has weight n / (n + ``full_weight``) in its own quantiles; the rest comes
    from its language, which leans on the whole corpus in the same way.  So limits change smoothly with
    size.  Documents that fail the fixed rules do not count.  Null languages and sources are groups of their own.
    """
    sketches = (counted.where(~_base_failed()).select("lang", "source", *[c.alias(n) for n, c in _rates().items()])
                .groupBy("lang", "source")
                .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(n, SKETCH_SIZE).alias(n) for n in RATES]))
    wanted = [(rate, percent) for rates, percents in ((SPREADS, (25, 75)), (TAILS, (99,))) for rate in rates for percent in percents]

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in RATES])

    def quantiles(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, "n", *[F.kll_sketch_get_quantile_double(rate, F.lit(percent / 100)).alias(f"{rate}_{percent}") for rate, percent in wanted])

    def leaning(df: DataFrame, above: DataFrame, keys: list[str], on: Column | None) -> DataFrame:
        above = above.select([F.col(c).alias(f"_above_{c}") for c in above.columns])
        joined = df.join(above, on) if on is not None else df.join(F.broadcast(above))
        weight = F.col("n") / (F.col("n") + full_weight)
        return joined.select(*keys, "n", *[(weight * F.col(q) + (1 - weight) * F.col(f"_above_{q}")).alias(q)
                                           for q in (f"{rate}_{percent}" for rate, percent in wanted)])

    # The quantiles of the whole corpus are one row.
    languages = leaning(quantiles(merged("lang"), "lang"), quantiles(merged()), ["lang"], None)
    groups = leaning(quantiles(sketches, "lang", "source"), languages, ["lang", "source"], F.col("lang").eqNullSafe(F.col("_above_lang")))
    limits = []
    for rate, least in SPREADS.items():
        low, high = F.col(f"{rate}_25"), F.col(f"{rate}_75")
        spread = F.greatest(high - low, F.lit(least))
        limits += [(low - reach * spread).alias(f"{rate}_low"), (high + reach * spread).alias(f"{rate}_high")]
    for rate, least in TAILS.items():
        limits += [F.lit(0.0).alias(f"{rate}_low"), F.greatest(f"{rate}_99", F.lit(least)).alias(f"{rate}_high")]
    return groups.select("lang", "source", *limits)


def judge(counted: DataFrame, full_weight: int = 200, reach: float = 4.0) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that carry ``COUNTS``, ``lang`` and ``source``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated windows.
    ``kept``: not so, and every rate within the usual range of the document's group.
    ``counted`` is read twice, so pass a written table.
    """
    ranges = usual_ranges(counted, full_weight, reach).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(ranges, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for rate, value in _rates().items():
        usual = usual & F.coalesce(value.between(F.col(f"{rate}_low"), F.col(f"{rate}_high")), F.lit(True))
    return joined.withColumn("base_failed", _base_failed()).withColumn("kept", ~_base_failed() & usual).drop(*ranges.columns)
