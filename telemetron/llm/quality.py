"""Quality rules with thresholds that follow each language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.expressions import let
from telemetron.llm.staging import stage

SYMBOLS = "#*$%&|<>"
#: Rates that get adaptive limits: their expression and the least distance that a limit keeps from the median.
RATES = {
    "word_length": ("word_chars / n_words", 2.0),
    "symbols": ("n_symbols / n_words", 0.1),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
#: Rates that are zero in most texts: their limits also keep this many times the distance of the 95th percentile.
TAILS = {"repeated_words": 3.0}


def text_counts(text: Column) -> Column:
    """Struct of counts over one text; null counts as empty.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    3-word windows that occur at least twice in the text.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
        F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, "")))
        .otherwise(0).cast("long").alias("n_symbols"),
        F.size(x["lines"]).cast("long").alias("n_lines"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(x["words"]).cast("long").alias("n_repeat_words"),
    ))


def _repeated_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur twice or more; a 64-bit hash tells windows apart."""
    starts = F.sequence(F.lit(1), F.size(words) - 2)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)))

    def covered(hashes):
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda p: F.filter(
            p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])))
        return let(F.sort_array(F.transform(repeated, lambda x: x["i"])), _union_of_windows)

    counted = let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)))
    return F.when(F.size(words) < 3, 0).otherwise(counted)


def _union_of_windows(starts: Column) -> Column:
    """How many places windows of 3 at the sorted ``starts`` cover together."""
    gaps = F.transform(starts, lambda s, i: F.coalesce(F.least(F.lit(3), F.get(starts, i + 1) - s), F.lit(3)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def quality_verdicts(docs: DataFrame, carry: Sequence[str] = ("doc_id",), min_words: int = 50,
                     max_repeated: float = 0.5, spread: float = 6.0, least_rows: int = 200) -> DataFrame:
    """Judge every document by fixed base rules and by limits that adapt to its language and source.

    ``docs`` needs ``text``, ``lang`` and ``source``; ``carry`` names the input
    columns to return in the struct ``doc``.  Beside it come the counts of
    :func:`text_counts`, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeated`` of them in repeated windows) and ``kept``.

    Documents that pass the base rules feed one quantile sketch per rate,
    language and source.  A document is kept if each rate lies within
    ``spread`` interquartile ranges of its group's median; the limit is never
    closer than the distance given in ``RATES``, nor than that of ``TAILS``.  Sketches merge, so groups of
    fewer than ``least_rows`` documents use the merged sketch of their
    language, and languages of fewer rows that of the whole corpus.

    Null texts count as empty and fail the base rules.  Null languages and
    sources are groups of their own.  Repeated rows are judged alike.
    """
    counts = text_counts(F.col("text"))
    judged = stage(docs.select(
        F.struct(*carry).alias("doc"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"), counts.alias("counts"),
    ).select("*", "counts.*").drop("counts").withColumn("base_failed", (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") > max_repeated * F.col("n_words"))), "quality")
    limits = stage(_limits(judged.where("not base_failed"), spread, least_rows), "limits")
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    same_group = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    within = F.lit(True)
    for name, (rate, _) in RATES.items():
        within &= F.expr(rate).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    kept = F.when(F.col("base_failed"), False).otherwise(within)
    return judged.join(limits, same_group, "left").select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"))


def _limits(passed: DataFrame, spread: float, least_rows: int) -> DataFrame:
    """Lowest and highest accepted rates for every language and source."""
    sketches = stage(passed.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(F.expr(rate)).alias(name)
                                      for name, (rate, _) in RATES.items())), "sketches")
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(name).alias(name) for name in RATES)]
    levels = [sketches, sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)]
    own, by_lang, overall = (
        level.select(*(c for c in ("lang", "source") if c in level.columns), F.struct("rows", *RATES).alias(f"s{i}"))
        for i, level in enumerate(levels))
    by_lang = by_lang.withColumnRenamed("lang", "of_lang")
    chosen = own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(overall)).select(
        "lang", "source", F.when(F.col("s0.rows") >= least_rows, F.col("s0"))
        .when(F.col("s1.rows") >= least_rows, F.col("s1")).otherwise(F.col("s2")).alias("s"))
    columns = []
    for name, (_, least) in RATES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(f"s.{name}"), F.lit(q)) for q in (0.25, 0.5, 0.75))
        tail = F.kll_sketch_get_quantile_double(F.col(f"s.{name}"), F.lit(0.95)) - middle
        width = F.greatest(spread * (high - low), TAILS.get(name, 0.0) * tail, F.lit(least))
        columns += [(middle - width).alias(f"{name}_low"), (middle + width).alias(f"{name}_high")]
    return chosen.select("lang", "source", *columns)
