"""Remove boilerplate lines that many sites share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.staging import numbered, stage

#: Half-width of the band around the threshold, in standard errors of the sketch, in which sites are counted exactly.
ERRORS = 4


def _line_keys(text):
    """Number of every trimmed line, null for lines without a letter or digit; lengths make chance collisions even less likely."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(r"[\p{L}\p{N}]"), F.struct(
        F.xxhash64(F.trim(line)).alias("hash"), F.length(F.trim(line)).alias("length"))))


def shared_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """Keys of the lines that occur on ``min_sites`` or more distinct sites.

    ``lines`` has columns ``key`` and ``site``.  Each key's sites go into a
    HyperLogLog sketch, merged across tasks by aggregation.  Keys whose
    estimate lies clearly above the threshold are shared; only those near it
    are counted exactly.  Null sites are no sites.
    """
    sites = lines.where("site is not null")
    spread = sites.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"))
    margin = ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites + 1
    spread = stage(spread.where(F.col("sites") >= min_sites - margin), "spread")
    unsure = spread.where(F.col("sites") <= min_sites + margin).select("key")
    counted = sites.join(unsure, "key", "left_semi").groupBy("key").agg(F.count_distinct("site").alias("sites"))
    return spread.where(F.col("sites") > min_sites + margin).select("key").union(
        counted.where(F.col("sites") >= min_sites).select("key"))


def without_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """Drop lines that occur on ``min_sites`` or more distinct sites from every text.

    ``docs`` needs ``text`` and the column named by ``site``.  Returns one row
    per input row: ``doc``, a struct of all input columns with the new
    ``text``, and ``lines_removed``.  Lines are compared without the spaces
    around them; those without a letter or digit always stay.  A page loses its
    shared lines however much of it they are, so one that holds nothing else
    becomes empty.  Texts that are equal as a whole count as one page on one
    site, so copying a page does not turn its lines into boilerplate.  Other
    lines stay as they were, as do null and empty texts.  Repeated rows stay
    repeated and are treated alike.

    Only hashes of lines are shuffled and joined; texts move once, to meet the
    numbers of the lines they lose.  Those numbers grow with the corpus, so
    they are never broadcast.
    """
    source = numbered(docs, "lines")
    keyed = stage(source.where("doc.text is not null").select(
        "row", F.col(f"doc.`{site}`").cast("string").alias("site"), _line_keys(F.col("doc.text")).alias("keys"),
        F.struct(F.xxhash64("doc.text").alias("hash"), F.length("doc.text").alias("length")).alias("whole")), "keys")
    pages = stage(keyed.groupBy("whole").agg(F.min(F.struct(F.col("site").isNull(), "row")).alias("first")).select("first.row"), "pages")
    lines = keyed.join(pages, "row", "left_semi").select("site", F.explode("keys").alias("key")).where("key is not null")
    shared = stage(shared_lines(lines, min_sites), "shared")
    dropped = stage(keyed.select("row", F.posexplode("keys").alias("at", "key")).join(shared, "key", "left_semi").groupBy(
        "row").agg(F.collect_set("at").alias("dropped")), "dropped")
    text = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    loses = F.col("dropped").isNotNull()
    return source.join(dropped.hint("merge"), "row", "left").select(
        F.when(loses, F.col("doc").withField("text", text)).otherwise(F.col("doc")).alias("doc"),
        F.when(loses, F.size("dropped")).otherwise(0).alias("lines_removed"))
