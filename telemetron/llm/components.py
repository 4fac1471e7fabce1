"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, loops and
    nulls don't matter.  Returns ``node`` and ``root`` (``root < node``), one
    row per node that is not itself the smallest of its component.

    Alternating large-star and small-star rounds turn every component into a
    star around its smallest node in about log(n) rounds.  Each round is a few
    joins on the node; only a checksum of the links reaches the Spark driver.
    The minimum of each neighbourhood is staged before it is joined back, so
    that adaptive execution can split a hub with very many neighbours.
    """
    a, b = F.col("a"), F.col("b")
    stars = stage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
                  "links")
    before, now = None, _checksum(stars)
    while now != before and now[0]:
        both = stars.union(stars.select("root", "node"))
        stars = _to_lowest(both, F.least("node", F.min("root")), F.col("root") > F.col("node"), F.col("root"))
        other = F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root"))
        stars = _to_lowest(stage(stars, "links"), F.min("root"), F.lit(True), other)
        stars = stage(stars, "links")
        before, now = now, _checksum(stars)
    return stars


def _to_lowest(links, lowest, kept, node):
    low = stage(links.groupBy("node").agg(lowest.alias("low")), "lowest")
    moved = links.where(kept).join(low, "node").select(node.alias("node"), F.col("low").alias("root"))
    return moved.where("node != root").distinct()


def _checksum(links) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
