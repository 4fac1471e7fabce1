"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.components import connected_components
from telemetron.llm.staging import stage

BITS = 64
#: A posting list of more fingerprints is split by further positions before its members are paired; 16 at least.
LONGEST_LIST = 256
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of UTF-8 ``text`` as a signed integer; zero if it has no word.

    Words are separated by ASCII white space, and A-Z count as a-z.  Every
    shingle of ``shingle_words`` words votes with its XXH64; a bit is set when
    more than half of the shingles set it.  Fewer words form one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, seed) for x in shingles], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BIT_OF_BYTE
    bits = 2 * votes.ravel() > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Column of :func:`text_fingerprint`, computed batch by batch in Arrow."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(x.as_py(), shingle_words, seed) for x in texts), pa.int64())

    return simhash(text.cast("binary"))


def half_masks(known: int = 0) -> list[int]:
    """Bit masks that add half of the bits not in ``known``; any two fingerprints that
    agree on ``known`` and differ in up to 3 bits agree on at least one of these masks.

    The other bits form 8 equal units.  The 14 sets of four units whose numbers
    cancel out under XOR hold every three units exactly once, and so do their
    complements: whichever units differ, one set avoids them.
    """
    rest = [i for i in range(BITS) if not known >> i & 1]
    size = len(rest) // 8
    units = [sum(1 << i for i in rest[u * size : (u + 1) * size]) for u in range(8)]
    return [known | sum(units[u] for u in four) for four in combinations(range(8), 4)
            if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in ``max_bits`` or fewer bits.

    An inverted index lists fingerprints by the values of four of their eight
    bytes.  For each pair in a list the equal byte positions are counted; a
    near pair has at least ``8 - max_bits`` of them, and pairs that reach this
    minimum are verified bit by bit.  A list of more than ``LONGEST_LIST``
    fingerprints is never paired as a whole: it is listed anew by half of its
    remaining bits, until lists are short.  That loses no pair, and after two
    such steps a list shares 56 bits, so it holds 256 fingerprints at most.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    spark = fingerprints.sparkSession
    masks = half_masks()
    listed = fingerprints.select("fp", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    found = None
    while True:
        listed = listed.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        shared = stage(listed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "lists")
        lists = stage(listed.join(shared, ["mask", "key"]), "postings")
        short = lists.where(F.col("n") <= LONGEST_LIST)
        pairs = _verified(short, max_bits)
        found = pairs if found is None else found.union(pairs)
        long = lists.where(F.col("n") > LONGEST_LIST)
        if long.isEmpty():
            return found.distinct()
        finer = [(_signed(m), _signed(f)) for m in masks for f in half_masks(m)]
        masks = sorted({f % (1 << BITS) for _, f in finer})
        table = spark.createDataFrame(finer, "mask long, finer long")
        listed = long.join(table, "mask").select("fp", F.col("finer").alias("mask")).distinct()


def _verified(lists, max_bits):
    a, b = F.col("a"), F.col("b")
    left = lists.select("mask", "key", F.col("fp").alias("a"))
    right = lists.select("mask", "key", F.col("fp").alias("b"))
    differ = a.bitwiseXOR(b)
    equal_bytes = sum((differ.bitwiseAND(F.lit(_signed(255 << 8 * i))) == 0).cast("int") for i in range(8))
    near = (a < b) & (equal_bytes >= 8 - max_bits) & (F.bit_count(differ) <= max_bits)
    return left.join(right, ["mask", "key"]).where(near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of ``max_bits`` or fewer bits.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` of the group.  Repeated rows
    stay repeated.  A null or wordless text has fingerprint zero and is linked
    like any other.  A null ``doc_id`` keeps its row but never names a group
    that has another id.  An empty table gives an empty result.

    Copies share a fingerprint, so links are sought between distinct
    fingerprints only, however many documents carry one.
    """
    text = F.col("text").cast("string")
    prints = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               fingerprint(text, shingle_words).alias("fp")), "fingerprints")
    classes = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "classes")
    roots = connected_components(near_pairs(classes, max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage(rooted.join(lowest, "root").select("fp", "component_id"), "components")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
