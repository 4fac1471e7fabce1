"""Audit how quality filters interact, whatever the order in which they are applied."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.staging import stage

FILTERS = "ABCDE"
SPACE, CAPITAL, SYMBOL, INSIDE = 1, 2, 4, 8
#: What a byte tells the transducer: it ends a word, is a capital, is a symbol, or continues a code point.
CLASSES = np.array([SPACE * (b in b" \t\n\v\f\r") | CAPITAL * (65 <= b <= 90) | SYMBOL * (b in b"#$%&*|")
                    | INSIDE * (b & 0xC0 == 0x80) for b in range(256)], np.uint8)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BLOCK = 1 << 20  # bytes that one step of the transducer reads
_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int, count: int) -> np.ndarray:
    """``factor`` to the power of 0, 1, 2, ... modulo 2**64."""
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class WordTable:
    """A hash table of the distinct words of some texts that lie one after another in ``data``.

    Words are inserted as spans, a whole array at once, with open addressing.
    A slot counts as a match only if its text number and all its bytes are
    equal, so words whose hashes collide stay apart.  The table doubles when it
    is half full.
    """

    def __init__(self, data: np.ndarray, size: int = 1 << 12):
        self._data = data
        self._bytes = memoryview(data)
        self._slots = np.full(size, -1, np.int64)
        self._known = [np.empty(0, np.int64) for _ in range(4)]  # first byte, length, hash, text of each distinct word
        self._count = 0

    def insert(self, first: np.ndarray, length: np.ndarray, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Insert words; returns the text number of each word that was new."""
        while 2 * (self._count + len(first)) > len(self._slots):
            self._slots = np.full(2 * len(self._slots), -1, np.int64)
            self._place(np.arange(self._count))
        self._reserve(self._count + len(first))
        ids = np.arange(self._count, self._count + len(first))
        for known, values in zip(self._known, (first, length, hashes, text)):
            known[ids] = values
        new = np.sort(self._place(ids))
        kept = np.arange(self._count, self._count + len(new))
        for known in self._known:
            known[kept] = known[new]
        renumbered = np.full(len(first), -1, np.int64)
        renumbered[new - self._count] = kept
        recent = np.flatnonzero(self._slots >= self._count)
        self._slots[recent] = renumbered[self._slots[recent] - self._count]
        self._count += len(new)
        return self._known[3][kept]

    def _reserve(self, size: int) -> None:
        if size > len(self._known[0]):
            self._known = [np.concatenate([k, np.empty(max(size, 2 * len(k)) - len(k), np.int64)]) for k in self._known]

    def _place(self, ids: np.ndarray) -> np.ndarray:
        """Give each word a slot unless an equal one has it; returns the words that got one."""
        mask, placed = len(self._slots) - 1, []
        at = (self._known[2][ids] ^ self._known[3][ids] * 0x5851F42D4C957F2D) & mask
        while len(ids):
            free = self._slots[at] < 0
            self._slots[at[free]] = ids[free]  # of several words for one slot, the last one gets it
            owner = self._slots[at]
            won = owner == ids
            placed.append(ids[won])
            go_on = ~won
            go_on[go_on] = ~self._equal(ids[go_on], owner[go_on])
            ids, at = ids[go_on], at[go_on] + 1 & mask
        return np.concatenate(placed) if placed else ids

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first, length, hashes, text = self._known
        same = (hashes[a] == hashes[b]) & (length[a] == length[b]) & (text[a] == text[b])
        pending = np.flatnonzero(same)
        x, y, left = first[a[pending]], first[b[pending]], length[a[pending]]
        for i in range(24):
            differ = self._data[x + i] != self._data[y + i]
            same[pending[differ]] = False
            more = ~differ & (left > i + 1)
            pending, x, y, left = pending[more], x[more], y[more], left[more]
            if not len(pending):
                return same
        for i, p, q, n in zip(pending.tolist(), x.tolist(), y.tolist(), left.tolist()):
            same[i] = self._bytes[p : p + n] == self._bytes[q : q + n]
        return same


_ONWARD, _BACK = _powers(_FACTOR, 2 * _BLOCK), _powers(pow(_FACTOR, -1, 1 << 64), 2 * _BLOCK)


def _word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of ``data``, from differences of one running sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    onward, back = _ONWARD, _BACK
    if len(data) > len(onward):  # a word longer than a block
        onward, back = _powers(_FACTOR, len(data)), _powers(pow(_FACTOR, -1, 1 << 64), len(data))
    np.cumsum(_CODES[data] * onward[: len(data)], out=sums[1:])
    hashes = (sums[end] - sums[first]) * back[first]
    return ((hashes ^ hashes >> np.uint64(32)) >> np.uint64(1)).astype(np.int64)


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of ``data`` of about ``_BLOCK`` bytes that split no word."""
    lo = 0
    while lo < len(data):
        hi = lo + _BLOCK
        while hi < len(data) and not (found := CLASSES[data[hi : hi + 4096]] & SPACE).any():
            hi += 4096
        hi = hi + int(found.argmax()) if hi < len(data) else len(data)
        yield lo, hi
        lo = hi


def text_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of UTF-8 texts: ``data`` from ``bounds[i]`` to ``bounds[i + 1]`` is text ``i``.

    Rows are words, distinct words, capitals, code points and symbols; columns
    are texts.  The transducer has two states, between words and in a word.
    The class of the last byte alone decides the state, so the states of a
    whole block are looked up at once.  Short texts share a block and a table.
    """
    counts, at = np.zeros((5, len(bounds) - 1), np.int64), 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _BLOCK, "right")) - 1)
        counts[:, at:to] = _counts_of(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to
    return counts


def _counts_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """:func:`text_counts` of one long text, or of several that fit into one block."""
    n, words = len(bounds) - 1, WordTable(data)
    counts = np.zeros((5, n), np.int64)
    counts[3] = np.diff(bounds)
    for lo, hi in _blocks(data):
        classes = CLASSES[data[lo:hi]]
        for row, kind, sign in ((2, CAPITAL, 1), (3, INSIDE, -1), (4, SYMBOL, 1)):
            counts[row] += sign * np.diff(np.searchsorted(np.flatnonzero(classes & kind) + lo, bounds))
        within = np.concatenate([[False], classes & SPACE == 0, [False]])
        enters, leaves = within[1:] & ~within[:-1], within[:-1] & ~within[1:]
        starts = bounds[:-1][bounds[:-1] >= lo] - lo if n > 1 else bounds[:0]
        cut = starts[within[starts] & within[starts + 1]]  # the word before belongs to another text
        enters[cut] = leaves[cut] = True
        first, end = np.flatnonzero(enters), np.flatnonzero(leaves)
        text = np.searchsorted(bounds, first + lo, "right") - 1
        counts[0] += np.bincount(text, minlength=n)
        new = words.insert(first + lo, end - first, _word_hashes(data[lo:hi], first, end), text)
        counts[1] += np.bincount(new, minlength=n)
    return counts


def _failed(counts: np.ndarray) -> np.ndarray:
    """Bits of the filters A to D that each text fails."""
    words, distinct, capitals, points, symbols = counts
    return (words < 100) | (100 * distinct < 80 * words) << 1 | (100 * capitals > 10 * points) << 2 | (symbols > 0) << 3


def filter_failures(docs: DataFrame) -> DataFrame:
    """Which filters each document fails: ``doc_id``, ``part``, ``failed`` and ``digest``, staged.

    ``failed`` has bit 0 for A to bit 3 for D; ``digest`` identifies the text.
    Null texts count as empty, a null ``lang`` as an empty string.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            _, offsets, data = texts.buffers()
            offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(data or b"", np.uint8)
            failed, digests = _failed(text_counts(data, offsets)), []
            for lo, hi in zip(offsets.tolist(), offsets[1:].tolist()):
                digests.append(hashlib.sha256(data[lo:hi]).digest()[:16])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "part", "failed", "digest"])

    return stage(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).mapInArrow(
            judged, "doc_id long, part string, failed int, digest binary"), "failures")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes in each language, at each place in each order of the filters.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  A
    document fails

    * A if it has fewer than 100 words,
    * B if fewer than 80% of its words are distinct,
    * C if more than 10% of its characters are capitals A-Z,
    * D if it holds one of ``#$%&*|``,
    * E if a document with a smaller id has the same text.

    Returns one row per ``part`` (language), ``filter_order`` and ``step``:
    documents ``kept`` after the step and ``removed`` by it; ``redundant`` ones
    that fail its filter but were gone; ``unique_fails`` that fail no other
    filter; removed ones that labels call good (``good_lost``) or toxic
    (``toxic_lost``); and ``shapley``, what the filter removes over all orders.

    A null text is an empty one.  Repeated rows count each; a null id never
    counts as a copy.  If an id has several labels, one is enough to call it
    good or toxic.  An empty table gives no rows.

    Texts are read once.  Only a few numbers per document are shuffled, by keys
    that include the document's id, so copies of one text spread over tasks.
    """
    rows = filter_failures(docs)
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    cells = stage(rows.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").groupBy(
        "part", F.col("failed").bitwiseOR(repeated).alias("failed"), F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("n")), "cells")

    every = len(FILTERS)
    placed = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << every) - 1))).alias("before")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(every - 1))).alias("filter")).where("getbit(before, filter) = 0")
    own = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fails, gone = F.col("failed").bitwiseAND(own) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    orders = 120 / F.bit_count("failed")  # in which this filter comes before all others that the document fails

    def total(condition, each=F.lit(1)):
        return F.sum(F.when(condition, F.col("n") * each).otherwise(0)).cast("long")

    measures = placed.groupBy("part", "before", "filter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"), total(fails, orders.cast("long")).alias("shapley"))
    steps = [("".join(FILTERS[f] for f in order), i + 1, sum(1 << f for f in order[:i]), f)
             for order in permutations(range(every)) for i, f in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return measures.join(F.broadcast(steps), ["before", "filter"]).drop("before", "filter").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
