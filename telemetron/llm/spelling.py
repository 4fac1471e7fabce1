"""Group spelling variants of words through a bit-sliced position index."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.staging import stage

LETTERS = "[A-Za-zÀ-ÿ]"
BUCKET_WORDS = 4096  # about how many words an index holds
_QUERIES = 256  # words that are looked up together


class PositionIndex:
    """Bitsets over a list of words: one for every letter at every position, and one for every length.

    Bit ``i`` of a set stands for word ``i``.  :meth:`near` reads a query word
    letter by letter and updates the sets of all words that agree with it so
    far, without an error and with one, 64 words at a time.
    """

    def __init__(self, words: list[str]):
        self._words = words
        codes, lengths = _codes(words)
        number = np.repeat(np.arange(len(words)), lengths)
        position = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self._keys, row = np.unique(position << 21 | codes, return_inverse=True)
        self._bits = self._sets(len(self._keys) + 1, row, number)  # the last row stays empty: nobody has that letter there
        self._lengths, row = np.unique(lengths, return_inverse=True)
        self._of_length = self._sets(len(self._lengths) + 1, row, np.arange(len(words)))

    def _sets(self, rows: int, row: np.ndarray, number: np.ndarray) -> np.ndarray:
        sets = np.zeros((rows, len(self._words) + 63 >> 6), np.uint64)
        np.bitwise_or.at(sets, (row, number >> 6), np.uint64(1) << (number & 63).astype(np.uint64))
        return sets

    def _with_length(self, length: int) -> np.ndarray:
        return self._of_length[_row(self._lengths, np.array([length]))]

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words at distance one from each of ``queries``, which have one length: numbers of query and word."""
        size = len(queries[0])
        letters = _codes(queries)[0].reshape(len(queries), size)
        exact = np.full((len(queries), self._bits.shape[1]), ~np.uint64(0))
        replaced, shorter, longer = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)

        def having(position: int, at: int) -> np.ndarray:
            return self._bits[_row(self._keys, position << 21 | letters[:, at])]

        for i in range(size):
            here = having(i, i)
            # A word with a letter less agrees one position earlier, a word with a letter more one later.
            shorter = shorter & having(i - 1, i) | exact if i else exact
            longer = (longer | exact) & having(i + 1, i)
            replaced = replaced & here | exact & ~here
            exact = exact & here
        found = replaced & self._with_length(size) | shorter & self._with_length(size - 1) | (
            longer | exact) & self._with_length(size + 1)
        query, block = np.nonzero(found)
        bits = np.unpackbits(found[query, block].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, bit = np.nonzero(bits)
        return query[hit], block[hit] * 64 + bit


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the words' lengths."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return codes, np.fromiter(map(len, words), np.int64, len(words))


def _row(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in sorted ``keys``, or ``len(keys)``."""
    at = np.searchsorted(keys, wanted)
    return np.where(keys[np.minimum(at, len(keys) - 1)] == wanted, at, len(keys))


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``, staged.

    A word is a run of Latin letters with A-Z lower-cased.
    """
    pattern = re.compile(f"{LETTERS}{{{least_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(pattern.findall((text.as_py() or b"").lower().decode(errors="replace")))
                if len(counts) > 1 << 19:
                    yield _counts_batch(counts)
                    counts.clear()
        yield _counts_batch(counts)

    return stage(docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(counted, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "words")


def _counts_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one inserted, deleted or replaced letter.

    Returns ``word``, ``near`` and ``near_n``, each pair in both directions.

    Two such words agree in their first or in their last half, halves being
    those of the shorter one.  So words are spread over buckets by their
    halves, and each bucket is searched through its own index.  A bucket grown
    large, as by a common beginning, is divided into parts, and every two parts
    of it are searched together.
    """
    count = words.count()
    keys = F.flatten(F.transform(F.array(F.length("word"), F.length("word") - 1), lambda m: F.array(
        F.xxhash64(m, F.lit(0), F.substring("word", F.lit(1), F.floor(m / 2).cast("int"))),
        F.xxhash64(m, F.lit(1), F.expr("word").substr(F.length("word") - F.ceil(m / 2).cast("int") + 1, F.length("word"))))))
    buckets = F.lit(-(-4 * count // BUCKET_WORDS) or 1)
    spread = stage(words.select("word", "n", F.explode(F.array_distinct(F.transform(keys, lambda k: F.pmod(k, buckets)))).alias(
        "bucket")), "buckets")
    sizes = spread.groupBy("bucket").agg(F.ceil(F.count("*") / (4 * BUCKET_WORDS)).alias("parts"))
    part, other = F.pmod(F.xxhash64("word"), F.col("parts")), F.col("other")
    met = spread.join(sizes, "bucket").select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(
        "other")).select("bucket", F.least("part", other).alias("low"), F.greatest("part", other).alias("high"), "word", "n")
    pairs = met.groupBy("bucket", "low", "high").applyInArrow(_pairs_within, "word string, near string, near_n long")
    return pairs.groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def _pairs_within(group: pa.Table) -> pa.Table:
    words, counts = group["word"].to_pylist(), group["n"].to_numpy()
    index, order, found = PositionIndex(words), sorted(range(len(words)), key=lambda i: len(words[i])), []
    while order:
        size = len(words[order[0]])
        some = [i for i in order[:_QUERIES] if len(words[i]) == size]
        order = order[len(some) :]
        query, near = index.near([words[i] for i in some])
        found.append((np.array(some)[query], near))
    word, near = (np.concatenate(x) for x in zip(*found))
    values = pa.array(words, pa.string())
    return pa.table({"word": values.take(pa.array(word)), "near": values.take(pa.array(near)), "near_n": counts[near]})


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of the corpus with the more frequent word that it seems to be a variant of.

    ``docs`` needs ``text``; other columns are ignored, and null, empty and
    wordless texts add nothing.  Words are runs of at least ``least_length``
    Latin letters that occur ``least_count`` times or more.  Two words are near
    if one inserted, deleted or replaced letter turns one into the other.

    Returns one row per ``word``: ``form``, its most frequent near word (of
    equally frequent ones the first in code-point order) if that is at least
    ``times`` as frequent, else null; ``root``, the last word on the way from
    form to form; ``n``, how often the word occurs; ``n_near``, its number of
    near words; and ``form_n``, how often the form occurs.
    """
    words = word_counts(docs, least_length, least_count)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    forms = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n")), "forms")
    steps = stage(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # each round doubles the way that a root looks ahead
        ahead = steps.select(F.col("root").alias("further"), F.col("word").alias("root"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            break
        steps = stage(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
