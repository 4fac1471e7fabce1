"""Score texts by a language model that sums over all segmentations into subwords."""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.staging import stage

END = b""  # the token that closes every text; no word is empty
HOT_SHARE = 50_000  # a word is frequent if it is more than one in this many tokens, so at most this many are
_LONGEST_HOT = 64  # bytes
_LN10 = log(10)
_NO_SPACE = bytes(b for b in range(256) if b not in b" \t\n\v\f\r")


class SubwordLattice:
    """All ways to write words as sequences of vocabulary pieces.

    ``scores`` gives the natural logarithm of each piece's probability.  A
    word's first piece begins with a space.  The nodes of a word's lattice are
    the places between its bytes, and the edges are pieces.  Words of equal
    length are worked on together, one node at a time.
    """

    def __init__(self, scores: dict[bytes, float]):
        self._scores = np.append(np.fromiter(scores.values(), float, len(scores)), -np.inf)  # the last one: no such piece
        beginnings = dict.fromkeys(piece[:n] for piece in scores for n in range(1, len(piece) + 1))
        numbers = {b"": 0} | {start: i for i, start in enumerate(beginnings, 1)}
        self._longer = pd.Index([numbers[start[:-1]] << 8 | start[-1] for start in beginnings], dtype="int64")
        pieces = {piece: i for i, piece in enumerate(scores)}
        self._piece = np.array([pieces.get(start, -1) for start in numbers])

    def _edges(self, words: list[bytes]) -> np.ndarray:
        """Number of the piece that begins at each byte of each word, for each length; -1 for none.

        All places are followed at once, byte by byte, for as long as some
        piece begins so.
        """
        size, count = len(words[0]), len(words)
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(count, size).T.ravel().astype(np.int64)
        places, start, found = np.arange(size * count), np.zeros(size * count, np.int64), []
        while len(places) or not found:
            start = self._longer.get_indexer(start << 8 | letters[places + len(found) * count]) + 1
            pieces = np.full(size * count, -1)
            pieces[places] = self._piece[start]
            found.append(pieces.reshape(size, count))
            on = (start > 0) & (places < (size - len(found)) * count)
            places, start = places[on], start[on]
        return np.stack(found)

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        """For every node the logarithm of the summed probability of all paths to it."""
        longest, size, count = scores.shape
        totals = np.zeros((size + 1, count))
        for end in range(1, size + 1):
            totals[end] = _log_sum(np.stack([totals[end - n] + scores[n - 1, end - n] for n in range(1, min(longest, end) + 1)]))
        return totals

    def _backward(self, scores: np.ndarray) -> np.ndarray:
        longest, size, count = scores.shape
        totals = np.zeros((size + 1, count))
        for start in range(size - 1, -1, -1):
            totals[start] = _log_sum(np.stack([
                totals[start + n] + scores[n - 1, start] for n in range(1, min(longest, size - start) + 1)]))
        return totals

    def probabilities(self, words: Iterable[bytes]) -> dict[bytes, float]:
        """For each word the natural logarithm of the summed probability of all its segmentations."""
        found = {}
        for some in _of_equal_length(words):
            totals = self._forward(self._scores[self._edges(some)])
            found.update(zip([w[1:] for w in some], totals[-1].tolist()))
        return found

    def expected(self, words: Iterable[bytes]) -> np.ndarray:
        """How often each piece is expected in ``words``, by the probabilities of their segmentations."""
        counts = np.zeros(len(self._scores))
        for some in _of_equal_length(words):
            pieces = self._edges(some)
            scores = self._scores[pieces]
            before, after = self._forward(scores), self._backward(scores)
            for i in range(len(scores)):
                paths = before[: len(before) - i - 1] + scores[i, : scores.shape[1] - i] + after[i + 1 :] - before[-1]
                counts += np.bincount(pieces[i, : scores.shape[1] - i].ravel() % len(counts), np.exp(paths).ravel(), len(counts))
        return counts[:-1]


def _of_equal_length(words: Iterable[bytes], most: int = 1 << 17) -> Iterator[list[bytes]]:
    """``words``, each after a space, in lists of one length and at most about ``most`` bytes."""
    spaced = sorted([b" " + word for word in words], key=len)
    for size, group in groupby(spaced, len):
        yield from map(list, batched(group, max(1, most // size)))


def _log_sum(logs: np.ndarray) -> np.ndarray:
    top = logs.max(axis=0)
    return top + np.log(np.exp(logs - top).sum(axis=0))


def vocabulary(path: str) -> dict[bytes, float]:
    """The pieces of a ``.tiktoken`` file that lower-case words can hold, scored by their rank.

    Ranks follow frequency, so Zipf's law gives a first probability.  All single
    bytes are pieces.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return _normalized({piece: 1 / (rank + 10) for piece, rank in ranks.items()
                        if piece == piece.lower() and not piece.removeprefix(b" ").strip(_NO_SPACE)})


def _normalized(weights: dict[bytes, float]) -> dict[bytes, float]:
    total = log(sum(weights.values()))
    return {piece: log(weight) - total for piece, weight in weights.items()}


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of UTF-8 ``text``, separated by ASCII white space."""
    return (text or b"").lower().split()


def token_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``token`` and ``n``, staged; every text ends with ``END``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            counts[END] += len(batch)
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > 1 << 19:
                    yield _counts_batch(counts)
                    counts.clear()
        yield _counts_batch(counts)

    return stage(docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(counted, "token binary, n double").groupBy(
        "token").agg(F.sum("n").cast("long").alias("n")).where("n > 0"), "tokens")


def _counts_batch(counts: dict[bytes, float]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.float64())], ["token", "n"])


def fitted(scores: dict[bytes, float], words: DataFrame, rounds: int = 3) -> dict[bytes, float]:
    """Piece scores fitted to the distinct ``words`` (column ``token``) by expectation maximization.

    Each round sums the expected number of every piece over all words on the
    executors.  Only one number per piece of the vocabulary, whose size is
    fixed, reaches the Spark driver.
    """
    pieces = list(scores)
    for _ in range(rounds):
        def expected(batches: Iterator[pa.RecordBatch], scores=scores) -> Iterator[pa.RecordBatch]:
            lattice, found = SubwordLattice(scores), np.zeros(len(scores))
            for batch in batches:
                found += lattice.expected(batch.column(0).to_pylist())
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["piece", "n"])

        found = np.full(len(pieces), 0.01)
        for r in words.mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            found[r.piece] += r.n
        scores = _normalized(dict(zip(pieces, found.tolist())))
    return scores


def _log10_mix(n: Column, total: int, pieces: Column, share: float) -> Column:
    """log10 of the probability of a word with count ``n``, whose segmentations have the logarithm ``pieces``."""
    part = pieces + log10(share)
    whole = F.log10(n * ((1 - share) / max(total, 1)))
    top = F.greatest(part, whole)
    return F.when(n == 0, part).otherwise(top + F.log10(F.pow(F.lit(10.0), part - top) + F.pow(F.lit(10.0), whole - top)))


def score_texts(docs: DataFrame, held_out: Column, path: str | None = None) -> DataFrame:
    """log10 probability of every text under a model learned from the texts that are not ``held_out``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``held_out`` is a condition on its columns; null counts as false.  ``path``
    is a ``.tiktoken`` vocabulary file, by default ``byte_bpe_multi_50k.tiktoken``
    in the folder ``TOKENIZER_DIR``.  Tokens are the words of :func:`tokens` and
    one end per text, so null and empty texts have one token.

    A word's probability is the sum over all paths through its lattice.  The
    edges are the vocabulary's pieces and, for a word of the training texts,
    one edge over the whole word.  The pieces as a whole weigh as much as words
    that occur once do among the training tokens (Good and Turing's estimate
    of what is still unseen).  A text's probability is the product over its
    tokens.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that the training texts hold), ``train_tokens`` (their
    number there), ``base_score`` (log10 probability with add-one word counts)
    and ``score``.  Repeated rows and ids are scored each.  With no training
    texts, only the vocabulary's own ranks count.

    Words that are frequent in training, of which there is a fixed number at
    most, are scored where the text is read.  Only the others are shuffled to
    the table of counts, each with the list of texts that hold it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = token_counts(docs.where(~F.col("held_out")))
    total, distinct, once, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
        F.coalesce(F.sum(F.when(F.length("token") == 0, F.col("n"))), F.lit(0))).first()
    share = min(max(once, 1) / max(total, 1), 0.5)
    hot = {bytes(r.token): r.n for r in counts.where(
        (F.col("n") * HOT_SHARE > total) & F.length("token").between(1, _LONGEST_HOT)).collect()}
    scores = fitted(vocabulary(path), counts.where(F.length("token") > 0).select("token"))
    end = int(ends > 0), log10(ends + 1), log10((1 - share) * max(ends, 1) / max(total, 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(SubwordLattice(scores), hot, total, share)
        yield from _contributions(batches, known, end)

    parts = stage(docs.select(F.monotonically_increasing_id(), "doc_id", "held_out", "text").mapInArrow(
        scored, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
                "token binary, n long, pieces double, rows array<long>"), "parts")
    n, times = F.coalesce("seen", F.lit(0)), F.col("n")
    rare = parts.where("token is not null").select("token", "n", "pieces", "rows").join(
        counts.select("token", F.col("n").alias("seen")), "token", "left").select(
        "rows", F.when(n > 0, times).otherwise(0).alias("rare_known"), (times * F.log10(n + 1)).alias("rare_base"),
        (times * _log10_mix(n, total, F.col("pieces"), share)).alias("rare_score"))
    sums = rare.select(F.explode("rows").alias("row"), *rare.columns[1:]).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in rare.columns[1:]])

    def both(column: str) -> Column:
        return F.col(column) + F.coalesce(f"rare_{column.removeprefix('n_')}", F.lit(0))

    return parts.where("token is null").drop("token", "n", "pieces", "rows").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", both("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"), both("score").alias("score"))


_PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                    ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("token", pa.binary()),
                    ("n", pa.int64()), ("pieces", pa.float64()), ("rows", pa.list_(pa.int64()))])


class _Words(dict):
    """For each word log10 of its count plus one and of its probability; for a rare word None and that of its pieces."""

    def __init__(self, lattice: SubwordLattice, hot: dict[bytes, int], total: int, share: float, most: int = 300_000):
        super().__init__()
        self._lattice, self._hot, self._total, self._share, self._most = lattice, hot, total, share, most

    def learn(self, words: set[bytes]) -> None:
        """Make sure that ``words`` are present; others may be forgotten."""
        if len(self) > self._most:
            self.clear()
        for word, pieces in self._lattice.probabilities(words - self.keys()).items():
            n = self._hot.get(word)
            if n:
                whole = log(n * (1 - self._share) / self._total)
                self[word] = log10(n + 1), float(np.logaddexp(whole, pieces + log(self._share))) / _LN10
            else:
                self[word] = None, pieces / _LN10


def _contributions(batches: Iterator[pa.RecordBatch], known: _Words, end: tuple[int, float, float],
                   most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """One row per text with the sums over its frequent words and ``end``, and the texts that hold each rare word.

    A rare word has a row for each number of times that texts hold it.  It has
    more of them if the texts hold over ``most`` rare words, so that memory
    stays bounded.
    """
    rare, held = defaultdict(list), 0
    for batch in batches:
        for some in _slices(batch):
            *columns, texts = some.columns
            words = [Counter(tokens(text.as_py())) for text in texts]
            known.learn(set().union(*words))
            sums = []
            for row, counts in zip(columns[0].to_pylist(), words):
                n_known, base, score = end
                for word, n in counts.items():
                    in_training, probability = known[word]
                    if in_training is None:
                        rare[word, n, probability].append(row)
                        held += 1
                    else:
                        n_known, base, score = n_known + n, base + n * in_training, score + n * probability
                sums.append((counts.total() + 1, n_known, base, score))
                if held >= most:
                    yield _rare_words(rare)
                    rare.clear()
                    held = 0
            yield _parts([*columns, *zip(*sums)])
    yield _rare_words(rare)


def _rare_words(rare: dict[tuple[bytes, int, float], list[int]]) -> pa.RecordBatch:
    return _parts([*(zip(*rare) if rare else ([], [], [])), rare.values()], len(_PARTS) - 4)


def _parts(columns: list, first: int = 0) -> pa.RecordBatch:
    """A batch of ``_PARTS`` with these ``columns`` from the place ``first`` on; the others are null."""
    given = {first + i: column if isinstance(column, pa.Array) else pa.array(column, _PARTS.field(first + i).type)
             for i, column in enumerate(columns)}
    return pa.RecordBatch.from_arrays([given.get(i, pa.nulls(len(given[first]), f.type)) for i, f in enumerate(_PARTS)], schema=_PARTS)


def _slices(batch: pa.RecordBatch, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose texts (the last column) have about ``most`` bytes, or one text."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(False)), 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
