"""Find benchmark passages in documents through a positional inverted index."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.expressions import let
from telemetron.llm.staging import stage

SEED = 42  # of Spark's xxhash64, so that both sides number terms alike
FILTER_BITS = 1 << 22
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes of a word stay, A-Z become a-z, and all other ASCII bytes become spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b) in LOWER + "0123456789" else b + 32 if chr(b) in UPPER else 32
                    for b in range(256))
_INDEX = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("term", pa.int64()),
                    ("position", pa.int32()), ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])


def text_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 ``text``: runs of a-z, 0-9 and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


def term(word: bytes) -> int:
    """Signed 64-bit number of a word, as Spark's ``xxhash64`` gives it."""
    number = xxhash.xxh64_intdigest(word, SEED)
    return number - (1 << 64) if number >> 63 else number


def words_column(text: Column) -> Column:
    """The words of :func:`text_words` as a column of strings."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


class _Terms(dict):
    """Number of each word that may be wanted, else None; remembers up to ``most`` words."""

    def __init__(self, wanted: bytes, most: int = 300_000):
        self._wanted, self._most = np.frombuffer(wanted, np.uint8), most

    def __missing__(self, word: bytes) -> int | None:
        number = term(word)
        bit = number % FILTER_BITS
        if len(self) >= self._most:
            self.clear()
        self[word] = found = number if self._wanted[bit >> 3] >> (bit & 7) & 1 else None
        return found


def _filter_of(terms: DataFrame) -> bytes:
    """A filter of ``FILTER_BITS`` bits for column ``term``: the same size for any number of terms.

    It may let other terms through, which the later joins drop.
    """
    spot = F.pmod("term", F.lit(FILTER_BITS)) + 1  # Spark's bitmap buckets count from 1
    buckets = terms.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    wanted = bytearray(FILTER_BITS // 8)
    for row in buckets.collect():
        at = (row.bucket - 1) * len(row.bits)
        wanted[at : at + len(row.bits)] = row.bits
    return bytes(wanted)


def term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` (column ``term``) occurs in all ``texts`` (one text column)."""
    wanted = _filter_of(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = _Terms(wanted), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(map(known.__getitem__, text_words(text.as_py())))
            if len(counts) > 1 << 20:
                yield _counts_batch(counts)
                counts.clear()
        yield _counts_batch(counts)

    found = texts.select(F.col(texts.columns[0]).cast("string").cast("binary")).mapInArrow(
        counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return found.join(terms.select("term").distinct(), "term", "left_semi")


def _counts_batch(counts: Counter) -> pa.RecordBatch:
    counts.pop(None, None)
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["term", "n"])


def positional_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The positional index of ``docs`` (``doc_id``, ``text``) for ``terms``, staged.

    One row per posting: ``row`` (unique number of the document), ``term``,
    ``position``, and the numbers of up to ``reach`` terms ``before`` (nearest
    first) and ``after`` it, so that the lists of its neighbours need not be
    stored or joined.  One further row per document has a null ``term`` and
    holds its ``doc_id`` and ``n_words``.  A task holds one batch of texts and a
    few thousand postings, however many a text has.
    """
    wanted = _filter_of(terms)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known = _Terms(wanted)
        for batch in batches:
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = text_words(text.as_py())
                yield row, doc_id, len(words), None, None, None, None
                numbers = map(known.__getitem__, words)
                for i, number in [(i, number) for i, number in enumerate(numbers) if number is not None]:
                    yield (row, None, None, number, i, [*map(term, words[max(0, i - reach) : i][::-1])],
                           [*map(term, words[i + 1 : i + 1 + reach])])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batched(entries(batches), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _INDEX)], schema=_INDEX)

    index = docs.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"),
                        F.col("text").cast("string").cast("binary")).mapInArrow(
        indexed, "row long, doc_id long, n_words long, term long, position int, before array<long>, after array<long>")
    return stage(index, "index")


def _anchors(items: DataFrame, texts: DataFrame, window: int, several: int = 3) -> DataFrame:
    """The terms by which each item is sought, with the item's terms around them.

    These are the term of each window that is rarest in ``texts``, and the
    ``several`` rarest of the whole item, so that a changed passage is found
    although one of them was what changed.  Neighbouring windows mostly share
    their rarest term, so an item needs few anchors.  Terms that ``texts`` lack
    are passed over.
    """
    words = stage(items.select(F.monotonically_increasing_id().alias("item"), "item_id", F.transform(
        words_column(F.col("text")), lambda w: F.xxhash64(w)).alias("terms")).where("size(terms) > 0"), "items")
    placed = words.select("item", F.posexplode("terms").alias("position", "term"))
    counts = stage(term_counts(texts, placed.select("term")), "terms")
    ranked = placed.join(counts, "term").groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("position", F.struct("n", "position")))).alias("ranks"))

    def rarest(terms, ranks):
        size = F.least(F.size(terms), F.lit(window))
        order = F.transform(terms, lambda _, i: F.element_at(ranks, i))
        return let(order, lambda order: F.array_distinct(F.transform(F.concat(
            F.transform(F.sequence(F.lit(1), F.size(terms) - size + 1), lambda s: F.array_min(F.slice(order, s, size))),
            F.slice(F.array_sort(F.array_compact(order)), 1, several)), lambda r: r["position"])))

    at, terms = F.col("at"), F.col("terms")
    start = F.greatest(at - window + 2, F.lit(1))
    return words.join(ranked, "item").select(
        "item_id", "terms", F.explode(rarest(terms, F.col("ranks"))).alias("at")).where("at is not null").select(
        "item_id", F.get(terms, at).alias("term"), F.least(F.size(terms), F.lit(window)).alias("least"),
        F.reverse(F.slice(terms, start, at + 1 - start)).alias("item_before"),
        F.slice(terms, at + 2, window - 1).alias("item_after"))


def _agreeing(a: Column, b: Column) -> Column:
    """Number of leading elements that two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, near_share: float = 0.8) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many of their words.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored.  A passage is ``window``
    consecutive words of an item, or the whole item if it has fewer; words are
    lower-cased runs of letters and digits.  Null and wordless texts hold
    nothing and match nothing.

    Returns one row per input document: ``doc_id``, ``n_words``, ``n_hit``
    (words inside passages), ``items`` (sorted ids, as strings, with exact
    passages) and ``near_items`` (ids of which at least ``near_share`` of the
    words around a rare term lie as close to it in the document, in any
    order).  Repeated rows and ids stay apart; items that share an id count once.

    Postings are kept only for the rarest term of each window and the few
    rarest of each item, counted over all documents.  A posting is joined to the items by its term, and extended
    over the aligned terms on both sides as far as they agree.
    """
    anchors = stage(_anchors(items.select("item_id", "text"), docs.select("text"), window), "anchors")
    index = positional_index(docs, anchors, window - 1)
    left, right = _agreeing(F.col("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    around = F.array_distinct(F.concat("item_before", "item_after"))
    shared = F.size(F.array_intersect(around, F.concat("before", "after")))
    met = index.where("term is not null").join(anchors, "term").select(
        "row", F.col("item_id").cast("string").alias("item_id"), "least", left.alias("left"), right.alias("right"),
        "position", (shared >= near_share * F.size(around)).alias("near"))
    exact = F.col("left") + F.col("right") + 1 >= F.col("least")
    hit = F.struct((F.col("position") - F.col("left")).alias("first"),
                   (F.col("position") + F.col("right") + 1).alias("end"))
    found = met.where(exact | F.col("near")).groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(exact, hit))).alias("hits"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~exact, F.col("item_id")))).alias("near_items"))
    none = F.array().cast("array<string>")
    return index.where("term is null").select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near_items", "items"), none).alias("near_items"))


def _covered(spans: Column) -> Column:
    """Positions that sorted spans cover together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["first"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["end"]).alias("end")), lambda s: s["n"])
