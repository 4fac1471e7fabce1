"""Find repeated paragraphs by MinHash banding, exact verification and components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.components import connected_components
from telemetron.llm.staging import stage

#: Multiplier of the rolling hash.
_FACTOR = 0x9E3779B97F4A7C15


def band_shape(similarity: float, recall: float, most_rows: int = 5) -> tuple[int, int]:
    """Bands and rows per band that find a pair of the given similarity with at least ``recall``.

    More rows make chance collisions rarer.  The largest number of rows is
    taken that needs no more than 100 hash functions.
    """
    for rows in range(most_rows, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))
        if bands * rows <= 100:
            return bands, rows
    raise ValueError("no band shape reaches this recall")


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes, built from those of half the size."""
    if size < 2 or len(words) < size:
        return words[: len(words) if size == 1 else 0]
    half = size // 2
    rolled = _rolled(words, half)
    rolled = rolled[:-half] * np.uint64(pow(_FACTOR, half, 1 << 64)) + rolled[half:]
    return rolled[:-1] * np.uint64(_FACTOR) + words[size - 1 :] if size % 2 else rolled


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = best(values[:-width], values[width:]), 2 * width
    return best(values[: len(values) - size + width], values[size - width :])


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct 32-bit hashes of the word shingles of one line."""
    return np.unique((_mixed(_rolled(words, min(size, len(words)))) >> np.uint64(32)).astype(np.uint32))


def _passages(words: np.ndarray, size: int, guaranteed: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of chosen runs of ``size`` words.

    The run with the lowest hash among neighbours is chosen, so two texts that
    share ``guaranteed`` words in a row choose a common run among them.
    """
    hashes = _mixed(_rolled(words, size))
    if not len(hashes):
        return np.empty(0, np.int64), hashes
    near = min(guaranteed - size + 1, len(hashes))
    edge = np.zeros(near - 1, np.uint64)
    lowest = np.concatenate([edge, _sliding(np.minimum, hashes, near), edge])
    chosen = np.flatnonzero(_sliding(np.maximum, lowest, near) == hashes)
    _, once = np.unique(hashes[chosen], return_index=True)
    chosen = np.sort(chosen[once])
    return chosen, hashes[chosen]


def paragraphs(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, shingle_words: int = 5,
               min_words: int = 25, passage_words: int = 50) -> DataFrame:
    """Lines of every text, staged with what finds their copies.

    Columns: ``id`` (unique), ``doc_id``, ``line`` (number in the text),
    ``n_words``, ``words`` and ``passages`` (first word in the text, and hash,
    of chosen runs of words that begin in the line), and, for lines of
    ``min_words`` or more words, ``key`` (hash of the whole line),
    ``shingles`` and the MinHash ``bands``.  Other lines are left out if no
    chosen run begins in them.
    """
    bands, rows = band_shape(similarity, recall)
    seeds = np.random.default_rng(7)
    factors = seeds.integers(0, 1 << 63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = seeds.integers(0, 1 << 63, (bands * rows, 1), np.uint64)

    def banded(shingles: np.ndarray) -> list[int]:
        lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for part in range(0, len(shingles), 4096):  # bounds memory for very long lines
            hashes = shingles[part : part + 4096].astype(np.uint64) * factors + shifts
            lowest = np.minimum(lowest, hashes.min(axis=1))
        return [xxhash.xxh64_intdigest(b.tobytes(), i) >> 1 for i, b in enumerate(lowest.reshape(bands, rows))]

    def lines_of(text: bytes) -> Iterator[tuple]:
        lines = text.split(b"\n")
        split = [line.lower().split() for line in lines]
        ends = np.cumsum([len(words) for words in split])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, ends[-1])
        firsts, runs = _passages(hashes, _RUN_SHARE * passage_words // 100, passage_words)
        bounds = np.searchsorted(firsts, [0, *ends])
        for number, line in enumerate(lines):
            n_words, here = len(split[number]), slice(bounds[number], bounds[number + 1])
            own = (None, None, None)
            if n_words >= min_words:
                shingles = _shingles(hashes[ends[number] - n_words : ends[number]], shingle_words)
                own = xxhash.xxh64_intdigest(line.strip()) >> 1, shingles.view(np.int32), banded(shingles)
            if own[0] is not None or here.start < here.stop:
                yield number, n_words, firsts[here], runs[here].view(np.int64), *own

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for line in lines_of(text.as_py() or b""):
                    out.append((doc_id, *line))
                    if len(out) == 5000:
                        yield _batch(out)
                        out = []
            if out:
                yield _batch(out)

    lines = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        found, "doc_id long, line int, n_words int, words array<int>, passages array<long>, key long, "
               "shingles array<int>, bands array<long>")
    return stage(lines.select(F.monotonically_increasing_id().alias("id"), "*"), "paragraphs")


#: Length of the compared runs, in percent of the passages that are surely found.  Longer runs are more of them.
_RUN_SHARE = 64
_ARROW = pa.schema([("doc_id", pa.int64()), ("line", pa.int32()), ("n_words", pa.int32()), ("words", pa.list_(pa.int32())),
                    ("passages", pa.list_(pa.int64())), ("key", pa.int64()), ("shingles", pa.list_(pa.int32())),
                    ("bands", pa.list_(pa.int64()))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _verified(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets have a Jaccard similarity of ``similarity`` or more."""
    sets = classes.select("id", "shingles")
    both = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "sa"}), "a").join(
        sets.withColumnsRenamed({"id": "b", "shingles": "sb"}), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(shared >= similarity * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _pairs_by_rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``root`` that may reach ``similarity``; none that does is missing.

    ``sets`` has ``id``, ``root`` and ``shingles``.  Two sets that similar share
    one of their rarest shingles, so each is listed only under a few of these.
    A passage that very many lines contain is no reason to compare them.
    """
    each = sets.select("id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = stage(each.groupBy("shingle").agg(F.count("*").alias("often")), "frequencies")
    ranked = each.join(often.where("often > 1"), "shingle", "left").groupBy("id", "root", "n").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("often", F.lit(1)).alias("often"), "shingle"))).alias("ranked"))
    # The longer set of a pair needs a longer list, because the shorter one bounds what they share.
    longer = F.col("n") - F.ceil(similarity * F.col("n") - 1e-9) + 1
    shorter = F.col("n") - F.ceil(2 * similarity / (1 + similarity) * F.col("n") - 1e-9) + 1
    listed = stage(ranked.select("id", "root", "n", shorter.alias("shorter"), F.posexplode(
        F.slice("ranked", F.lit(1), longer.cast("int"))).alias("at", "x")).where("x.often > 1").select(
            "id", "root", "n", "at", (F.col("at") < F.col("shorter")).alias("short"), "x.shingle"), "rarest")
    # What two sets share lies at or after the first shingle that they share.
    enough = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= similarity / (1 + similarity) * (
        F.col("a.n") + F.col("b.n")) - 1e-9
    a, b = listed.where("short").alias("a"), listed.alias("b")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root"))
                  & (F.struct("a.n", "a.id") < F.struct("b.n", "b.id")) & (F.col("a.n") >= similarity * F.col("b.n") - 1e-9) & enough
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _groups(lines: DataFrame, similarity: float) -> DataFrame:
    """The lines of groups of two or more: ``id``, ``doc_id``, ``line``, ``n_words``, and ``first``, the group's first."""
    first = stage(lines.groupBy("key").agg(F.min("id").alias("id")), "classes")
    entries = lines.select("id", "key", F.explode("bands").alias("band"))
    # Equal lines share all bands, so only bands with different keys tell anything.
    shared = stage(entries.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where(
        "low != high").select("band"), "bands")
    near = stage(entries.join(shared, "band").select("band", "id").join(first.select("id"), "id", "left_semi"), "near")
    listed = stage(near.join(near.groupBy("band").agg(F.min("id").alias("leader")), "band").select("band", "id", "leader"), "listed")
    # Most lines share no band with another, so shingles are shuffled only for those that do.
    candidates = stage(lines.select("id", "shingles").join(listed.select("id").distinct(), "id", "left_semi"), "candidates")
    to_leader = listed.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stage(_verified(to_leader, candidates, similarity), "links")
    groups = connected_components(links)

    member = listed.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("root", "id").alias("root"))
    member = stage(member, "members")
    split = member.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    unsettled = stage(member.join(split, "band", "left_semi").select("id", "root").distinct(), "unsettled")
    sets = stage(candidates.join(unsettled, "id"), "sets")
    more = stage(_verified(_pairs_by_rare_shingles(sets, similarity), sets, similarity), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = first.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", F.coalesce("root", "id").alias("root"))
    named = stage(named, "groups")
    placed = stage(lines.select("id", "doc_id", "line", "n_words", "key").join(named, "key").drop("key"), "placed")
    heads = stage(placed.groupBy("root").agg(F.count("*").alias("n"), F.min_by(
        F.struct("id", "doc_id", "line"), "id").alias("first")).where("n > 1"), "heads")
    return placed.join(heads, "root").select("id", "doc_id", "line", "n_words", "first")


def _shared_passages(lines: DataFrame, gone: DataFrame, words: int) -> DataFrame:
    """Chosen runs of ``words`` words that several lines, without those ``gone``, contain, with the ``first`` place of each."""
    runs = lines.select("id", "doc_id", "line", F.explode(F.arrays_zip("words", "passages")).alias("run")).select(
        "id", "doc_id", "line", F.col("run.words").alias("word"), F.col("run.passages").alias("passage"))
    repeated = stage(runs.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage"), "repeated")
    # Only repeated runs meet the removed lines; those that are left once do not repeat any more.
    places = stage(runs.join(repeated, "passage").join(gone, "id", "left_anti"), "places")
    heads = stage(places.groupBy("passage").agg(F.count("*").alias("n"), F.min(F.struct("id", "word", "doc_id", "line")).alias(
        "first")).where("n > 1").drop("n"), "heads")
    return places.join(heads, "passage").select("id", "doc_id", "line", "word", F.lit(words).alias("n_words"), "first")


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999, shingle_words: int = 5,
                        min_words: int = 25, passage_words: int = 50) -> DataFrame:
    """Paragraphs that repeat, exactly or nearly, with the occurrence to keep.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A
    paragraph is a line of at least ``min_words`` words.  Paragraphs are linked
    if the Jaccard similarity of their ``shingle_words``-word shingles is
    ``similarity`` or more; linked ones form a group.  A pair at the threshold
    is found with probability ``recall``, a closer one almost surely.

    Returns one row per paragraph of a group with two or more: ``doc_id``,
    ``line``, ``n_words``, ``first_doc_id`` and ``first_line`` (the group's
    first in input order) and ``removed`` (false for that one).  Null, empty
    and short texts have no paragraphs.  Repeated rows repeat each other.

    Lines that stay may still share a passage while the rest of them differs.
    Runs of about two thirds of ``passage_words`` words are compared for this,
    across line ends and without regard to case.  Any passage of
    ``passage_words`` words or more that occurs in two texts has such a run.
    Each gives a row of the same columns, with ``word``, the number of its
    first word in the text; ``word`` is null for whole paragraphs.

    Equal lines form one class, so a band lists each text once.  Members of a
    band are first compared with one leader.  Members of bands that this leaves
    in different groups are then joined by their rarest shingles.  So neither
    large sets of near copies nor passages in very many lines need a comparison
    of all pairs, and no link between groups is lost.
    """
    lines = paragraphs(docs, similarity, recall, shingle_words, min_words, passage_words)
    whole = stage(_groups(lines.where("key is not null"), similarity), "whole")
    gone = stage(whole.where("id != first.id").select("id"), "gone")
    shared = _shared_passages(lines, gone, _RUN_SHARE * passage_words // 100)
    columns = ["doc_id", "line", "n_words", F.col("first.doc_id").alias("first_doc_id"),
               F.col("first.line").alias("first_line")]
    return whole.select(*columns, (F.col("id") != F.col("first.id")).alias("removed"), F.lit(None).cast("int").alias("word")).union(
        shared.select(*columns, (F.struct("id", "word") != F.struct("first.id", "first.word")).alias("removed"), "word"))
