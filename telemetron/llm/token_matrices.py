"""Write texts as packed matrices of token ids, by best-fit-decreasing packing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.online_packing import SEQUENCES_PER_PARTITION
from telemetron.llm.tokens import encoded

_ARROW = pa.schema([
    ("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
    ("cu_seqlens", pa.list_(pa.int32())), ("input_ids", pa.binary()), ("position_ids", pa.binary())])
MATRICES = ("sequence_id long, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, "
            "input_ids binary, position_ids binary")


class CapacityTree:
    """Rows by free capacity; finds the fullest row that still has room for a size.

    The leaves of a segment tree stand for capacities from 0 to ``most`` and
    hold the rows that have them; inner nodes count the rows below.
    """

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, row: int, capacity: int) -> None:
        self._rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least capacity of ``size`` or more, and that capacity."""
        counts, node = self._counts, self._leaves + size
        if not counts[node]:
            while node & 1 or not counts[node + 1]:  # up, until a right neighbour holds rows
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node if counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._rows[capacity].pop(), capacity

    def _count(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += change
            node >>= 1


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers; pieces are placed from the largest to the smallest, each in the fullest row with room."""
    tree, rows = CapacityTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, room = tree.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.add(row, room - sizes[piece])
    return rows


def token_matrices(docs: DataFrame, vocabulary: str | None = None, length: int = 4096, end_id: int = 2,
                   pad_id: int = 0, block_tokens: int = 4_000_000) -> DataFrame:
    """Tokenize all documents and pack them into rows of ``length`` ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Every text is followed by ``end_id``, so null and empty texts give one id.
    Documents longer than a row are cut into full rows and a rest; no id is lost.

    Returns one row per matrix row: ``sequence_id``, ``input_ids`` (``length``
    little-endian unsigned 32-bit ids, padded with ``pad_id``), ``cu_seqlens``
    (bounds of its segments, from 0), ``doc_ids`` and ``doc_starts`` (each
    segment's document and the number of its ids before the segment), and
    ``position_ids`` (little-endian unsigned 32-bit, from 0 anew in each
    segment and in the padding).

    A task packs blocks of about ``block_tokens`` ids, one at a time, so memory
    is bounded and nothing is shuffled.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        for pieces in _blocks(batches, path, length, end_id, block_tokens):
            rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
            for at in range(0, len(rows), 256):
                some = rows[at : at + 256]
                yield _batch([_row(sequence_id + i, [pieces[p] for p in row], length, pad_id)
                              for i, row in enumerate(some)])
                sequence_id += len(some)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        packed, MATRICES)


def _blocks(batches, path, length, end_id, block_tokens) -> Iterator[list[tuple]]:
    pieces, held = [], 0
    for batch in batches:
        ids_of = encoded((x.as_py() for x in batch.column(1)), path, end_id)
        for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of):
            pieces += [(doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length)]
            held += len(ids)
            if held >= block_tokens:
                yield pieces
                pieces, held = [], 0
    if pieces:
        yield pieces


def _row(sequence_id: int, pieces: list[tuple], length: int, pad_id: int) -> tuple:
    sizes = [len(ids) for _, _, ids in pieces]
    padding = length - sum(sizes)
    ids = np.concatenate([*(ids for _, _, ids in pieces), np.full(padding, pad_id, "<u4")])
    positions = np.concatenate([np.arange(n, dtype="<u4") for n in (*sizes, padding)])
    return (sequence_id, [p[0] for p in pieces], [p[1] for p in pieces], np.cumsum([0, *sizes], dtype=np.int32),
            ids.tobytes(), positions.tobytes())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
