"""Pack token ids into fixed-length sequences with a bounded number of open windows."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.tokens import encoded

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
#: Sequence numbers of one partition stay below this.
SEQUENCES_PER_PARTITION = 1 << 33


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens))


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)


def pack(documents: Iterable[tuple[int | None, np.ndarray]], length: int, open_windows: int) -> Iterator[list[Piece]]:
    """Sequences of pieces, from a stream of (id, token ids).

    A document goes whole into the open window that it fills best.  If none
    has room and no further window may open, the fullest window is topped up
    with the document's head and emitted.  So every sequence but the last ones
    is full, and at most ``open_windows`` windows are held.  At the end the
    windows left over are merged into full sequences; the rest is cut into
    sequences whose lengths are powers of two, which need no padding.
    """
    windows: list[Window] = []
    for doc_id, ids in documents:
        piece = Piece(doc_id, 0, ids, len(ids))
        while len(piece.ids) >= length:
            head, piece = piece.split(length)
            yield [head]
        while len(piece.ids):
            fitting = [w for w in windows if w.room >= len(piece.ids)]
            if fitting:
                window = min(fitting, key=lambda w: w.room)
                window.add(piece)
                if not window.room:
                    windows.remove(window)
                    yield window.pieces
                break
            if len(windows) < open_windows:
                windows.append(Window(length))
                continue
            fullest = min(windows, key=lambda w: w.room)
            head, piece = piece.split(fullest.room)
            fullest.add(head)
            windows.remove(fullest)
            yield fullest.pieces
    yield from _merged(windows, length)


def _merged(windows: list[Window], length: int) -> Iterator[list[Piece]]:
    pieces = [p for w in sorted(windows, key=lambda w: w.room) for p in w.pieces]
    left = sum(len(p.ids) for p in pieces)
    while left:
        size = min(length, 1 << left.bit_length() - 1)
        left -= size
        sequence = []
        while size:
            piece = pieces.pop(0)
            if len(piece.ids) > size:
                piece, rest = piece.split(size)
                pieces.insert(0, rest)
            sequence.append(piece)
            size -= len(piece.ids)
        yield sequence


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 4096, end_id: int = 2,
                   open_windows: int = 64) -> DataFrame:
    """Tokenize and pack all documents into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    ``vocabulary`` is the path of a word-level ``tokenizers`` file on every
    executor, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    ``end_id`` follows the ids of every document, so a null or empty text still
    gives one token.  Each token lies in exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, and its ``sequence_id`` and ``offset`` there.  Repeated or
    null ids are packed like others.  ``length`` must be a power of two.

    Each partition is packed as a stream, without a shuffle; a task holds one
    batch of texts and ``open_windows`` windows.
    """
    if length < 1 or length & length - 1:
        raise ValueError("length must be a power of two")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents():
            for batch in batches:
                ids = batch.column(0).to_pylist()
                yield from zip(ids, encoded((x.as_py() for x in batch.column(1)), path, end_id))

        rows, tokens = [], 0
        sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        for sequence in pack(documents(), length, open_windows):
            offset = 0
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence_id, offset))
                offset += len(p.ids)
            sequence_id, tokens = sequence_id + 1, tokens + offset
            if tokens > 1 << 20:
                yield _batch(rows)
                rows, tokens = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        packed, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
