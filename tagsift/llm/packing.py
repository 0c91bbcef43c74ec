"""Packing of documents into fixed-length training sequences.

Every document is tokenized, closed with an end token and placed into
sequences of at most ``capacity`` tokens.  Only documents that are longer than
a sequence are cut.  Placement is online best fit with bounded space: a fixed
number of sequences stays open, a bitset keyed by free space finds the one
that a piece fills best, and when a new sequence has to be opened while all
places are taken, the fullest one closes.

Each task packs the rows of its own partition in one pass, so tokens are never
shuffled and memory holds one slice of documents plus the open sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagsift.llm.tokens import word_tokenizer

PIECE_FIELDS = [
    ("piece", pa.int32(), T.IntegerType()),
    ("start", pa.int64(), T.LongType()),
    ("length", pa.int64(), T.LongType()),
    ("ids", pa.binary(), T.BinaryType()),
    ("sequence_id", pa.int64(), T.LongType()),
    ("offset", pa.int64(), T.LongType()),
]


class OpenSequences:
    """The open sequences of one task, found by free space through a bitset."""

    def __init__(self, capacity: int, places: int, first_id: int = 0):
        self.capacity = capacity
        self.places = places
        self.next_id = first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_bits = 0
        self.n_open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the fullest open sequence that has room: (sequence id, offset)."""
        roomy = self.free_bits >> length
        if roomy:
            free = length + (roomy & -roomy).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.n_open == self.places:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_bits |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences, after one shorter first piece."""
    first = length % capacity if length > capacity else length
    starts = ([0] if first else []) + list(range(first, length, capacity))
    return [(s, min(capacity, length - s) if s or not first else first) for s in starts]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    open_sequences: int = 4096,
    look_ahead: int = 4096,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; ``start`` counts the document's ids before the piece.  The pieces
    of a sequence lie at ``offset`` without gaps, from 0.  Documents are placed
    longest first within slices of ``look_ahead`` rows.

    Null and empty texts are packed as the end token alone.  Null ids are kept,
    repeated rows are packed once each, other columns are ignored, and an empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, look_ahead):
                part = batch.slice(at, look_ahead)
                encoded = [ids + end for ids in tokenizer.encode(part.column(1).to_pylist())]
                pieces = [
                    (n, row, k, start)
                    for row, ids in enumerate(encoded)
                    for k, (start, n) in enumerate(cut(len(ids) // 4, capacity))
                ]
                pieces.sort(key=lambda p: -p[0])
                placed = [sequences.place(n) for n, *_ in pieces]
                rows = pa.array([row for _, row, _, _ in pieces], pa.int64())
                columns = [
                    [k for _, _, k, _ in pieces],
                    [start for *_, start in pieces],
                    [n for n, *_ in pieces],
                    [encoded[row][4 * s : 4 * (s + n)] for n, row, _, s in pieces],
                    [sequence for sequence, _ in placed],
                    [offset for _, offset in placed],
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows)]
                    + [pa.array(c, kind) for c, (_, kind, _) in zip(columns, PIECE_FIELDS)],
                    [id_col, *(name for name, _, _ in PIECE_FIELDS)],
                )

    schema = T.StructType([docs.schema[id_col]] + [T.StructField(n, t) for n, _, t in PIECE_FIELDS])
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(pack, schema)
