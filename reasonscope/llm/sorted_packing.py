"""Packed token-id matrices by best-fit-decreasing packing.

Documents are tokenised, cut without loss where they exceed a sequence, and packed longest first:
each piece goes to the sequence that it fills best, found in a segment tree over amounts of free
space. Every result row is one training sequence in binary form, ready to be read as an array:
its token ids, positions that restart with every piece, and the cumulative piece lengths that
variable-length attention needs.

Sequences are packed within blocks of documents as they are read, so nothing is shuffled, and a
block's tokens fit in memory however large the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reasonscope.llm.tokens import WordTokenizer, word_tokenizer
from reasonscope.llm.words import slices

#: Text packed together. Larger blocks leave fewer part-filled sequences.
BLOCK_BYTES = 16 << 20
#: Sequences that are filled and returned at once.
SEQUENCES = 256

SCHEMA = ("sequence_id long, length int, token_ids binary, position_ids binary, cu_seqlens array<int>, "
          "doc_ids array<long>, pieces array<int>")


class FreeSpace:
    """Open sequences by free space: a segment tree whose leaves count sequences with that much."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, sequence: int, free: int) -> None:
        self.sequences[free].append(sequence)
        self._count(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (sequence, free space) with the least space that is enough."""
        node = needed + self.leaves
        if not self.counts[node]:
            # Up to the first ancestor with something to its right, then down along its left edge.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        free = node - self.leaves
        self._count(free, -1)
        return self.sequences[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, longest pieces first; no piece exceeds ``capacity``."""
    space, made = FreeSpace(capacity), 0
    placed = np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = space.take(length)
        if found is None:
            found, made = (made, capacity), made + 1
        placed[i] = found[0]
        if found[1] > length:
            space.add(found[0], found[1] - length)
    return placed


def _encode(encoder: WordTokenizer, texts: pa.RecordBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(token ids of all texts, each closed by the end id; where each text starts in them)."""
    ids, ends, total = [], [np.zeros(1, dtype=np.int64)], 0
    for part in slices(iter([texts]), "text", BLOCK_BYTES // 4):
        own, cuts = encoder.encode(part.column("text"))
        ids.append(np.insert(own, cuts, end_id))
        ends.append(cuts + np.arange(1, len(cuts) + 1) + total)
        total += len(ids[-1])
    return np.concatenate(ids), np.concatenate(ends)


def _sequences(batch: pa.RecordBatch, encoder: WordTokenizer, capacity: int, end_id: int, first_id: int) -> Iterator[pa.RecordBatch]:
    """The packed sequences of a block of documents, some at a time."""
    ids, bounds = _encode(encoder, batch, end_id)
    sizes = np.diff(bounds)
    # Cut each document into pieces: where they start in ``ids``, and how long they are.
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = bounds[doc] + number * capacity
    length = np.minimum(sizes[doc] - number * capacity, capacity)

    placed = best_fit_decreasing(length, capacity)
    order = np.argsort(placed, kind="stable")
    doc, number, start, length, placed = (x[order] for x in (doc, number, start, length, placed))
    for first in range(0, int(placed[-1]) + 1, SEQUENCES):
        at = slice(*np.searchsorted(placed, [first, first + SEQUENCES]))
        yield _matrices(ids, batch.column("id").take(pa.array(doc[at])), number[at], start[at], length[at], placed[at] - first,
                        capacity, end_id, first_id + first)


def _matrices(ids: np.ndarray, docs: pa.Array, number: np.ndarray, start: np.ndarray, length: np.ndarray, placed: np.ndarray,
              capacity: int, end_id: int, first_id: int) -> pa.RecordBatch:
    """Result rows of the sequences that ``placed`` numbers from 0."""
    heads = np.flatnonzero(np.diff(placed, prepend=-1))
    total = np.add.reduceat(length, heads)
    offset = np.cumsum(length) - length
    offset -= np.repeat(offset[heads], np.diff(heads, append=len(placed)))

    position = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    row, column = np.repeat(placed, length), np.repeat(offset, length) + position
    tokens = np.full((len(heads), capacity), end_id, dtype="<u4")
    positions = np.zeros((len(heads), capacity), dtype="<u4")
    tokens[row, column] = ids[np.repeat(start, length) + position]
    positions[row, column] = position

    borders = np.append(heads, len(placed)).astype(np.int32)
    with_zero = borders + np.arange(len(borders), dtype=np.int32)
    cumulative = np.insert(offset + length, heads, 0)
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(len(heads)) + first_id), pa.array(total, pa.int32()),
        pa.array([r.tobytes() for r in tokens], pa.binary()), pa.array([r.tobytes() for r in positions], pa.binary()),
        pa.ListArray.from_arrays(with_zero, pa.array(cumulative, pa.int32())),
        pa.ListArray.from_arrays(borders, docs), pa.ListArray.from_arrays(borders, pa.array(number, pa.int32())),
    ], ["sequence_id", "length", "token_ids", "position_ids", "cu_seqlens", "doc_ids", "pieces"])


def packed_matrices(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per training sequence of ``capacity`` tokens.

    ``token_ids`` and ``position_ids`` hold little-endian unsigned 32-bit numbers; past ``length``
    they are padding. Piece i lies between ``cu_seqlens[i]`` and ``cu_seqlens[i + 1]`` and is piece
    ``pieces[i]`` of document ``doc_ids[i]``; a document's pieces in order are its token ids and
    ``end_id``. A null or empty text is the end id alone; repeated rows are packed each; a null id
    stays null; other columns are ignored; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, encoder = TaskContext.get().partitionId() << 32, word_tokenizer(tokenizer)
        for batch in slices(batches, "text", BLOCK_BYTES):
            for packed in _sequences(batch, encoder, capacity, end_id, first):
                yield packed
                first += packed.num_rows

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, SCHEMA)
