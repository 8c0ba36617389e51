"""Packing documents into fixed-length training sequences by bounded-space best fit.

Pieces arrive one by one. Each goes to the open sequence that it fills best; a fixed number of
sequences is open at a time, found through a bitset with one bit for each amount of free space.
When no open sequence has room and all places are taken, the fullest one closes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reasonscope.llm.tokens import word_tokenizer
from reasonscope.llm.words import slices
from reasonscope.sources import storage

OPEN_SEQUENCES = 256
#: Pieces per packing task. Each task leaves some sequences partly filled, so tasks are large;
#: a piece is only a few numbers here.
PIECES_PER_TASK = 200_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Sequences of ``capacity`` tokens, at most ``open_limit`` of them open."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.open = 0
        self.made = 0
        self.free = 0  # bit f: some open sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset in it) of the next piece."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.open_limit:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if not self.by_free[left]:
                self.free |= 1 << left
            self.by_free[left].append(sequence)
            self.open += 1
        return sequence, self.capacity - free


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of ``capacity``; the last may be shorter.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in slices(batches, "text"):
            ids, ends = encoder.encode(batch.column("text"))
            rows, first = [], 0
            for doc, end in zip(batch.column("id").to_pylist(), ends.tolist(), strict=True):
                own = np.append(ids[first:end], end_id).astype("<u4")
                first = end
                rows += [(doc, k, k * capacity, len(part), zlib.crc32(part.tobytes()))
                         for k, part in enumerate(own[i : i + capacity] for i in range(0, len(own), capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3),
                                                strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, open_limit: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, in the order in which they come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, open_limit), TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                places = np.array([packer.place(n) for n in batch.column("length").to_pylist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                                                 [*batch.schema.names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Where every piece of every document goes: sequence and offset, without gaps from 0.

    A null or empty text is one piece holding only the end id. Only texts of more than ``capacity``
    ids are cut. Repeated rows are packed each; a null id stays null; other columns are ignored;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "pieces")
    tokenized_pieces(docs, tokenizer, capacity, id_col=id_col, text_col=text_col).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    return pack_pieces(pieces.repartition(max(1, math.ceil(pieces.count() / PIECES_PER_TASK))), capacity)
