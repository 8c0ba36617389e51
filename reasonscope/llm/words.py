"""Words of whole texts inside Arrow batches, and the byte alphabet of public BPE vocabularies.

A word is a run of characters other than the six ASCII white-space characters, with A-Z in lower
case. A batch of texts becomes one vocabulary plus an array of word numbers, so that whatever is
costly (hashing, tokenising, scoring) is done once per distinct word and looked up per occurrence.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


@dataclass
class WordBatch:
    """``ids[ends[i-1]:ends[i]]`` are text i's words, as positions in ``vocabulary``."""

    ids: np.ndarray
    ends: np.ndarray
    vocabulary: list[str]

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate(([0], self.ends[:-1])).astype(np.int64)

    @property
    def text_of_word(self) -> np.ndarray:
        """For each word occurrence, the number of its text."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def _numbered(texts: pa.Array) -> WordBatch:
    """Words between ASCII white space, numbered by their first occurrence."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    vocabulary = coded.dictionary.to_pylist()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    if "" in vocabulary:  # what the split leaves before leading and after trailing white space
        kept = ids != vocabulary.index("")
        ends = np.concatenate(([0], np.cumsum(kept)))[ends]
        ids = ids[kept]
    return WordBatch(ids, ends, vocabulary)


def split_words(texts: pa.Array, lower: bool = True) -> WordBatch:
    """Split texts into words; a null text has none."""
    filled = pc.fill_null(texts, "")
    return _numbered(pc.ascii_lower(filled) if lower else filled)


#: ASCII capitals become small letters; ASCII characters that are neither letters nor digits, spaces.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_terms(texts: pa.Array) -> WordBatch:
    """Split texts into runs of letters and digits, A-Z in lower case; all characters beyond ASCII count as letters.

    The vocabulary may hold an empty string, which no text uses.
    """
    filled = pc.fill_null(texts, "")
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int32)[filled.offset : filled.offset + len(texts) + 1]
    plain = (bytes(data.slice(ends[0], ends[-1] - ends[0])) if data else b"").translate(TERM_BYTES)
    return _numbered(pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(plain)))


def release_memory() -> None:
    """Give freed memory back to the machine.

    Spark keeps its Python processes from task to task, and their allocators keep what tasks have
    freed, so that every stage would weigh on the stages after it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that no piece holds much more than ``size`` bytes of text.

    A single longer text stays whole in a piece of its own.
    """
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


def id_remainder(id_column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed split that needs no state.

    A null id counts as the text 'null'.
    """
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("null")).cast("binary")) % divisor


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in byte-level BPE vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
