"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, whether the bit is set in over half of the hashes of the
text's word shingles. Fingerprints that differ in few bits are found without comparing all pairs: the
fingerprint is cut into so many segments that two fingerprints within the distance differ in at
most one bit of some segment. A table lists the fingerprints under each of their segments; each
fingerprint looks up all segments within one bit of its own, and what it finds is compared in full.

A large family of near copies can share a segment. The entries of such a segment are divided by the
rest of the fingerprint, so that no entry holds more than a few neighbours and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reasonscope.llm.components import connected_components
from reasonscope.llm.words import slices
from reasonscope.sources import storage

SEED = 42
#: Different fingerprints that may share a segment before its entries are divided.
CROWD = 256
#: Shingle hashes whose bits are counted at once.
BIT_ROWS = 1 << 17


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a whole text as a signed 64-bit number; 0 if it has no words."""
    words = (text or b"").lower().split()
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words] * bool(words)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in runs), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BIT_ROWS):
        part = hashes[i : i + BIT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segments(max_bits: int) -> list[range]:
    """Bits of each segment: with two more bits of distance, one more segment is needed."""
    cuts = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    return [range(start, end) for start, end in zip(cuts, cuts[1:], strict=False)]


def _entries(prints: DataFrame, segments: list[range], vary: bool) -> DataFrame:
    """(fingerprint, segment, key) with each segment's bits as key.

    With ``vary`` also the keys with one set bit cleared. That reaches all keys one bit away from
    either side: of two keys that differ in one bit, one has it set.
    """
    masks = [(n, sum(1 << b for b in bits), 1 << bit if bit >= 0 else 0)
             for n, bits in enumerate(segments) for bit in ([-1, *bits] if vary else [-1])]
    table = F.array(*[F.struct(F.lit(n).alias("segment"), F.lit(_signed(mask)).cast("long").alias("mask"),
                               F.lit(_signed(bit)).cast("long").alias("bit")) for n, mask, bit in masks])
    rows = prints.select("fingerprint", F.explode(table).alias("m"))
    own = F.col("fingerprint").bitwiseAND(F.col("m.mask"))
    return (rows.filter(F.col("fingerprint").bitwiseAND(F.col("m.bit")) == F.col("m.bit"))
            .select("fingerprint", "m.segment", own.bitwiseXOR(F.col("m.bit")).alias("key")))


def _divide(entries: DataFrame, segments: list[range], radius: int) -> DataFrame:
    """Entries repeated for each value of the bits outside their segment that is up to ``radius`` bits away."""
    def balls(bits: range) -> Column:
        others = [b for b in range(64) if b not in bits]
        masks = [sum(1 << b for b in chosen) for size in range(radius + 1) for chosen in combinations(others, size)]
        return F.array(*[F.lit(_signed(m)).cast("long") for m in masks])

    others = [_signed(~sum(1 << b for b in bits) & (1 << 64) - 1) for bits in segments]
    rest = F.element_at(F.array(*[F.lit(m).cast("long") for m in others]), F.col("segment") + 1)
    ball = F.element_at(F.array(*[balls(bits) for bits in segments]), F.col("segment") + 1)
    return (entries.select("*", F.col("fingerprint").bitwiseAND(rest).alias("own"), F.explode(ball).alias("mask"))
            .select("fingerprint", "segment", "key", F.col("own").bitwiseXOR(F.col("mask")).alias("rest")))


def links(prints: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """All pairs (fingerprint, other) of different fingerprints at most ``max_bits`` apart, the larger first.

    Segments that more than ``crowd`` different fingerprints share are divided by their other bits.
    """
    segments = _segments(max_bits)
    prints = prints.select("fingerprint").distinct()
    table, probes = _entries(prints, segments, vary=False), _entries(prints, segments, vary=True)
    place = ["segment", "key"]
    crowded = table.groupBy(*place).count().filter(F.col("count") > crowd).select(*place)

    def met(listed: DataFrame, sought: DataFrame, on: list[str]) -> DataFrame:
        a, b = F.col("fingerprint"), F.col("other")
        return (sought.join(listed.withColumnRenamed("fingerprint", "other"), on)
                .filter((a != b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits))
                .select(F.greatest(a, b).alias("fingerprint"), F.least(a, b).alias("other")))

    few = met(table.join(crowded, place, "left_anti"), probes, place)
    many = met(*[_divide(side.join(crowded, place, "left_semi"), segments, (max_bits + 1) // 2) for side in (table, probes)],
               [*place, "rest"])
    return few.union(many).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each row's fingerprint (16 hex digits) and the smallest id its fingerprint links to.

    Links chain: a component holds everything reachable. Null and empty texts have fingerprint 0
    and link like any other; repeated rows give repeated results; rows with a null id are returned
    but name no component unless all its rows are null. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "simhash")
    fingerprints(docs, shingle, id_col, text_col).write.parquet(folder)
    rows = spark.read.parquet(folder)
    roots = connected_components(links(rows, max_bits))
    classes = (rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
               .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(classes.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias("doc_id"),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
