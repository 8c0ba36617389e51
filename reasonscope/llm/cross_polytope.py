"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over) turns a unit
vector, and its hash is the signed axis that it then points along most. Every vector is indexed in
several tables with a rotation each. A query looks into the buckets of the axes it points along
best (multiprobe); what it finds in any table is ranked by exact inner products. Vectors of very
different lengths are indexed in bands of similar length, so that a few long ones do not crowd the
others into one bucket.

A stated query set is searched against all rows in tiles: a block of rows with its tables, and a
block of queries. Rows are shuffled once per block of queries; tiles are of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROBES = 8, 16
BLOCK_ROWS = 8192
#: The longest vector of a band is less than this many times as long as its shortest.
BAND = 2.0
#: Inner products in single precision are off by less than this, relative to the vectors' lengths.
SINGLE_ERROR = 1e-4


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        width *= 2
    return x / math.sqrt(x.shape[1])


def axis_scores(unit: np.ndarray, table: int) -> np.ndarray:
    """How far each row points along each signed axis after the table's rotation."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    signs = np.random.default_rng(table).choice(np.array([-1, 1], dtype=np.float32), (3, size))
    turned = np.zeros((len(unit), size), dtype=np.float32)
    turned[:, : unit.shape[1]] = unit
    for flips in signs:
        turned = _hadamard(turned * flips)
    return np.hstack([turned, -turned])


class Bands:
    """A block of vectors with an index for each band of similar length."""

    def __init__(self, vectors: np.ndarray, tables: int = TABLES):
        lengths = np.linalg.norm(vectors / np.abs(vectors).max(), axis=1)
        band = np.floor(np.log(lengths.max() / lengths) / np.log(BAND) + 1e-9)
        self.rows = [np.flatnonzero(band == b) for b in np.unique(band)]
        self.indexes = [Index(vectors[rows], tables) for rows in self.rows]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, probes: int = PROBES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and exact inner products of each query's k best candidates in every band."""
        found = []
        for rows, index in zip(self.rows, self.indexes, strict=True):
            at = np.minimum(np.searchsorted(rows, own), len(rows) - 1)
            found.append(index.search(queries, np.where(rows[at] == own, at, -1), k, probes))
        for parts in zip(*found, strict=True):
            yield (np.concatenate([rows[near] for rows, (near, _) in zip(self.rows, parts, strict=True)]),
                   np.concatenate([scores for _, scores in parts]))


class Index:
    """Hash tables over vectors of similar length."""

    def __init__(self, vectors: np.ndarray, tables: int = TABLES):
        self.vectors, self.single = vectors, vectors.astype(np.float32)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.longest = self.lengths.max()
        # Rows of unequal length get one more coordinate that makes them equally long, so that the
        # angle to a query follows the inner product.
        self.uneven = self.lengths.min() < self.longest * (1 - 1e-6)
        unit = vectors / self.longest
        if self.uneven:
            rest = np.sqrt(np.maximum(1 - (self.lengths / self.longest) ** 2, 0))
            unit = np.hstack([unit, rest[:, None]])
        self.buckets = [axis_scores(unit, t).argmax(axis=1) for t in range(tables)]

    def search(self, queries: np.ndarray, own: list, k: int, probes: int = PROBES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and exact inner products of each query's k best candidates (more if the last ties).

        ``own`` holds, for each query, the row to leave out or -1.
        """
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        if self.uneven:
            unit = np.hstack([unit, np.zeros((len(unit), 1))])
        probed = []
        for table in range(len(self.buckets)):
            scores = axis_scores(unit, table)
            hit = np.zeros(scores.shape, dtype=bool)
            np.put_along_axis(hit, np.argpartition(-scores, min(probes, scores.shape[1] - 1), axis=1)[:, :probes], True, 1)
            probed.append(hit)
        for i, query in enumerate(queries):
            found = np.zeros(len(self.vectors), dtype=bool)
            for hit, bucket in zip(probed, self.buckets, strict=True):
                found |= hit[i][bucket]
            if np.count_nonzero(found) <= k:  # too few besides the query itself: rank all rows
                found[:] = True
            if own[i] >= 0:
                found[own[i]] = False
            rows = np.flatnonzero(found)
            if len(rows) > k:
                near = self.single[rows] @ query.astype(np.float32)
                least = np.partition(near, len(near) - k)[len(near) - k]
                rows = rows[near >= least - 2 * SINGLE_ERROR * self.longest * np.linalg.norm(query)]
            yield rows, (self.vectors[rows] * query).sum(axis=1)


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, each once, and their vectors."""
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    vectors = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, vectors.astype(np.float64).reshape(table.num_rows, -1)[first]


def nearest(rows: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k rows found nearest to each query row by inner product, itself left out.

    Returns (query_id, rank, vec_id, score), ties to the smaller id. Vectors that are null, zero,
    hold null or non-finite numbers, or are not of the table's usual length take no part, nor do
    rows with a null id. An exactly repeated row counts once. Other columns are ignored; an empty
    table gives an empty result.
    """
    usable = (rows.withColumns({"id": F.col(id_col).cast("long"), "vector": F.col(vector_col).cast("array<double>"),
                                "asks": F.coalesce(is_query, F.lit(False))})
              .select("id", "vector", "asks")
              .filter(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
                      & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    size = usable.agg(F.count("*"), F.count_if("asks"), F.mode(F.size("vector"))).first()
    blocks, query_blocks = (max(1, math.ceil(n / BLOCK_ROWS)) for n in size[:2])
    usable = usable.filter(F.size("vector") == (size[2] or 0))

    def block(seed: int, count: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    stored = (usable.select("id", "vector", block(1, blocks).alias("block"), every(query_blocks).alias("query_block")))
    asked = (usable.filter("asks").select("id", "vector", block(2, query_blocks).alias("by"), every(blocks).alias("against")))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = ([], [], [])
        if rows.num_rows and queries.num_rows:
            (ids, vectors), (query_ids, query_vectors) = _arrays(rows), _arrays(queries)
            at = np.searchsorted(ids, query_ids)
            own = np.where(ids[np.minimum(at, len(ids) - 1)] == query_ids, at, -1)
            for query, (near, scores) in zip(query_ids, Bands(vectors, tables).search(query_vectors, own, k, probes), strict=True):
                best = np.lexsort((ids[near], -scores))[:k]
                for column, values in zip(found, (np.full(len(best), query), ids[near][best], scores[best]), strict=True):
                    column.append(values)
        columns = [np.concatenate(c) if c else [] for c in found]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (stored.groupBy("block", "query_block").cogroup(asked.groupBy("against", "by"))
            .applyInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
