"""Ranked search of documents by their words, over bit-sliced Bloom signatures.

The index describes documents in groups of similar size. A document's signature is a Bloom filter
over its terms, and a group's signatures are stored sliced: one bitmap over the group's documents for
each bit position. Whether a document may hold a term is then the conjunction of two bitmaps, for
all documents of the group at once. Terms that occur at least twice, or four times, are in the
filter again under a key of their own, so that the filter also bounds how often a term occurs.

As signatures never miss a term, the weighted sum of a query's bitmaps is an upper bound of each
document's score. Documents whose bound reaches the best scores found so far are scored exactly from
their term counts, which the index holds as well; all others provably rank lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reasonscope.llm.words import slices, split_terms
from reasonscope.sources import storage

#: Occurrences from which a term has a key of its own in the signature, and an odd factor for each key's hash.
LEVELS = ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9))
#: Signature bits for each distinct term of a group's largest document. Its smallest has over half as many terms.
BITS_PER_TERM = 16
#: Documents of a group, the fewest terms that its signature is made for, and queries searched together.
GROUP, SMALLEST, QUERIES = 2048, 16, 1000

#: Each document's terms follow one another in ``terms`` (places in ``words``) and ``counts``; ``distinct`` says how many.
INDEX_SCHEMA = ("ids array<long>, sizes array<long>, distinct array<long>, bits long, slices binary, words array<string>, "
                "terms binary, counts binary")


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64)


def _bit_positions(words: list[str], factor: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in a signature of ``bits`` bits (a power of two) for each word."""
    mixed = np.fromiter((xxh64_intdigest(w) for w in words), np.uint64, len(words)) * np.uint64(factor)
    return tuple(((mixed >> np.uint64(shift)) % np.uint64(bits)).astype(np.int64) for shift in (40, 13))


def _groups(batch: pa.RecordBatch) -> Iterator[dict]:
    """Index rows for the texts of a batch that hold a term."""
    found = split_terms(batch.column("text"))
    size = max(len(found.vocabulary), 1)
    pairs, counts = np.unique(found.text_of_word * size + found.ids, return_counts=True)
    document, term = pairs // size, pairs % size
    distinct = np.bincount(document, minlength=len(found.ends))
    shelf = np.ceil(np.log2(np.maximum(distinct, SMALLEST))).astype(int)
    ids, sizes = batch.column("id"), np.diff(found.ends, prepend=0)
    for height in np.unique(shelf[distinct > 0]).tolist():
        shelved = np.flatnonzero((shelf == height) & (distinct > 0))
        for members in np.array_split(shelved, -(-len(shelved) // GROUP)):
            place = np.full(len(distinct), -1)
            place[members] = np.arange(len(members))
            own = place[document] >= 0
            used, terms = np.unique(term[own], return_inverse=True)
            words = [found.vocabulary[i] for i in used.tolist()]
            documents, times, bits = place[document[own]], counts[own], BITS_PER_TERM << height
            signatures = np.zeros((bits, len(members)), dtype=bool)
            for least, factor in LEVELS:
                often = times >= least
                for positions in _bit_positions(words, factor, bits):
                    signatures[positions[terms[often]], documents[often]] = True
            yield {"ids": ids.take(pa.array(members)).to_pylist(), "sizes": sizes[members], "distinct": distinct[members],
                   "bits": bits, "slices": np.packbits(signatures, axis=1).tobytes(), "words": words,
                   "terms": _packed(terms), "counts": _packed(times)}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of all documents, one row for each group of them.

    Texts without a term (null and empty ones too) and rows with a null id have no place in it;
    repeated rows are indexed each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"bits": pa.int64(), "slices": pa.binary(), "words": pa.list_(pa.string()), "terms": pa.binary(),
                 "counts": pa.binary()}
        for batch in slices(batches, "text"):
            for row in _groups(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[name]], kinds.get(name, pa.list_(pa.int64()))) for name in names], names)

    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    return rows.mapInArrow(run, INDEX_SCHEMA)


class Queries:
    """Some queries with the terms that they use between them, each of a query's terms once."""

    def __init__(self, rows: list[tuple[int | None, str]]):
        found = split_terms(pa.array([text for _, text in rows], pa.string()))
        used, terms = np.unique(found.ids, return_inverse=True)
        self.words = [found.vocabulary[i] for i in used.tolist()]
        self.ids = [item for item, _ in rows]
        self.terms = [np.unique(terms[a:b]) for a, b in zip(found.starts, found.ends, strict=True)]
        self.weights = np.zeros(len(self.words), dtype=np.int64)

    def count(self, index: DataFrame) -> tuple[int, int]:
        """Weigh the terms by the documents that hold them; returns (documents, terms of all documents)."""
        words = pa.array(self.words, pa.string())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(words) + 2, dtype=np.int64)
            for batch in slices(batches, "terms"):
                for row in range(batch.num_rows):
                    at = pc.fill_null(pc.index_in(words, value_set=batch.column("words")[row].values), -1).to_numpy()
                    sizes, distinct = (batch.column(c)[row].values.to_numpy() for c in ("sizes", "distinct"))
                    held = np.bincount(_unpacked(batch.column("terms")[row].as_py(), distinct.sum()))
                    total[:-2][at >= 0] += held[at[at >= 0]]
                    total[-2:] += len(sizes), sizes.sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

        total = np.zeros(len(words) + 2, dtype=np.int64)
        for row in (index.select("words", "terms", "sizes", "distinct").mapInArrow(run, "term long, n long")
                    .groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()):
            total[row.term] = row.n
        documents, length = int(total[-2]), int(total[-1])
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in total[:-2].tolist()],
                                dtype=np.int64)
        return documents, length


def gain(times: np.ndarray | int, norm: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document count for; grows with them towards a million."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _row(index: pa.RecordBatch, i: int) -> dict:
    """A row of the index: lists as arrays, other values as they are."""
    row = {name: index.column(name)[i] for name in index.schema.names}
    lists = {name: row[name].values.to_numpy() for name in ("ids", "sizes", "distinct")}
    return lists | {"words": row["words"].values} | {name: row[name].as_py() for name in ("bits", "slices", "terms", "counts")}


class Group:
    """One row of the index, ready to be searched."""

    def __init__(self, row: dict, queries: Queries, documents: int, length: int):
        self.ids, sizes = row["ids"], row["sizes"]
        self.norm = 10 + 90 * sizes * documents // length
        # Bounds of a term's gain if it occurs once, up to three times, and more often.
        steps = np.stack([gain(1, self.norm), gain(3, self.norm), gain(np.maximum(sizes, 3), self.norm)])
        self.steps = np.diff(steps, axis=0, prepend=0).astype(np.float64)
        bitmaps = np.frombuffer(row["slices"], np.uint8).reshape(row["bits"], -1)
        held = np.full(bitmaps.shape[1], 255, dtype=np.uint8)
        self.held = []
        for _, factor in LEVELS:
            first, second = _bit_positions(queries.words, factor, row["bits"])
            held = held & bitmaps[first] & bitmaps[second]
            self.held.append(held)
        self.vocabulary = len(row["words"])
        at = pc.index_in(pa.array(queries.words, pa.string()), value_set=row["words"])
        self.number = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        distinct = row["distinct"]
        terms, self.counts = (_unpacked(row[name], distinct.sum()) for name in ("terms", "counts"))
        self.pairs = np.repeat(np.arange(len(distinct)), distinct) * self.vocabulary + terms

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """A score that each document cannot exceed. Sums are whole numbers that doubles hold exactly."""
        total = np.zeros(len(self.ids))
        for held, step in zip(self.held, self.steps, strict=True):
            total += weights.astype(np.float64) @ np.unpackbits(held[terms], axis=1, count=len(total)) * step
        return total

    def scores(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        known = self.number[terms] >= 0
        wanted = documents[:, None] * self.vocabulary + self.number[terms][known]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        times = np.where(self.pairs[at] == wanted, self.counts[at], 0)
        return (weights[known] * gain(times, self.norm[documents][:, None])).sum(axis=1)


class Best:
    """The best k documents found so far for one query: highest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def search(self, group: Group, terms: np.ndarray, weights: np.ndarray) -> None:
        bounds = group.bounds(terms, weights)
        likeliest = np.argsort(-bounds, kind="stable")[: self.k]
        self._add(group, likeliest[bounds[likeliest] >= self.least()], terms, weights)
        bounds[likeliest] = -1
        self._add(group, np.flatnonzero(bounds >= self.least()), terms, weights)

    def _add(self, group: Group, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        if len(documents):
            scores = group.scores(documents, terms, weights)
            ids = np.concatenate([self.ids, group.ids[documents][scores > 0]])
            scores = np.concatenate([self.scores, scores[scores > 0]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[best], scores[best]


def _search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    documents, length = queries.count(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        for batch in slices(batches, "slices"):
            for i in range(batch.num_rows):
                group = Group(_row(batch, i), queries, documents, length)
                for own, terms in zip(best, queries.terms, strict=True):
                    own.search(group, terms, queries.weights[terms])
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(best)), sizes))),
                 pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
                ["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def search(spark: SparkSession, index: DataFrame, items: DataFrame, k: int = 10, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The k documents of the index that score highest for each item, above zero, ties to the smaller id.

    Returns (item_id, rank, doc_id, score). An item's terms are those of all rows with its id, once
    each; an item without a term that any document holds gives no rows. Items are read in blocks, so
    their number is free. An empty index or an empty table of items gives an empty result.
    """
    texts = (items.groupBy(F.col(id_col).cast("long").alias("item_id"))
             .agg(F.array_join(F.collect_list(text_col), " ").alias("text")).toLocalIterator())
    found, block = spark.createDataFrame([], "item_id long, doc_id long, score long"), []
    for row in texts:
        block.append((row.item_id, row.text))
        if len(block) == QUERIES:
            found, block = found.union(_search(index, Queries(block), k)), []
    if block:
        found = found.union(_search(index, Queries(block), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Index all documents in the session's shared folder and search them for every item."""
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "search-index")
    build_index(docs).write.parquet(folder)
    return search(spark, spark.read.parquet(folder), items, k)
