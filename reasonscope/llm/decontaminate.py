"""Benchmark items that leaked into training documents, found by latent semantic retrieval.

Documents are cut into passages, described by the benchmark's terms with inverse-frequency
weights. A randomised singular value decomposition over all passages gives terms a latent space in
which words that occur together lie together; passages near an item in it are candidates, also
when words were changed. A candidate counts if it shares a long enough common subsequence of words
with the item, and, unless it is nearly verbatim, the item's answer where the benchmark states one.

Texts are read once into term numbers. Each task adds its passages to a sketch whose size depends on
the benchmark's vocabulary alone; the driver only sees the summed sketch. Items longer than two
passages are looked for by their parts and then compared as a whole. Large benchmarks are searched in
blocks of items, so that each part can have a direction of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reasonscope.llm.words import slices, split_words
from reasonscope.sources import storage

PARTS_PER_BLOCK, RANK, OVERSAMPLING = 200, 256, 16
#: Words of a passage; candidates are pairs of neighbouring passages.
PASSAGE = 32
#: Terms in more than this share of passages say little about a passage.
COMMON = 0.01
NEAR, COPIED, VERBATIM = 0.3, 0.6, 0.9
#: Items of fewer words than this are found by chance in long stretches: their words must stand close together.
SHORT = 40
#: Bytes of term numbers that are turned into latent vectors at once (four for a term).
VECTOR_BYTES = 1 << 18
MARKS = ".,;:!?()[]{}\"'*_-"

RESULT_SCHEMA = "doc_id long, item_id long, cosine double, shared double, first_word long"


def _terms(text: str) -> list[str]:
    return [t for w in text.split() if (t := w.lower().strip(MARKS))]


def _parts(words: int) -> int:
    return max(1, -(-words // (2 * PASSAGE)))


def _blocks(rows: Iterator) -> Iterator[list]:
    """Benchmark rows in blocks of ``PARTS_PER_BLOCK`` parts at most; a longer item has its own."""
    block, size = [], 0
    for row in rows:
        parts = _parts(len(row.text.split()))
        if block and size + parts > PARTS_PER_BLOCK:
            yield block
            block, size = [], 0
        block.append(row)
        size += parts
    if block:
        yield block


class Items:
    """A block of benchmark items, as numbers of the terms they use."""

    def __init__(self, rows: list):
        rows = [(r.item_id, _terms(r.text), _terms(r.answer or "")) for r in rows]
        self.ids = [item for item, terms, _ in rows if terms]
        texts = [(terms, answer) for _, terms, answer in rows if terms]
        self.number: dict[str, int] = {}
        for terms, answer in texts:
            for term in terms + answer:
                self.number.setdefault(term, len(self.number))
        self.texts = [np.array([self.number[t] for t in terms]) for terms, _ in texts]
        #: Items in parts of two passages at most, and the number of each item's first part.
        parts = [np.array_split(text, _parts(len(text))) for text in self.texts]
        self.parts = [part for own in parts for part in own]
        self.first_part = np.cumsum([0] + [len(own) for own in parts[:-1]])
        self.answers = [{self.number[t] for t in answer} for _, answer in texts]
        self.masks: list[dict[int, int]] = [{} for _ in texts]
        for masks, text in zip(self.masks, self.texts, strict=True):
            for i, term in enumerate(text.tolist()):
                masks[term] = masks.get(term, 0) | 1 << i

    def shared(self, item: int, passage: list[int]) -> float:
        """Length of the longest common subsequence of words, as a share of the item's."""
        masks, size = self.masks[item], len(self.texts[item])
        row = full = (1 << size) - 1
        for term in passage:
            if here := row & masks.get(term, 0):
                row = (row + here | row - here) & full
        return (size - row.bit_count()) / size


    def copied(self, item: int, terms: np.ndarray, places: np.ndarray) -> float:
        """``shared``, or 0 where that is too little to be a copy.

        A short item is sought in stretches a quarter longer than itself, and of the shortest every
        word must be there; items of ``SHORT`` words and more may lack some anywhere.
        """
        size, shared = len(self.texts[item]), self.shared(item, terms.tolist())
        if shared < COPIED or size >= SHORT:
            return shared if shared >= COPIED else 0.0
        ends = np.searchsorted(places, places + size + size // 4)
        best = max(self.shared(item, terms[a:b].tolist()) for a, b in enumerate(ends.tolist()))
        return best if best >= 1 - (1 - COPIED) * max(0, size - 5) / (SHORT - 5) else 0.0


def _encode(docs: DataFrame, number: dict[str, int], id_col: str, text_col: str) -> DataFrame:
    """Each document's benchmark terms: their numbers and the passages and places where they stand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=False)
            term = np.fromiter((number.get(w.lower().strip(MARKS), -1) for w in words.vocabulary), dtype=np.int32,
                               count=len(words.vocabulary))[words.ids]
            at = np.flatnonzero(term >= 0)
            text = words.text_of_word[at]
            cuts = np.searchsorted(text, np.arange(len(words.ends) + 1))
            terms, places = term[at].astype("<i4"), (at - words.starts[text]).astype("<i4")
            rows = [(terms[a:b].tobytes(), places[a:b].tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                ["id", "terms", "places"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, terms binary, places binary")


def _passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(term, place, document in the batch, passage) of each occurrence; passages are numbered
    over the batch with a gap between documents."""
    terms = [np.frombuffer(t, "<i4") for t in batch.column("terms").to_pylist()]
    places = np.concatenate([np.frombuffer(p, "<i4") for p in batch.column("places").to_pylist()])
    sizes = np.array([len(t) for t in terms])
    document = np.repeat(np.arange(len(terms)), sizes)
    last = np.array([int(p) for p in np.maximum.reduceat(np.append(places, 0), np.cumsum(sizes) - sizes)]) if len(places) else sizes
    length = np.where(sizes > 0, last // PASSAGE + 2, 0)
    return np.concatenate(terms), places, document, places // PASSAGE + (np.cumsum(length) - length)[document]


def _sums(table: np.ndarray, rows: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Sums of ``table[rows]`` over the runs that start at ``heads``.

    Runs are added up side by side, longest first: first members, then second members, and so on.
    """
    sizes = np.diff(heads, append=len(rows))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = heads[order], sizes[order]
    total = table[rows[starts]]
    longer = np.searchsorted(-sizes, -np.arange(1, sizes[0]))
    for i, count in enumerate(longer.tolist(), 1):
        total[:count] += table[rows[starts[:count] + i]]
    result = np.empty_like(total)
    result[order] = total
    return result


def _summed(encoded: DataFrame, width: int, height: int, add) -> np.ndarray:
    """Sum over all tasks of the (height, width) matrices that ``add(matrix, batch)`` fills.

    Rows of the matrices are summed in groups on the executors; the driver gets one matrix.
    """
    step = max(1, (1 << 18) // width)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width), dtype=np.float32)
        for batch in slices(batches, "terms", VECTOR_BYTES):
            add(total, batch)
        parts = range(0, height, step)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()),
                                          pa.array([total[i : i + step].tobytes() for i in parts], pa.binary())], ["part", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.float32).astype(np.float64) for s in table.column("sums"))
        return table.slice(0, 1).set_column(1, "sums", pa.array([total.astype(np.float32).tobytes()], pa.binary()))

    schema = "part long, sums binary"
    parts = encoded.mapInArrow(partial, schema).groupBy("part").applyInArrow(merge, schema).orderBy("part").collect()
    return np.frombuffer(b"".join(p.sums for p in parts), np.float32).astype(np.float64).reshape(-1, width) if parts \
        else np.zeros((height, width))


def telling_terms(found: np.ndarray, passages: float, texts: list[np.ndarray]) -> np.ndarray:
    """Which terms describe passages, by the number of passages that each is found in.

    These are the rare ones and the rarer half of each text's own: where a text leaked often, all of
    its words are frequent.
    """
    telling = found <= max(2, COMMON * passages)
    for text in texts:
        own = np.unique(text[found[text] > 0])
        if len(own):
            telling[own[found[own] <= np.median(found[own])]] = True
    return telling & (found > 0)


def latent_terms(encoded: DataFrame, items: Items, seed: int = 0) -> np.ndarray:
    """Latent vector of each term, from a randomised decomposition of all passages."""
    terms = len(items.number)

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        term, _, _, passage = _passages(batch)
        once = np.unique(passage * terms + term)
        total[:, 0] += np.bincount(once % terms, minlength=terms)
        total[0, 1] += len(np.unique(passage))

    counts = _summed(encoded, 2, terms, count)
    found, passages = counts[:, 0], counts[0, 1]
    weight = np.where(telling_terms(found, passages, items.parts), 1 / np.sqrt(np.maximum(found, 1)), 0)
    rank = min(RANK + OVERSAMPLING, terms)
    test = np.random.default_rng(seed).normal(size=(terms, rank)).astype(np.float32)
    weighted = test * weight[:, None].astype(np.float32)

    def sketch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        term, _, _, passage = _passages(batch)
        kept = weight[term] > 0
        term, passage = term[kept], passage[kept]
        if len(term):
            heads = np.flatnonzero(np.diff(passage, prepend=-1))
            projected = _sums(weighted, term, heads)
            row = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(term)))
            order = np.argsort(term, kind="stable")
            heads = np.flatnonzero(np.diff(term[order], prepend=-1))
            found_here = term[order][heads]
            total[found_here] += weight[found_here, None] * _sums(projected, row[order], heads)

    # With C the terms' products over passages, C @ test spans C's leading directions, and C is
    # close to Y (test' Y)^-1 Y' for Y = C @ test.
    sketched = _summed(encoded, rank, terms, sketch)
    basis, _ = np.linalg.qr(sketched)
    inner = basis.T @ sketched
    core = inner @ np.linalg.pinv(test.T.astype(np.float64) @ sketched, rcond=1e-6) @ inner.T
    _, directions = np.linalg.eigh((core + core.T) / 2)
    return (weight[:, None] * (basis @ directions[:, ::-1][:, :RANK])).astype(np.float32)


def _search(items: Items, latent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The best match of every document with every item that it contains, batch by batch."""
    informative = latent.any(axis=1)
    wanted = np.array([latent[t].sum(axis=0) for t in items.parts])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-12)
    for batch in batches:
        yield _matches(items, latent, informative, wanted, batch)


def _matches(items: Items, latent: np.ndarray, informative: np.ndarray, wanted: np.ndarray,
             batch: pa.RecordBatch) -> list[tuple]:
    term, place, document, passage = _passages(batch)
    telling = np.flatnonzero(informative[term])
    if not len(telling):
        return []
    first = np.flatnonzero(np.diff(passage[telling], prepend=-1))
    heads = telling[first]
    own = _sums(latent, term[telling], first)
    number = passage[heads]
    # A passage with the next one, and with the one before where that has no terms of its own.
    follows = np.flatnonzero(np.diff(number) == 1)
    products, squares = own @ wanted.T, np.einsum("ij,ij->i", own, own)
    pair_products, pair_squares = products.copy(), squares.copy()
    pair_products[follows] += products[follows + 1]
    pair_squares[follows] += squares[follows + 1] + 2 * np.einsum("ij,ij->i", own[follows], own[follows + 1])
    # A short item is sought in four passages, a longer one in four more for each passage beyond two.
    beyond = [2 * max(0, -(-len(text) // PASSAGE) - 2) for text in items.texts]
    best: dict[tuple[int, int], tuple] = {}
    for product, square in ((products, squares), (pair_products, pair_squares)):
        near = np.maximum.reduceat(product / np.sqrt(np.maximum(square, 1e-24))[:, None], items.first_part, axis=1)
        for row, item in np.argwhere(near >= NEAR).tolist():
            a, b = np.searchsorted(passage, [number[row] - 1 - beyond[item], number[row] + 3 + beyond[item]])
            a, b = max(a, np.searchsorted(document, document[heads[row]])), min(b, np.searchsorted(document, document[heads[row]], "right"))
            shared = items.copied(item, term[a:b], place[a:b])
            answered = len(items.answers[item] & set(term[a:b].tolist())) >= 0.6 * len(items.answers[item])
            key = (int(document[heads[row]]), item)
            if shared and (answered or shared >= VERBATIM) and (key not in best or shared > best[key][1]):
                best[key] = (float(near[row, item]), shared, int(place[heads[row]]))
    ids = batch.column("id")
    return [(ids[doc].as_py(), items.ids[item], *match) for (doc, item), match in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               answer_col: str | None = None) -> DataFrame:
    """Documents that contain a benchmark item, whole or paraphrased.

    Returns (doc_id, item_id, cosine, shared, first_word): nearness in latent space, the share of
    the item's words found in order, and about where. Null and empty texts match nothing; repeated
    rows match each; other columns are ignored; an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    answer = F.col(answer_col) if answer_col else F.lit(None)
    rows = (benchmark.filter("text is not null")
            .select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")).toLocalIterator())
    found = spark.createDataFrame([], RESULT_SCHEMA)
    for block in _blocks(rows):
        items = Items(block)
        if not items.ids:
            continue
        folder = storage.new_folder(spark, "benchmark-terms")
        _encode(docs, items.number, id_col, text_col).write.parquet(folder)
        encoded = spark.read.parquet(folder)
        latent = latent_terms(encoded, items)

        def run(batches: Iterator[pa.RecordBatch], items=items, latent=latent) -> Iterator[pa.RecordBatch]:
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
            names = ["doc_id", "item_id", "cosine", "shared", "first_word"]
            for matches in _search(items, latent, slices(batches, "terms", VECTOR_BYTES)):
                if matches:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*matches, strict=True), kinds, strict=True)], names)

        found = found.union(encoded.mapInArrow(run, RESULT_SCHEMA))
    return found
