"""Word n-gram terms and TF-IDF features of normalised comments.

Terms are the word 1-, 2- and 3-grams of a text: tokens are maximal runs of two or more word
characters (one-letter tokens are dropped before n-grams are formed) and n-grams join
consecutive tokens with one space. TF-IDF follows the smoothed form

    idf(t)  = ln((1 + n) / (1 + df(t))) + 1
    weight  = count * idf, divided by the row's L2 norm over known terms.

Comments are weighted on the spot where the vocabulary is small enough for every task to hold it, as
that of a stored model is. Otherwise all of it is built-in expressions: terms are formed per row with array functions, counted with
one aggregation, and joined to a vocabulary that is broadcast only when its size is checked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_PATTERN = "[A-Za-z0-9_]{2,}"
NGRAM_RANGE = (1, 3)

# A vocabulary up to this many terms is broadcast to the scan side; a bigger one is joined by
# a shuffle on the term (adaptive execution splits hot terms).
VOCAB_BROADCAST_LIMIT = 1_000_000

# Up to this many terms, each task holds the vocabulary and reads its comments on the spot, without a shuffle.
VOCAB_LOCAL_LIMIT = 100_000


def tokens(text: Column) -> Column:
    """Maximal runs of two or more word characters, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def ngrams(toks: Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space (empty if too few tokens)."""
    if n == 1:
        return toks
    count = F.size(toks) - n + 1
    return F.when(
        count > 0,
        F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(toks, i, n), " ")),
    ).otherwise(F.array().cast("array<string>"))


def terms(text: Column, ngram_range=NGRAM_RANGE) -> Column:
    """All 1- to 3-gram occurrences of a normalised text, repeats kept.

    The tokens are bound to a lambda's variable; as a plain expression they would be extracted again for every n-gram.
    """
    lo, hi = ngram_range
    return F.flatten(F.transform(F.array(tokens(text)), lambda toks: F.concat(*[ngrams(toks, n) for n in range(lo, hi + 1)])))


def word_ngrams(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, count): occurrences of each distinct term per row; rows without tokens vanish."""
    return (
        df.select(F.col(id_col), F.explode(terms(F.col(text_col))).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_frequencies(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term, df): number of rows containing each term. Distinct terms per row are counted."""
    return (
        df.select(F.col(id_col), F.explode(F.array_distinct(terms(F.col(text_col)))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def fit_vocabulary(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term, df, idf) over all rows of ``df``; ``n`` counts rows without any term too.

    No minimum frequency and no size limit, as in the classifier's vectoriser.
    """
    n = df.count()
    return document_frequencies(df, id_col, text_col).withColumn(
        "idf", F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    )


def _vocab_side(vocab: DataFrame, limit: int = VOCAB_BROADCAST_LIMIT) -> DataFrame:
    return F.broadcast(vocab) if vocab.count() <= limit else vocab


def tfidf(
    df: DataFrame, id_col: str, text_col: str, vocab: DataFrame,
    broadcast_limit: int = VOCAB_BROADCAST_LIMIT,
) -> DataFrame:
    """(id, term, weight) for every row and known term; unseen terms are ignored.

    ``vocab`` has columns ``term`` and ``idf``. Rows with no known term give no rows. The ids
    must be unique; rows are hash-partitioned on the id once, and both the per-term count and
    the per-row norm run on that partitioning without another exchange.
    """
    occ = df.select(F.col(id_col), F.explode(terms(F.col(text_col))).alias("term"))
    known = occ.join(_vocab_side(vocab.select("term", "idf"), broadcast_limit), "term")
    counted = (
        known.repartition(id_col)
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("count"), F.first("idf").alias("idf"))
        .withColumn("raw", F.col("count") * F.col("idf"))
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return counted.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


def pack_vectors(weights: DataFrame, id_col: str) -> DataFrame:
    """(id, terms, weights) sparse vectors, terms sorted; one row per id having a known term."""
    return (
        weights.groupBy(id_col)
        .agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("_tw"))
        .select(id_col, F.col("_tw.term").alias("terms"), F.col("_tw.weight").alias("weights"))
    )


def training_vectors(df: DataFrame, id_col: str, text_col: str, label_col: str, vocab: DataFrame) -> DataFrame:
    """(id, label, terms, weights) for every row of ``df``; rows with no known term get empty arrays."""
    packed = pack_vectors(tfidf(df, id_col, text_col, vocab), id_col)
    return df.select(id_col, label_col).join(packed, id_col, "left").select(
        id_col, label_col,
        F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms"),
        F.coalesce(F.col("weights"), F.array().cast("array<double>")).alias("weights"),
    )


class LocalVocabulary:
    """A small vocabulary that tasks weight comments with, terms in code-point order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("term")
        self.terms = rows.column("term").combine_chunks()
        self.places = {term: i for i, term in enumerate(self.terms.to_pylist())}
        self.idf = rows.column("idf").to_numpy()
        self.weights = np.array(rows.column("weights").to_pylist()) if "weights" in rows.column_names else None

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, TF-IDF weight) of each text's known terms, by row and term."""
        find, known, size = re.compile(TOKEN_PATTERN).findall, self.places, max(len(self.terms), 1)
        found = []
        for row, text in enumerate(texts.to_pylist()):
            toks = find(text)
            for n in range(NGRAM_RANGE[0], NGRAM_RANGE[1] + 1):
                grams = toks if n == 1 else map(" ".join, zip(*[toks[i:] for i in range(n)], strict=False))
                found += [row * size + known[g] for g in grams if g in known]
        keys, counts = np.unique(np.array(found, dtype=np.int64), return_counts=True)
        row, term = np.divmod(keys, size)
        raw = counts * self.idf[term]
        return row, term, raw / np.sqrt(np.bincount(row, raw * raw, minlength=len(texts)))[row]


def local_vocabulary(vocab: DataFrame, limit: int = VOCAB_LOCAL_LIMIT) -> LocalVocabulary | None:
    """The vocabulary (term, idf and perhaps weights) for use in tasks; None if it has more than ``limit`` terms."""
    rows = vocab.limit(limit + 1).toArrow()
    return LocalVocabulary(rows) if len(rows) <= limit else None


def read_locally(df: DataFrame, text_col: str, vocabulary: LocalVocabulary, read: Callable, schema: T.StructType) -> DataFrame:
    """``read(batch, vocabulary)`` for every batch of ``df`` without its rows of NULL text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield read(batch.filter(pc.is_valid(batch.column(text_col))), shared.value)

    return df.mapInArrow(run, schema)


def local_tfidf(df: DataFrame, keep: list[str], text_col: str, vocabulary: LocalVocabulary) -> DataFrame:
    """(the columns ``keep``, term, weight) for every row and known term; repeated rows each give theirs."""

    def read(batch: pa.RecordBatch, vocabulary: LocalVocabulary) -> pa.RecordBatch:
        row, term, weight = vocabulary.weigh(batch.column(text_col))
        return pa.RecordBatch.from_arrays(
            [*batch.select(keep).take(pa.array(row)).columns, vocabulary.terms.take(pa.array(term)), pa.array(weight)], [*keep, "term", "weight"])

    schema = T.StructType([*df.select(*keep).schema.fields, T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return read_locally(df.select(*keep, text_col), text_col, vocabulary, read, schema)


def local_vectors(df: DataFrame, id_col: str, text_col: str, label_col: str, vocabulary: LocalVocabulary) -> DataFrame:
    """(id, label, terms, weights) for every row of ``df``, made without a shuffle.

    Terms are given by their place in the vocabulary, in order; ``with_names`` puts the texts back.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, weight = shared.value.weigh(pc.fill_null(batch.column(text_col), ""))
            starts = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), batch.column(label_col), pa.ListArray.from_arrays(starts, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(weight))], [id_col, label_col, "terms", "weights"])

    schema = T.StructType([*df.select(id_col, label_col).schema.fields, T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return df.select(id_col, label_col, text_col).mapInArrow(run, schema)


def with_names(df: DataFrame, vocabulary: LocalVocabulary) -> DataFrame:
    """``df`` with the texts of its ``terms``, which were places in the vocabulary."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.StringType())) if f.name == "terms" else f for f in df.schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("terms")
            starts = pa.array(np.append(0, np.cumsum(pc.list_value_length(places).to_numpy(zero_copy_only=False))), pa.int32())
            named = pa.ListArray.from_arrays(starts, shared.value.terms.take(places.flatten()))
            yield pa.RecordBatch.from_arrays([named if f.name == "terms" else batch.column(f.name) for f in schema], schema.names)

    return df.mapInArrow(run, schema)
