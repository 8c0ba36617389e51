"""Text quality scores from a factorisation machine.

Hashed words, structure statistics and metadata are features of one model with a weight each and a
low-rank interaction between every pair. The sum of all pair interactions is half the difference
between the square of a sum and a sum of squares, so a text is scored in time linear in its
features. The model is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reasonscope.llm.toxicity import training_sample
from reasonscope.llm.words import slices, split_words

WORD_BUCKETS, RANK = 1 << 16, 4
#: Labelled texts of each class that the model is fitted on at most.
TEXTS_PER_CLASS = 2500
#: Characters that prose uses.
PLAIN_MARKS = set(".,;:'\"()-?!")
#: Shares of words or characters, and sizes, in the order of ``structure``'s columns.
STATISTICS = ("capitals", "other marks", "exclamations", "digits", "repeated words", "single marks",
              "word length", "words", "recorded length")


class Features:
    """Rows of (feature, value) pairs: statistics first, then one for each word of the text."""

    def __init__(self, texts: pa.Array, recorded_length: np.ndarray):
        batch = split_words(texts, lower=False)
        sizes = np.diff(batch.ends, prepend=0)
        per_word = np.array([self._describe(w) for w in batch.vocabulary] or np.zeros((0, 6)), dtype=np.float64)
        sums = np.zeros((len(sizes), 6))
        repeated = np.zeros(len(sizes))
        filled = np.flatnonzero(sizes)
        if len(filled):
            sums[filled] = np.add.reduceat(per_word[batch.ids], batch.starts[filled])
            again = np.diff(batch.ids, prepend=-1) == 0
            repeated[filled] = np.add.reduceat(again.astype(float), batch.starts[filled])
        letters, words = np.maximum(sums[:, :1], 1), np.maximum(sizes, 1)
        structure = np.column_stack([
            3 * sums[:, 1:5] / letters * [1, 3, 3, 3], 3 * repeated / words, 3 * sums[:, 5] / words,
            sums[:, 0] / words / 10, np.log1p(sizes) / 10, np.log1p(recorded_length) / 10])
        # Statistics of a text, then its words with equal shares.
        self.starts = np.concatenate(([0], np.cumsum(sizes + len(STATISTICS))))[:-1]
        total = int(sizes.sum()) + structure.size
        self.feature, self.value = np.empty(total, dtype=np.int64), np.empty(total)
        fixed = (self.starts[:, None] + np.arange(len(STATISTICS))).ravel()
        self.feature[fixed], self.value[fixed] = np.tile(np.arange(len(STATISTICS)), len(sizes)), structure.ravel()
        free = np.ones(total, dtype=bool)
        free[fixed] = False
        buckets = np.fromiter((crc32(w.lower().encode("utf-8", "surrogatepass")) % WORD_BUCKETS for w in batch.vocabulary),
                              dtype=np.int64, count=len(batch.vocabulary)) + len(STATISTICS)
        self.feature[free], self.value[free] = buckets[batch.ids], np.repeat(1 / words, sizes)

    @staticmethod
    def _describe(word: str) -> tuple[int, int, int, int, int, int]:
        """Characters; capitals after the first letter; marks that prose does not use; exclamation
        marks; digits; whether the word is a lone mark."""
        if word.isalpha() and (word.islower() or word[1:].islower()):
            return len(word), 0, 0, 0, 0, 0
        odd = sum(not c.isalnum() and c not in PLAIN_MARKS for c in word)
        return (len(word), sum(c.isupper() for c in word[1:]), odd, word.count("!"), sum(c.isdigit() for c in word),
                len(word) == 1 and not word.isalnum())

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(features, values, starts) of some rows."""
        sizes = np.diff(self.starts, append=len(self.feature))[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return self.feature[at], self.value[at], starts


class FactorisationMachine:
    """Log odds: bias + weighted features + their pairwise interactions."""

    def __init__(self, features: int, rank: int, seed: int = 0):
        self.bias = 0.0
        self.weights = np.zeros(features)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (features, rank))

    def _sums(self, feature, value, starts):
        parts = self.factors[feature] * value[:, None]
        together = np.add.reduceat(parts, starts)
        pairs = (together**2 - np.add.reduceat(parts**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[feature] * value, starts) + pairs, parts, together

    def logits(self, feature: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._sums(feature, value, starts)[0]

    def fit(self, data: Features, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.1,
            seed: int = 0) -> None:
        """AdaGrad on cross entropy."""
        random = np.random.default_rng(seed)
        squares = [np.full(len(self.weights), 1e-3), np.full(len(self.weights), 1e-3), 1e-3]
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
                feature, value, starts = data.take(rows)
                logits, parts, together = self._sums(feature, value, starts)
                error = 1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels[rows]
                sizes = np.diff(starts, append=len(feature))
                each = np.repeat(error, sizes) * value
                order = np.argsort(feature, kind="stable")
                heads = np.flatnonzero(np.diff(feature[order], prepend=-1))
                touched = feature[order][heads]
                to_weights = np.add.reduceat(each[order], heads)
                to_factors = np.add.reduceat((each[:, None] * (np.repeat(together, sizes, axis=0) - parts))[order], heads)
                squares[0][touched] += to_weights**2
                squares[1][touched] += (to_factors**2).mean(axis=1)
                squares[2] += error.sum() ** 2
                self.weights[touched] -= rate * to_weights / np.sqrt(squares[0][touched])
                self.factors[touched] -= rate * to_factors / np.sqrt(squares[1][touched])[:, None]
                self.bias -= rate * error.sum() / np.sqrt(squares[2])


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3,
                  label_col: str = "quality", per_class: int = TEXTS_PER_CLASS, id_col: str = "doc_id",
                  text_col: str = "text", length_col: str = "n_chars", whole_rows: bool = False) -> DataFrame:
    """Probability that each whole text is of good quality, learned from labels of rows not held out.

    Returns (doc_id, held_out, score, predicted), and with ``whole_rows`` each row of ``docs`` as the
    struct ``document``. Metadata are the recorded length, or the text's
    own where that is null. Null and empty texts are scored by statistics of zero; repeated rows are
    scored alike; without labels of both kinds every text counts as good. Other columns are
    ignored; an empty table gives an empty result.
    """
    held = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), held.alias("held"),
                       F.col(text_col).alias("text"),
                       F.coalesce(F.greatest(F.col(length_col), F.lit(0)), F.length(text_col), F.lit(0))
                       .cast("double").alias("length"),
                       *([F.struct("*").alias("document")] if whole_rows else []))
    known = labels.filter(~held).select(F.col(id_col).alias("id"), label_col)
    sample = training_sample(rows, known, per_class, label_col, "id", "text", ["length"])
    given = sample.column("label").to_numpy()
    model = FactorisationMachine(len(STATISTICS) + WORD_BUCKETS, RANK)
    if len(set(given)) == 2:
        data = Features(sample.column("text").combine_chunks(), sample.column("length").to_numpy())
        model.fit(data, given)
    else:
        model.bias = 50.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data = Features(batch.column("text"), batch.column("length").to_numpy())
            logits = model.logits(data.feature, data.value, data.starts)
            score = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held"), pa.array(score),
                 pa.array((score >= threshold).astype(np.int32)), *([batch.column("document")] if whole_rows else [])],
                ["doc_id", "held_out", "score", "predicted", *(["document"] if whole_rows else [])])

    schema = T.StructType.fromDDL("doc_id long, held_out boolean, score double, predicted int")
    return rows.mapInArrow(run, schema.add(rows.schema["document"]) if whole_rows else schema)
