"""Toxicity scores from averaged subword embeddings.

A word is the bag of its character n-grams; the n-grams' vectors are averaged over the word, the
words' vectors over a passage, and a linear softmax turns the passage's vector into a probability.
A text is as toxic as its most toxic passage, so that a few words count in a long text as much as
in a short one. Vectors and softmax are trained together in numpy on a bounded sample of labelled
texts. As spellings share n-grams, a misspelled or inflected word that was never seen is still
recognised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reasonscope.llm.words import WordBatch, slices, split_words

BUCKETS, DIMENSIONS = 1 << 17, 8
SHORTEST, LONGEST = 3, 4
#: Words of a passage. A shorter one is averaged as if zero vectors filled it up.
PASSAGE = 32
#: Squared gradient that every n-gram starts with: one that is seen a few times hardly moves.
RARE = 1e-4
#: Words whose n-grams are worked out together, which bounds the memory for it.
WORDS_AT_ONCE = 20_000
#: Labelled texts of each class that the model is fitted on at most.
TEXTS_PER_CLASS = 3000


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets of all words' character n-grams, where each word starts in them).

    Words are bracketed, so that beginnings and ends differ from middles, and punctuation around
    a word does not count as part of it.
    """
    found, starts, before = [], [], 0
    for at in range(0, max(len(words), 1), WORDS_AT_ONCE):
        buckets, first = _ngram_buckets(words[at : at + WORDS_AT_ONCE])
        found.append(buckets.astype(np.int32))
        starts.append(first + before)
        before += len(buckets)
    return np.concatenate(found), np.concatenate(starts)


def _ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    bare = [f"<{w.strip('.,;:!?()[]{}\"*_-')}>" for w in words]
    sizes = np.fromiter(map(len, bare), dtype=np.int64, count=len(bare))
    codes = np.frombuffer("".join(bare).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    first, word = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bare)), sizes)
    left = sizes[word] - (np.arange(len(codes)) - first[word])  # characters up to the word's end
    found, owner = [], []
    value = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, LONGEST + 1):
        ahead = np.append(codes[n - 1 :], np.zeros(n - 1, dtype=np.uint64))
        value = value * np.uint64(0x9E3779B97F4A7C15) + ahead + np.uint64(n)
        # Every word has an n-gram: shorter ones count as a whole.
        whole = (left >= n) if n >= SHORTEST else (left == n) & (sizes[word] == n)
        found.append((value[whole] ^ (value[whole] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(47))
        owner.append(word[whole])
    owner, found = np.concatenate(owner), np.concatenate(found).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return found[order], np.searchsorted(owner[order], np.arange(len(words)))


def _mean(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean of each run of rows; every run has at least one."""
    sizes = np.diff(starts, append=len(values))
    return np.add.reduceat(values, starts, axis=0) / sizes.reshape(-1, *[1] * (values.ndim - 1))


@dataclass
class SubwordModel:
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def passage_logits(self, batch: WordBatch, passages: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for the passages that start at the given places in ``batch.ids``."""
        # Everything before the softmax is an average, so each n-gram has log odds of its own.
        buckets, starts = ngram_buckets(batch.vocabulary)
        of_word = _mean((self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0]))[buckets], starts)
        return np.add.reduceat(of_word[batch.ids], passages) / PASSAGE + self.bias[1] - self.bias[0]

    def text_logits(self, batch: WordBatch) -> np.ndarray:
        """Log odds of label 1 for each text; a text without words has those of the bias."""
        logits = np.full(len(batch.ends), self.bias[1] - self.bias[0])
        if len(batch.ids):
            passages, text = passage_starts(batch)
            heads = np.flatnonzero(np.diff(text, prepend=-1))
            logits[text[heads]] = np.maximum.reduceat(self.passage_logits(batch, passages), heads)
        return logits


def read_words(texts: pa.Array) -> WordBatch:
    """The texts' words, where one that follows itself counts once: repetition is no toxicity."""
    batch = split_words(texts)
    kept = np.diff(batch.ids, prepend=-1) != 0
    kept[batch.starts[np.diff(batch.ends, prepend=0) > 0]] = True
    return WordBatch(batch.ids[kept], np.concatenate(([0], np.cumsum(kept)))[batch.ends], batch.vocabulary)


def passage_starts(batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(where each passage starts in ``batch.ids``, its text)."""
    count = -(-np.diff(batch.ends, prepend=0) // PASSAGE)
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return batch.starts[text] + number * PASSAGE, text


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 1200, batch: int = 64,
        rate: float = 1.0, seed: int = 0) -> SubwordModel:
    """Train vectors and softmax together by AdaGrad on cross entropy.

    In each pass over the texts one passage stands for its text: any at first, and after two fifths
    of the ``steps`` the one that the model finds most toxic, whatever the text's label.
    """
    random = np.random.default_rng(seed)
    words = read_words(texts)
    model = SubwordModel(random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32),
                         random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2))
    passages, text = passage_starts(words)
    if len(set(labels[text])) < 2:
        return model
    ends = np.minimum(passages + PASSAGE, words.ends[text])
    buckets, starts = ngram_buckets(words.vocabulary)
    counts = np.diff(starts, append=len(buckets))
    squares = [np.full(BUCKETS, RARE, dtype=np.float32), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)]
    passes = max(5, round(steps * batch / len(set(text))))
    for done in range(passes):
        weight = random.random(len(text)) if done < 0.4 * passes else model.passage_logits(words, passages)
        order = np.lexsort((weight, text))
        standing = order[np.flatnonzero(np.diff(text[order], append=-1))]
        for chosen in np.array_split(random.permutation(standing), max(1, len(standing) // batch)):
            size = (ends - passages)[chosen]
            at = words.ids[np.repeat(passages[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            n = counts[at]
            ngram = buckets[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            of_word = np.add.reduceat(model.vectors[ngram], np.cumsum(n) - n) / n[:, None]
            hidden = np.add.reduceat(of_word, np.cumsum(size) - size) / PASSAGE

            logits = hidden @ model.softmax + model.bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - np.eye(2)[labels[text[chosen]]]
            to_word = np.repeat(error @ model.softmax.T / PASSAGE, size, axis=0) / n[:, None]
            order = np.argsort(ngram, kind="stable")
            heads = np.flatnonzero(np.diff(ngram[order], prepend=-1))
            change = np.add.reduceat(np.repeat(to_word, n, axis=0)[order], heads)
            touched = ngram[order][heads]

            squares[0][touched] += (change**2).mean(axis=1)
            model.vectors[touched] -= rate * change / np.sqrt(squares[0][touched])[:, None]
            for value, step, square in ((model.softmax, hidden.T @ error, squares[1]),
                                        (model.bias, error.sum(axis=0), squares[2])):
                square += step**2
                value -= 0.1 * rate * step / np.sqrt(square)
    return model


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int, label_col: str, id_col: str = "doc_id",
                    text_col: str = "text", also: tuple[str, ...] | list[str] = ()) -> pa.Table:
    """Texts of up to ``per_class`` rows of each label (0 or 1), the same ones on every run.

    Rows are chosen from the labels alone; their number is bounded, so they can be broadcast and
    the driver can hold their texts. Rows without a text or label are left out.
    """
    order = [F.xxhash64("id"), "id"]
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    # A sort with a limit keeps only the first rows of each task, however many rows a label has.
    chosen = known.filter("label = 0").orderBy(*order).limit(per_class).union(
        known.filter("label = 1").orderBy(*order).limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *also).filter("text is not null")
    return texts.join(F.broadcast(chosen), "id").orderBy(*order, "label", "text").select("text", "label", *also).toArrow()


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.7,
                   label_col: str = "toxic", per_class: int = TEXTS_PER_CLASS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Probability that each whole text is toxic, learned from the labels of rows not held out.

    Returns (doc_id, held_out, score, predicted). A null or empty text gets the score of a text of
    which nothing is known; repeated rows are scored alike; without labels of both kinds every
    score is 0.5. Other columns are ignored; an empty table gives an empty result.
    """
    held = F.coalesce(held_out, F.lit(False))
    sample = training_sample(docs, labels.filter(~held), per_class, label_col, id_col, text_col)
    model = fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = 1 / (1 + np.exp(-np.clip(model.text_logits(read_words(batch.column("text"))), -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held"), pa.array(score, pa.float64()),
                 pa.array((score >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), held.alias("held"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
