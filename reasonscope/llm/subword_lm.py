"""Language-model scores of documents from a subword lattice.

Every word is spelled in all possible ways with the pieces of a public vocabulary. A unigram model
gives each piece a probability; the probability of a word is the sum over all its spellings, found
by a forward recursion in log space over the lattice of matching pieces. Piece probabilities are
fitted on the distinct words of the training documents (expectation maximisation; the vocabulary
itself is given). Seen words also exist as whole-word arcs with their discounted relative
frequency, and what the discount sets aside is the weight of the spelled arcs, so that
probabilities over all words and the end of a document sum to one.

A text also repeats its own words. Along a text, the lattice probability is therefore the prior of
a Pitman-Yor process: each word, and the end after the last one, draws on the words before it in the
same text and, with what remains, on the lattice. The document's probability is the product of
these, so it still sums to one over all texts.

The corpus's words are counted over all training documents in a distributed table. No task holds
more than the distinct words of one pack of documents (about 32 MB of text).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reasonscope.llm.words import byte_alphabet, slices, split_words
from reasonscope.sources import storage

WORD_END = "\n"
#: Words whose lattice is computed together.
LATTICE_CHUNK = 20_000
#: Text of a pack. Larger packs repeat fewer words between them.
PACK_BYTES = 32 << 20

#: Prior weight of the lattice within a text, in words, and the discount of each word seen there.
TEXT_STRENGTH, TEXT_DISCOUNT = 100.0, 0.85
#: Words of a pack that are scored at once; a longer text is scored whole.
SCORED_WORDS = 1 << 19

PACK_SCHEMA = ("ids array<long>, held array<boolean>, ends array<long>, tokens binary, "
               "words array<string>, counts array<long>")
RESULT_SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                 "base_score double, score double")


def vocabulary_pieces(tokenizer_json: str) -> list[str]:
    """Pieces of a byte-level BPE vocabulary with word ends, one Latin-1 character per byte.

    Single bytes are always among them, so that every word has a spelling.
    """
    back = {ord(c): chr(b) for b, c in byte_alphabet().items()}
    pieces = {chr(b) + end for b in range(256) for end in ("", WORD_END) if chr(b) != WORD_END}
    for token in json.loads(tokenizer_json)["model"]["vocab"]:
        body, end = (token[:-4], WORD_END) if token.endswith("</w>") else (token, "")
        if body and all(ord(c) in back for c in body):
            pieces.add(body.translate(back) + end)
    return sorted(pieces)


class Lattice:
    """Sums over all spellings of words, many words at a time."""

    def __init__(self, pieces: list[str], log_p: np.ndarray):
        self.log_p = log_p
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def _arcs(self, words: list[str]):
        """All piece matches as (from node, to node, piece, step); nodes are character borders."""
        texts = [w.encode("utf-8", "surrogatepass").decode("latin-1") + WORD_END for w in words]
        lengths = np.array([len(t) for t in texts])
        found = np.array([(end, i, n) for end, (i, n) in self.automaton.iter("".join(texts))], dtype=np.int64)
        last_char = np.cumsum(lengths) - 1
        to, piece, size = found.T
        word = np.searchsorted(last_char, to)
        # One more node than characters in each word: the node before its first character.
        to = to + word + 1
        first = last_char + 1 - lengths + np.arange(len(words))
        return to - size, to, piece, to - first[word], first, first + lengths

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word, summed over all its spellings."""
        start, to, piece, step, first, final = self._arcs(words)
        return self._sweep(start, to, piece, step, first, final[-1] + 1)[final]

    def _sweep(self, start, to, piece, step, first, nodes) -> np.ndarray:
        """Log-space recursion from the nodes ``first`` along arcs taken in order of ``step``."""
        total = np.full(nodes, -np.inf)
        total[first] = 0.0
        order = np.lexsort((to, step))
        start, to, score = start[order], to[order], self.log_p[piece[order]]
        cuts = np.flatnonzero(np.diff(step[order], prepend=-1)).tolist() + [len(order)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            ends = to[a:b]
            heads = np.flatnonzero(np.diff(ends, prepend=-1))
            total[ends[heads]] = np.logaddexp.reduceat(total[start[a:b]] + score[a:b], heads)
        return total

    def expected_counts(self, words: list[str]) -> np.ndarray:
        """How often each piece is used, over all spellings of all words by their probability."""
        start, to, piece, step, first, final = self._arcs(words)
        nodes = final[-1] + 1
        ahead = self._sweep(start, to, piece, step, first, nodes)
        word = np.searchsorted(final, to)
        behind = self._sweep(to, start, piece, (final - first)[word] - (start - first[word]), final, nodes)
        share = np.exp(ahead[start] + self.log_p[piece] + behind[to] - ahead[final[word]])
        return np.bincount(piece, weights=share, minlength=len(self.log_p))


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), LATTICE_CHUNK):
            yield frame.iloc[i : i + LATTICE_CHUNK]


def fit_pieces(words: DataFrame, pieces: list[str], rounds: int = 2) -> np.ndarray:
    """Piece log probabilities from distinct words (column ``word``).

    Only one sum per piece and task leaves the executors, and the vocabulary is fixed.
    """
    log_p = np.full(len(pieces), -math.log(len(pieces)))
    for _ in range(rounds):
        def expect(frames, log_p=log_p):
            lattice, total = Lattice(pieces, log_p), np.zeros(len(pieces))
            for frame in _chunks(frames):
                total += lattice.expected_counts(frame["word"].tolist())
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "n": total[used]})

        counts = np.full(len(pieces), 0.01)  # an unused piece stays possible
        for row in (words.select("word").mapInPandas(expect, "piece long, n double")
                    .groupBy("piece").agg(F.sum("n").alias("n")).toLocalIterator()):
            counts[row.piece] += row.n
        log_p = np.log(counts / counts.sum())
    return log_p


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of documents: their words as numbers, and each word's training count."""
    for batch in slices(batches, "text", PACK_BYTES):
        found = split_words(batch.column("text"))
        held = batch.column("held").to_numpy(zero_copy_only=False).astype(bool)
        size = len(found.vocabulary)
        counts = np.bincount(found.ids[~held[found.text_of_word]], minlength=size)
        yield pa.RecordBatch.from_pydict({
            "ids": [batch.column("id").to_pylist()], "held": [held.tolist()], "ends": [found.ends.tolist()],
            "tokens": [found.ids.astype("<i4").tobytes()],
            "words": pa.array([found.vocabulary], pa.list_(pa.string())),
            "counts": pa.array([counts], pa.list_(pa.int64())),
        })


def _along_texts(tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                 log10_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each word given those before it in its text, and the log10 share of its
    general probability that each text's end keeps after all its words."""
    text = np.repeat(np.arange(len(starts)), lengths)
    before = np.arange(len(tokens)) - starts[text]
    order = np.argsort(text * len(log10_p) + tokens, kind="stable")
    same = np.diff(text[order] * len(log10_p) + tokens[order], prepend=-1) != 0
    heads = np.flatnonzero(same)
    seen = np.empty(len(tokens))
    seen[order] = np.arange(len(tokens)) - np.repeat(heads, np.diff(heads, append=len(tokens)))
    new = np.concatenate(([0], np.cumsum(seen == 0)))
    distinct = new[:-1] - new[starts[text]]
    own = np.maximum(seen - TEXT_DISCOUNT, 0)
    with np.errstate(divide="ignore"):  # a word of 10**-300 or less is judged by the first term
        fresh = np.log10(TEXT_STRENGTH + TEXT_DISCOUNT * distinct) + log10_p[tokens]
        words = np.where(own > 0, np.log10(own + 10.0 ** fresh), fresh) - np.log10(before + TEXT_STRENGTH)
    ends = new[starts + lengths] - new[starts]
    return words, np.log10((TEXT_STRENGTH + TEXT_DISCOUNT * ends) / (TEXT_STRENGTH + lengths))


def score_documents(docs: DataFrame, held_out: Column, tokenizer_json: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the lattice model and under a smoothed word
    unigram baseline; rows where ``held_out`` is true are scored but not learned from.

    A null or empty text is one end token. Repeated rows are learned and scored each; a null
    ``held_out`` counts as false; without any training document, words are scored by spelling
    alone and a text is as likely to end as to go on. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    Working tables stay in the session's shared folder, as the lazy result reads them.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "subword-lm")
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                 F.coalesce(held_out, F.lit(False)).alias("held"))
     .mapInArrow(_pack, PACK_SCHEMA).withColumn("pack", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/packs"))
    packs = spark.read.parquet(f"{folder}/packs")
    entries = (packs.select(F.col("pack").alias("in_pack"), F.posexplode(F.arrays_zip("words", "counts")).alias("pos", "w"))
               .select("in_pack", "pos", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
               .filter("word != ''"))
    entries.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    ends = packs.select(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    seen = words.filter("n > 0").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1),
                                     F.count_if(F.col("n") == 2)).first()
    total, distinct = (seen[0] or 0) + ends, seen[1] + (ends > 0)
    discount = (seen[2] + 1) / (seen[2] + 2 * seen[3] + 2)
    pieces = vocabulary_pieces(tokenizer_json)
    log_p = fit_pieces(words.filter("n > 0"), pieces)
    spelled = discount * distinct / total if total else 0.5

    def word_scores(frames):
        lattice = Lattice(pieces, log_p)
        for frame in _chunks(frames):
            by_spelling = lattice.forward(frame["word"].tolist()) + math.log(spelled)
            n = frame["n"].to_numpy(dtype=float)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(n - discount, 0) / max(total, 1))
            yield frame.assign(log10_p=np.logaddexp(whole, by_spelling) / math.log(10))

    scored = words.mapInPandas(word_scores, "word string, n long, log10_p double")
    known = entries.select("in_pack", "pos", "word").join(scored, "word").select("in_pack", "pos", "n", "log10_p")
    base_total = math.log10(total + 0.1 * (distinct + 1))
    end_score = math.log10((ends - discount) / total if ends else 0.5)

    def score(pack: pa.Table, of_words: pa.Table) -> pa.Table:
        pos = of_words.column("pos").to_numpy()
        n, log10_p = np.zeros(pos.max(initial=-1) + 1), np.zeros(pos.max(initial=-1) + 1)
        n[pos], log10_p[pos] = of_words.column("n").to_numpy(), of_words.column("log10_p").to_numpy()
        row_ids, row_held, last = (pack.column(c)[0].values for c in ("ids", "held", "ends"))
        tokens, last = np.frombuffer(pack.column("tokens")[0].as_buffer(), "<i4"), last.to_numpy()
        base, known_word = np.log10(n + 0.1) - base_total, (n > 0).astype(np.int64)
        starts, lengths = np.concatenate(([0], last[:-1])).astype(np.int64), np.diff(last, prepend=0)
        sums = np.zeros((3, len(last)))
        for texts in np.split(np.arange(len(last)), np.flatnonzero(np.diff(starts // SCORED_WORDS)) + 1):
            texts = texts[lengths[texts] > 0]
            if len(texts):
                own, first = tokens[starts[texts[0]] : last[texts[-1]]].astype(np.int64), starts[texts] - starts[texts[0]]
                # Segment sums, not differences of one running sum: equal texts get equal scores.
                in_text, at_end = _along_texts(own, first, lengths[texts], log10_p)
                for row, values in enumerate((known_word[own], base[own], in_text)):
                    sums[row, texts] = np.add.reduceat(values, first)
                sums[2, texts] += at_end
        return pa.table({
            "doc_id": row_ids, "held_out": row_held, "n_tokens": lengths + 1,
            "n_known": sums[0].astype(np.int64) + int(ends > 0),
            "train_tokens": np.full(len(last), total, dtype=np.int64),
            "base_score": sums[1] + math.log10(ends + 0.1) - base_total, "score": sums[2] + end_score,
        })

    return (packs.select("pack", "ids", "held", "ends", "tokens").groupBy("pack")
            .cogroup(known.groupBy("in_pack")).applyInArrow(score, RESULT_SCHEMA))
