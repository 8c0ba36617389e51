"""Secrets in texts: known patterns, and a conditional random field that tags the rest.

Patterns find assignments to secret names, cloud access keys and long hexadecimal strings exactly.
A linear-chain conditional random field then tags every word as the beginning of a secret, inside
one, or outside, from the shape of the word and its neighbours and from properties of the whole
text. It is trained on the pattern matches of a bounded sample, and on copies of the same texts in
which random keys of many forms take the place of each match and the words that announce it. So it
learns what secrets look like, and finds them where no pattern matches. It is decoded by the Viterbi
algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reasonscope.llm.toxicity import training_sample
from reasonscope.llm.words import WordBatch, release_memory, slices, split_words

#: Kinds in the order in which matches at one place are listed; ``tagged`` is the random field's.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII | re.IGNORECASE)
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile("[0-9a-f]{24,}")
#: Part of every word that one of the patterns can match in.
NAME = re.compile("password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24}", re.ASCII | re.IGNORECASE)

HINT = re.compile("key|pass|cred|auth", re.ASCII | re.IGNORECASE)

BEGIN, INSIDE, OUTSIDE = range(3)
#: Texts with and without a pattern match that the field is trained on, at most, and the words
#: around a place that are learned from together.
TEXTS_PER_CLASS, WINDOW = 1500, 16
#: Copies of each text with a match that random keys are put into, and the characters kept on each side of a match.
DISGUISES, SURROUNDINGS = 3, 500


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    for kind, pattern in ((1, ACCESS_KEY), (2, HEXADECIMAL)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(found)


#: Character classes, each with the ASCII characters in it; letters beyond ASCII count as lower case.
CLASSES = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "@", "/", ".", "-_", "+", "=", ":",
           "\"'`", "(){}[]<>", ",;!?")
DIGIT, UPPER, LOWER = range(3)
CLASS_OF = np.full(128, len(CLASSES))
for _number, _characters in enumerate(CLASSES):
    CLASS_OF[[ord(c) for c in _characters]] = _number
#: Columns of ``word_shapes`` that properties of a whole text are made of.
HAS_DIGIT, HAS_EQUALS, NAMED = 5, 6, 7


def word_shapes(words: list[str]) -> np.ndarray:
    """Shape of each word: what it is made of, how mixed and how long it is, what it names."""
    joined = "\n".join(words) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kind = np.where(codes < 128, CLASS_OF[np.minimum(codes, 127)], LOWER)
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = {c: np.add.reduceat(kind == c, starts, dtype=np.int32) for c in range(len(CLASSES))}
    digit = kind == DIGIT
    turns = np.add.reduceat(np.diff(digit, append=False) & (kind <= LOWER) & (np.append(kind[1:], 99) <= LOWER), starts,
                            dtype=np.int32)
    digits, upper, lower = n[DIGIT], n[UPPER], n[LOWER]
    size = digits + upper + lower
    named = np.zeros(len(words), dtype=bool)
    named[np.searchsorted(ends, [m.start() for m in NAME.finditer(joined)])] = True
    hinted = np.zeros(len(words), dtype=bool)
    hinted[np.searchsorted(ends, [m.start() for m in HINT.finditer(joined)])] = True
    return np.column_stack([
        np.ones(len(words)), size >= 8, size >= 12, size >= 16, size >= 24, digits > 0, n[8] > 0, named, hinted, size == 0,
        (digits == size) & (size > 0), turns >= 3, turns >= 6, upper >= 3, (upper > 1) & (lower > 0),
        (lower == 0) & (upper > 0) & (digits > 0), (upper == 0) & (lower > 0) & (digits > 0), n[3] > 0, n[4] > 0, n[5] > 0,
        n[6] > 0, n[7] > 0, np.isin(kind[ends - 1], (8, 9)), kind[starts] == 10]).astype(np.float32)


N_FEATURES = word_shapes(["a"]).shape[1]


@dataclass
class Text:
    """A batch of texts as the field sees it: shapes by distinct word, and properties by text."""

    words: WordBatch
    shapes: np.ndarray
    properties: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> Text:
        words = split_words(texts, lower=False)
        shapes = word_shapes(words.vocabulary) if words.vocabulary else np.zeros((0, N_FEATURES), dtype=np.float32)
        properties = np.zeros((len(words.ends), 3), dtype=np.float32)
        sizes = np.diff(words.ends, prepend=0)
        filled = np.flatnonzero(sizes)
        if len(filled):  # shares of words with digits, with an equals sign, and that name a secret
            sums = np.add.reduceat(shapes[:, [HAS_DIGIT, HAS_EQUALS, NAMED]][words.ids], words.starts[filled])
            properties[filled] = np.minimum(1, 10 * sums / sizes[filled, None])
        return cls(words, shapes, properties)


class Field:
    """Weights of a linear-chain conditional random field; a text is bordered by outside tags."""

    def __init__(self):
        self.of_word = np.zeros((3, N_FEATURES, 3))  # the word itself, the one before, the one after
        self.of_text = np.zeros((3, 3))
        self.moves = np.zeros((3, 3))

    def fit(self, shapes: np.ndarray, properties: np.ndarray, tags: np.ndarray, steps: int = 250, rate: float = 0.2,
            decay: float = 1e-4) -> None:
        """Maximise the likelihood of tag windows by AdaGrad; ``shapes`` has one more word at each end."""
        inputs = np.concatenate([shapes[:, 1:-1], shapes[:, :-2], shapes[:, 2:],
                                 np.repeat(properties[:, None], tags.shape[1], axis=1)], axis=2)
        weights, moves = np.zeros((inputs.shape[2], 3)), np.zeros((3, 3))
        flat, n, length = inputs.reshape(-1, inputs.shape[2]), *tags.shape
        wanted, bordered = np.eye(3)[tags], np.pad(tags, ((0, 0), (1, 1)), constant_values=OUTSIDE)
        seen = np.zeros((3, 3))
        np.add.at(seen, (bordered[:, :-1], bordered[:, 1:]), 1)
        squares = [np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)]
        for _ in range(steps):
            score = (flat @ weights).reshape(n, length, 3)
            local = np.exp(score - score.max(axis=2, keepdims=True))
            # Forward and backward sums, scaled to one at every word.
            step, ahead, behind = np.exp(moves), np.empty_like(local), np.empty_like(local)
            ahead[:, 0], behind[:, -1] = step[OUTSIDE] * local[:, 0], step[:, OUTSIDE]
            for t in range(1, length):
                ahead[:, t] = (ahead[:, t - 1] / ahead[:, t - 1].sum(axis=1, keepdims=True)) @ step * local[:, t]
                after = behind[:, -t] * local[:, -t]
                behind[:, -t - 1] = (after / after.sum(axis=1, keepdims=True)) @ step.T
            chance = ahead * behind
            chance /= chance.sum(axis=2, keepdims=True)
            both = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None]
            pairs = (both / both.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
            pairs[OUTSIDE] += chance[:, 0].sum(axis=0)
            pairs[:, OUTSIDE] += chance[:, -1].sum(axis=0)
            for value, change, square in ((weights, flat.T @ (chance - wanted).reshape(-1, 3) / n + decay * weights, squares[0]),
                                        (moves, (pairs - seen) / n + decay * moves, squares[1])):
                square += change**2
                value -= rate * change / np.sqrt(square)
        self.of_word, self.of_text, self.moves = weights[:-3].reshape(3, N_FEATURES, 3), weights[-3:], moves

    def decode(self, text: Text) -> np.ndarray:
        """The likeliest tag of every word.

        A word whose outside score leads by more than any transitions can make up for is outside
        whatever its neighbours are. Such words cut texts into short runs, which are decoded exactly.
        """
        ids, of_text = text.words.ids, text.words.text_of_word
        here, before, after = (text.shapes @ w for w in self.of_word)
        score = here[ids] + (text.properties @ self.of_text)[of_text]
        joined = of_text[1:] == of_text[:-1]
        score[1:][joined] += before[ids[:-1][joined]]
        score[:-1][joined] += after[ids[1:][joined]]
        moves = self.moves
        gain = (moves - moves[:, [OUTSIDE]]).max(axis=0) + (moves - moves[OUTSIDE]).max(axis=1)
        open_ = (score[:, :OUTSIDE] + gain[:OUTSIDE] >= score[:, [OUTSIDE]]).any(axis=1)
        tags = np.full(len(ids), OUTSIDE, dtype=np.int8)
        at = np.flatnonzero(open_)
        if not len(at):
            return tags
        heads = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(of_text[at], prepend=-1) != 0))
        sizes = np.diff(heads, append=len(at))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = at[heads][order], sizes[order]
        best = score[first] + moves[OUTSIDE]
        origins = []
        for t in range(1, sizes[0]):
            going = np.searchsorted(-sizes, -t, side="left")  # runs with more than t words come first
            reach = best[:going, :, None] + moves
            origins.append(reach.argmax(axis=1))
            best[:going] = reach.max(axis=1) + score[first[:going] + t]
        tag = (best + moves[:, OUTSIDE]).argmax(axis=1)
        tags[first + sizes - 1] = tag
        for t in range(sizes[0] - 1, 0, -1):
            going = len(origins[t - 1])
            tag[:going] = origins[t - 1][np.arange(going), tag[:going]]
            tags[first[:going] + t - 1] = tag[:going]
        return tags


def _word_places(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]


#: Characters that random keys are made of, and what stands around a key.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
FRAMES = ("{}", "{}", '"{}"', "{}.", "k_{}", "db://user:{}@host/name", "{}.{}", "{}==")


def disguise(text: str, random: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The surroundings of a pattern match with random keys in place of all matches, and where these are."""
    found = pattern_spans(text)
    middle = found[random.integers(len(found))][0]
    text = text[max(0, middle - SURROUNDINGS) : middle + SURROUNDINGS]
    parts, spans, at, size = [], [], 0, 0
    for start, _, end in pattern_spans(text):
        if start >= at:
            key = "".join(random.choice(list(random.choice(ALPHABETS)), random.integers(12, 44)))
            key = random.choice(FRAMES).format(key, key[::-1])
            parts += [text[at:start], key]
            size += start - at + len(key)
            spans.append((size - len(key), 0, size))
        at = max(at, end)
    return "".join([*parts, text[at:]]), spans


def _tags(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """What secrets at the given places say about each word of a text."""
    places = np.array(_word_places(text)).reshape(-1, 2)
    tags = np.full(len(places), OUTSIDE)
    for start, _, end in spans:
        covered = np.flatnonzero((places[:, 1] > start) & (places[:, 0] < end))
        new = covered[tags[covered] == OUTSIDE]
        tags[new] = INSIDE
        if len(new) and new[0] == covered[0]:
            tags[new[0]] = BEGIN
    return tags


def train(texts: pa.Array, seed: int = 0) -> Field:
    """Fit a field to windows around pattern matches, around other words with digits, and from anywhere."""
    random, field = np.random.default_rng(seed), Field()
    known = [(text, pattern_spans(text)) for text in texts.to_pylist()]
    known += [disguise(text, random) for text, spans in known if spans for _ in range(DISGUISES)]
    read = Text.read(pa.array([text for text, _ in known], pa.string()))
    tags = np.concatenate([np.zeros(0, dtype=np.int64), *[_tags(text, spans) for text, spans in known]])
    begins = np.flatnonzero(tags == BEGIN)
    if not len(begins):
        return field
    others = np.flatnonzero((tags == OUTSIDE) & (read.shapes[read.words.ids, HAS_DIGIT] > 0))
    middle = np.concatenate([random.permutation(group)[:TEXTS_PER_CLASS] for group in (begins, others, np.arange(len(tags)))])
    starts = middle - random.integers(2, WINDOW - 4, len(middle))
    of_text = read.words.text_of_word
    inside = (starts > 0) & (starts + WINDOW < len(tags))
    starts = starts[inside]
    starts = starts[of_text[starts - 1] == of_text[starts + WINDOW]]
    # A window neither begins nor ends within a secret.
    starts = starts[(tags[starts] != INSIDE) & (tags[starts + WINDOW] != INSIDE)]
    if len(starts):
        at = starts[:, None] + np.arange(-1, WINDOW + 1)
        field.fit(read.shapes[read.words.ids[at]], read.properties[of_text[starts]], tags[at[:, 1:-1]])
    return field


def _scan(field: Field, texts: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    """All spans of each text: pattern matches, and tagged runs of words that touch none of them."""
    read = Text.read(texts)
    words = read.words
    tags = field.decode(read) if field.moves.any() else np.full(len(words.ids), OUTSIDE)
    marked = np.flatnonzero((read.shapes[:, NAMED] > 0)[words.ids] | (tags != OUTSIDE))
    bounds = np.searchsorted(marked, np.concatenate(([0], words.ends)))
    for i, text in enumerate(texts):
        if bounds[i] == bounds[i + 1]:
            yield []
            continue
        text = text.as_py()
        spans = pattern_spans(text)
        own = tags[words.starts[i] : words.ends[i]]
        if (own != OUTSIDE).any():
            places, runs = _word_places(text), []
            for k in np.flatnonzero(own != OUTSIDE).tolist():
                start, end = places[k]
                if own[k] == INSIDE and runs and runs[-1][2] == k - 1:
                    runs[-1][1:] = [end, k]
                else:
                    runs.append([start, end, k])
            spans += [(start, 3, end) for start, end, _ in runs if not any(a < end and start < b for a, _, b in spans)]
        yield sorted(spans)


def redact(text: str | None, spans: list[tuple[int, int, int]], mark: str) -> str | None:
    """The text with ``mark`` in place of every stretch that spans cover."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_secrets(docs: DataFrame, per_class: int = TEXTS_PER_CLASS, id_col: str = "doc_id", text_col: str = "text",
                 also: tuple[str, ...] | list[str] = (), mark: str | None = None) -> DataFrame:
    """Every row with its secrets: ``spans``, an array of (kind, start, end) in code points.

    With ``mark``, the text is returned with the mark in place of each secret; spans still refer to
    the original.

    Null and empty texts have none; repeated rows are scanned alike. The columns named in ``also``
    are passed through, but for one named ``spans``; others are ignored. An empty table gives an empty result.
    """
    matches = docs.select(id_col, F.coalesce(F.col(text_col).rlike(f"(?i){NAME.pattern}"), F.lit(False)).cast("int").alias("label"))
    sample = training_sample(docs, matches, per_class, "label", id_col, text_col)
    field = train(sample.column("text").combine_chunks())
    del sample
    release_memory()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, text_col):
            found = list(_scan(field, batch.column(text_col)))
            if mark is not None:
                clean = [redact(t, s, mark) for t, s in zip(batch.column(text_col).to_pylist(), found, strict=True)]
                at = batch.schema.get_field_index(text_col)
                batch = batch.set_column(at, text_col, pa.array(clean, pa.string()))
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in s] for s in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "spans"])

    rows = docs.select(*[docs[f"`{c}`"] for c in dict.fromkeys([id_col, text_col, *also]) if c != "spans"])
    found = T.StructType.fromDDL("spans array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.mapInArrow(run, T.StructType(rows.schema.fields + found.fields))
