"""Token ids of whole texts with a public tokenizer that ignores white space.

Such a tokenizer gives a text the ids of its white-space separated words, one after the other, so
each distinct word is tokenised once per task and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from reasonscope.llm.words import byte_alphabet, split_words

#: Word-level BPE: lower case, white space dropped, word ends in the pieces.
WORD_TOKENIZER = "word_bpe_49k.json"
#: Distinct words that a task remembers, about 50 MB; then it starts afresh.
REMEMBERED_WORDS = 200_000

#: Words in which upper and lower case, composition and white space hold no surprises. All others
#: go through the tokenizer's own text normalisation.
PLAIN = re.compile("[!-~¡-įı-ɏ]+")
#: How the tokenizer cuts a word before it applies its merges.
CUTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def read_tokenizer(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The definition of a tokenizer; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Ids of texts, in arrays; special tokens are neither added nor cut out of the text's words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.bytes = {b: c for b, c in byte_alphabet().items()}
        self.words: dict[str, list[int]] = {}
        self.cuts: dict[str, list[int]] = {}

    def _cut_ids(self, cut: str) -> list[int]:
        ids = self.cuts.get(cut)
        if ids is None:
            spelled = cut if cut.isascii() else cut.encode().decode("latin-1").translate(self.bytes)
            ids = self.cuts[cut] = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return ids

    def _word_ids(self, word: str) -> list[int]:
        if not PLAIN.fullmatch(word) or "<|" in word:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        if word.isalpha():
            return self._cut_ids(word)
        return [i for cut in CUTS.findall(word) for i in self._cut_ids(cut)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in one array, where each text ends in it)."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.cuts = {}, {}
        found, known = split_words(texts, lower=False), self.words
        by_word = []
        for word in found.vocabulary:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._word_ids(word)
            by_word.append(ids)
        sizes = np.fromiter(map(len, by_word), dtype=np.int64, count=len(by_word))
        flat = np.fromiter((i for ids in by_word for i in ids), dtype=np.int32, count=int(sizes.sum()))
        starts, counts = (np.cumsum(sizes) - sizes)[found.ids], sizes[found.ids]
        ends = np.cumsum(counts)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
        return flat[np.repeat(starts, counts) + within], np.concatenate(([0], ends))[found.ends]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    """Read once per worker process: that takes longer than many a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def word_tokenizer(definition: str) -> WordTokenizer:
    """A tokenizer for one task; the words that it remembers go with it."""
    return WordTokenizer(_tokenizer(definition))
