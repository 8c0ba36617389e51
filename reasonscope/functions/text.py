"""Text normalisation of survey comments as Spark column expressions.

The classifier sees a comment after seven steps, in this order (the order changes the result):

1. lower-case, then strip outer white space (any Unicode white space);
2. transliterate to ASCII (accents drop, ``ß`` becomes ``ss``, emoji vanish);
3. every character other than a letter, digit, underscore or white space becomes a space;
4. every run of digits becomes a space;
5. every run of spaces (U+0020 only) becomes one space;
6. split on U+0020 and drop stop words of the profile's language, keeping order and repeats;
7. stem each token (Spanish profile only), rejoin with single spaces and strip.

Spark lower-cases the text. All else is one Arrow UDF, as Spark has no stemmer: steps 2 to 4 change a
text character by character, so one table does them in a single pass, and stems are cached by process.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reasonscope.functions import spanish_stemmer

# White space that outlives punctuation removal once the text is ASCII.
ASCII_SPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f "

# Transliterations that must match the usual ASCII transliteration tables: letters with no
# decomposition, and Latin-1 / general-punctuation symbols that have a textual form.
LETTER_EXPANSIONS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th", "đ": "d", "Đ": "D", "ħ": "h", "Ħ": "H",
    "ı": "i", "ł": "l", "Ł": "L", "ŧ": "t", "Ŧ": "T", "ŋ": "ng", "Ŋ": "NG", "ĸ": "q",
    "ĳ": "ij", "Ĳ": "IJ", "ŀ": "l", "Ŀ": "L", "ſ": "s",
}
SYMBOL_TRANSLITERATIONS = {
    "¡": "!", "¢": "C/", "£": "PS", "¤": "$?", "¥": "Y=", "¦": "|",
    "§": "SS", "¨": '"', "©": "(c)", "ª": "a", "«": "<<", "¬": "!",
    "­": "-", "®": "(r)", "¯": "-", "°": "deg", "±": "+-", "²": "2",
    "³": "3", "´": "'", "µ": "u", "¶": "P", "·": "*", "¸": ",",
    "¹": "1", "º": "o", "»": ">>", "¼": " 1/4", "½": " 1/2",
    "¾": " 3/4", "¿": "?", "×": "x", "÷": "/",
    "€": "EUR", "™": "(tm)", "…": "...", "‰": "%0",
}


def _latin_letter_table() -> dict[str, str]:
    """One-to-one letter folds for the Latin blocks, derived from Unicode decomposition.

    Every Latin letter (U+00C0 to U+024F, U+1E00 to U+1EFF, full-width forms) whose compatibility decomposition starts with one
    ASCII letter, followed only by combining marks, maps to that letter.
    """
    letters = {}
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)):
        ch = chr(cp)
        if ch in LETTER_EXPANSIONS or ch in SYMBOL_TRANSLITERATIONS:
            continue
        decomposed = unicodedata.normalize("NFKD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base.isalpha():
            letters[ch] = base
    return letters


def _space_like_table() -> str:
    """Non-ASCII separators and punctuation that transliterate to spaces or ASCII punctuation.

    Step 3 turns ASCII punctuation into spaces and step 5 collapses spaces, so mapping these
    straight to a space gives the same normalised text.
    """
    chars = []
    for cp in list(range(0x0080, 0x0100)) + list(range(0x2000, 0x2070)) + [0x3000, 0x3001, 0x3002]:
        ch = chr(cp)
        if ch in SYMBOL_TRANSLITERATIONS:
            continue
        cat = unicodedata.category(ch)
        if cat.startswith("Z") or cat.startswith("P"):
            chars.append(ch)
    return "".join(chars)


class _AsciiTable(dict):
    """What ``str.translate`` puts in place of a character; characters with no Latin form vanish."""

    def __missing__(self, code: int) -> str:
        self[code] = found = self.new_entry(code)
        return found

    def new_entry(self, code: int) -> str:
        return chr(code) if code < 128 else ""


class _WordTable(_AsciiTable):
    """The same with a space for everything but letters, underscores and white space."""

    def new_entry(self, code: int) -> str:
        plain = _ASCII[code]
        return "".join(c if c.isalpha() or c == "_" or c in ASCII_SPACE else " " for c in plain)


_ASCII = _AsciiTable({ord(ch): plain for ch, plain in {
    **dict.fromkeys(_space_like_table(), " "), **_latin_letter_table(), **LETTER_EXPANSIONS, **SYMBOL_TRANSLITERATIONS}.items()})
_WORDS = _WordTable()


@F.arrow_udf(T.StringType())
def fold_to_ascii(texts: pa.Array) -> pa.Array:
    """Step 2: transliterate to ASCII; characters with no Latin form vanish."""
    return pa.array([None if t is None else t.translate(_ASCII) for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=None)
def default_stopwords(language: str) -> tuple[str, ...]:
    """Spark's built-in Snowball stop list of a language (accented entries kept as they are)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


@lru_cache(maxsize=None)
def _normalizer(language: str, stem: bool):
    """UDF for all steps but lower-casing."""
    stopwords = frozenset(default_stopwords(language))
    stemmed = stem and language == "spanish"

    def normalize(text: str) -> str:
        words = [w for w in text.strip().translate(_WORDS).split(" ") if w and w not in stopwords]
        return " ".join(map(spanish_stemmer.stem, words) if stemmed else words).strip(ASCII_SPACE)

    @F.arrow_udf(T.StringType())
    def normalized(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else normalize(t) for t in texts.to_pylist()], pa.string())

    return normalized


def normalize_text(c: Column, language: str = "spanish", stem: bool = True) -> Column:
    """The classifier's view of a comment: steps 1 to 7 above, as one column expression."""
    return _normalizer(language, stem)(F.lower(c))


def normalize_for_profile(c: Column, profile) -> Column:
    return normalize_text(c, profile.language, profile.stem)
