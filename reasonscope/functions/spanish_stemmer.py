"""Snowball stemmer for Spanish, written from the published algorithm description.

This is the small per-token helper behind the stemming step of text normalisation. It runs
inside an Arrow UDF on the executors (see ``reasonscope.functions.text``), with a
per-process cache, because Spark has no stemming function of its own.

The regions RV, R1 and R2 and the five steps (attached pronoun, standard suffix, verb suffixes
starting with ``y``, other verb suffixes, residual suffix) follow the Snowball definition. The
comments classify text after accents were folded to ASCII, so the accented suffixes rarely match,
but they are kept so that the function is a faithful stemmer for any Spanish word. The endings
``-ación`` and ``-ución`` also count without their accent, as in newer versions of the definition.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("aeiouáéíóúü")

# Suffix lists of the Snowball Spanish algorithm, as published.
ATTACHED_PRONOUNS = ("me", "se", "sela", "selo", "selas", "selos", "la", "le", "lo", "las", "les", "los", "nos")
PRONOUN_HOSTS_ACCENTED = {"iéndo": "iendo", "ándo": "ando", "ár": "ar", "ér": "er", "ír": "ir"}
PRONOUN_HOSTS_PLAIN = ("ando", "iendo", "ar", "er", "ir")

STEP1_DELETE = (
    "anza", "anzas", "ico", "ica", "icos", "icas", "ismo", "ismos", "able", "ables", "ible", "ibles",
    "ista", "istas", "oso", "osa", "osos", "osas", "amiento", "amientos", "imiento", "imientos",
)
STEP1_DELETE_IC = ("adora", "ador", "ación", "acion", "adoras", "adores", "aciones", "ante", "antes", "ancia", "ancias")
STEP1_LOG = ("logía", "logías")
STEP1_U = ("ución", "ucion", "uciones")
STEP1_ENTE = ("encia", "encias")
STEP1_AMENTE = ("amente",)
STEP1_MENTE = ("mente",)
STEP1_IDAD = ("idad", "idades")
STEP1_IV = ("iva", "ivo", "ivas", "ivos")

STEP2A = ("ya", "ye", "yan", "yen", "yeron", "yendo", "yo", "yó", "yas", "yes", "yais", "yamos")

STEP2B_GU = ("en", "es", "éis", "emos")
STEP2B_DELETE = (
    "arían", "arías", "arán", "arás", "aríais", "aría", "aréis", "aríamos", "aremos", "ará", "aré",
    "erían", "erías", "erán", "erás", "eríais", "ería", "eréis", "eríamos", "eremos", "erá", "eré",
    "irían", "irías", "irán", "irás", "iríais", "iría", "iréis", "iríamos", "iremos", "irá", "iré",
    "aba", "ada", "ida", "ía", "ara", "iera", "ad", "ed", "id", "ase", "iese", "aste", "iste", "an",
    "aban", "ían", "aran", "ieran", "asen", "iesen", "aron", "ieron", "ado", "ido", "ando", "iendo",
    "ió", "ar", "er", "ir", "as", "abas", "adas", "idas", "ías", "aras", "ieras", "ases", "ieses",
    "ís", "áis", "abais", "íais", "arais", "ierais", "aseis", "ieseis", "asteis", "isteis", "ados",
    "idos", "amos", "ábamos", "íamos", "imos", "áramos", "iéramos", "iésemos", "ásemos",
)

RESIDUAL_PLAIN = ("os", "a", "o", "á", "í", "ó")
RESIDUAL_E = ("e", "é")

ACUTE_TO_PLAIN = str.maketrans("áéíóú", "aeiou")


def _by_length(suffixes):
    return tuple(sorted(suffixes, key=len, reverse=True))


_STEP0 = _by_length(ATTACHED_PRONOUNS)
_STEP1 = _by_length(
    STEP1_DELETE + STEP1_DELETE_IC + STEP1_LOG + STEP1_U + STEP1_ENTE + STEP1_AMENTE + STEP1_MENTE
    + STEP1_IDAD + STEP1_IV
)
_STEP2A = _by_length(STEP2A)
_STEP2B = _by_length(STEP2B_GU + STEP2B_DELETE)
_RESIDUAL = _by_length(RESIDUAL_PLAIN + RESIDUAL_E)


def _regions(word: str) -> tuple[int, int, int]:
    """Start offsets of RV, R1 and R2 (the word length when a region is empty)."""
    n = len(word)

    def is_v(i):
        return word[i] in VOWELS

    rv = n
    if n >= 2:
        if not is_v(1):
            # second letter a consonant: after the next vowel
            for i in range(2, n):
                if is_v(i):
                    rv = i + 1
                    break
        elif is_v(0):
            # two leading vowels: after the next consonant
            for i in range(2, n):
                if not is_v(i):
                    rv = i + 1
                    break
        elif n >= 3:
            # consonant then vowel: after the third letter
            rv = 3

    def after_vowel_consonant(start):
        for i in range(start + 1, n):
            if not is_v(i) and is_v(i - 1):
                return i + 1
        return n

    r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1) if r1 < n else n
    return rv, r1, r2


def _longest(word: str, suffixes, min_start: int = 0):
    """Longest suffix in ``suffixes`` that ends the word and starts at ``min_start`` or later."""
    for s in suffixes:
        if word.endswith(s) and len(word) - len(s) >= min_start:
            return s
    return None


def _step0(word, rv):
    suffix = _longest(word, _STEP0)
    if suffix is None:
        return word
    stem = word[: -len(suffix)]
    for host, plain in PRONOUN_HOSTS_ACCENTED.items():
        if stem.endswith(host) and len(stem) - len(host) >= rv:
            return stem[: -len(host)] + plain
    for host in PRONOUN_HOSTS_PLAIN:
        if stem.endswith(host) and len(stem) - len(host) >= rv:
            return stem
    if stem.endswith("yendo") and len(stem) - 5 >= rv and stem[:-5].endswith("u"):
        return stem
    return word


def _step1(word, r1, r2):
    """Standard suffix removal. Returns (word, changed)."""
    suffix = _longest(word, _STEP1)
    if suffix is None:
        return word, False
    start = len(word) - len(suffix)

    def in_r2(pos):
        return pos >= r2

    if suffix in STEP1_DELETE:
        return (word[:start], True) if in_r2(start) else (word, False)
    if suffix in STEP1_DELETE_IC:
        if not in_r2(start):
            return word, False
        word = word[:start]
        if word.endswith("ic") and in_r2(len(word) - 2):
            word = word[:-2]
        return word, True
    if suffix in STEP1_LOG:
        return (word[:start] + "log", True) if in_r2(start) else (word, False)
    if suffix in STEP1_U:
        return (word[:start] + "u", True) if in_r2(start) else (word, False)
    if suffix in STEP1_ENTE:
        return (word[:start] + "ente", True) if in_r2(start) else (word, False)
    if suffix in STEP1_AMENTE:
        if start < r1:
            return word, False
        word = word[:start]
        follow = _longest(word, ("iv", "os", "ic", "ad"))
        if follow is not None and in_r2(len(word) - 2):
            word = word[:-2]
            if follow == "iv" and word.endswith("at") and in_r2(len(word) - 2):
                word = word[:-2]
        return word, True
    if suffix in STEP1_MENTE:
        if not in_r2(start):
            return word, False
        word = word[:start]
        follow = _longest(word, ("ante", "able", "ible"))
        if follow is not None and in_r2(len(word) - len(follow)):
            word = word[: -len(follow)]
        return word, True
    if suffix in STEP1_IDAD:
        if not in_r2(start):
            return word, False
        word = word[:start]
        follow = _longest(word, ("abil", "ic", "iv"))
        if follow is not None and in_r2(len(word) - len(follow)):
            word = word[: -len(follow)]
        return word, True
    # iva ivo ivas ivos
    if not in_r2(start):
        return word, False
    word = word[:start]
    if word.endswith("at") and in_r2(len(word) - 2):
        word = word[:-2]
    return word, True


def _step2a(word, rv):
    suffix = _longest(word, _STEP2A, rv)
    if suffix is None:
        return word, False
    stem = word[: -len(suffix)]
    if stem.endswith("u"):
        return stem, True
    return word, False


def _step2b(word, rv):
    suffix = _longest(word, _STEP2B, rv)
    if suffix is None:
        return word
    stem = word[: -len(suffix)]
    if suffix in STEP2B_GU and stem.endswith("gu"):
        stem = stem[:-1]
    return stem


def _step3(word, rv):
    suffix = _longest(word, _RESIDUAL)
    if suffix is None:
        return word
    start = len(word) - len(suffix)
    if start < rv:
        return word
    word = word[:start]
    if suffix in RESIDUAL_E and word.endswith("gu") and len(word) - 1 >= rv:
        word = word[:-1]
    return word


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Snowball Spanish stem of one token (lower-cased first, as the algorithm expects)."""
    word = word.lower()
    rv, r1, r2 = _regions(word)
    word = _step0(word, rv)
    # regions are positions from the start, so removing a suffix leaves them valid
    word, changed = _step1(word, r1, r2)
    if not changed:
        word, changed = _step2a(word, rv)
        if not changed:
            word = _step2b(word, rv)
    word = _step3(word, rv)
    return word.translate(ACUTE_TO_PLAIN)


def stem_text(text: str) -> str:
    """Stem each token of a text split on single spaces, keeping the spaces as they are."""
    return " ".join(stem(token) for token in text.split(" "))
