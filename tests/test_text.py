"""Text normalisation: each step and the whole chain on hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from reasonscope.functions import spanish_stemmer
from reasonscope.functions.text import fold_to_ascii, normalize_text

# (input, normalised with the Spanish profile)
CASES = [
    ("¡El envío llegó 3 días tarde!", "envi lleg dias tard"),
    ("Todo bien", "bien"),
    ("Toda bien", "tod bien"),
    ("Nada", ""),
    ("No sé", ""),
    ("123 ...", ""),
    ("Sin comentarios", "comentari"),
    ("Sí", "si"),
    ("Mejor!", "mejor"),
    ("más caro", "mas car"),
    ("caro\nel envío", "caro\nel envi"),
    ("mal_estado x2", "mal_est x"),
    ("", ""),
    ("   \t ", ""),
    ("reclamo n° 123", "reclam ndeg"),
    ("STRAßE  Ñandú", "strass nandu"),
    ("hola…chau 👍👍", "hol chau"),
]


def test_normalise_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CASES], "c string")
    got = [r[0] for r in df.select(normalize_text(F.col("c"))).collect()]
    assert got == [b for _, b in CASES]


def test_a_comment_is_read_in_one_pass(spark):
    df = spark.createDataFrame([(a,) for a, _ in CASES], "c string")
    for arguments in ((), ("portuguese", False)):
        plan = df.select(normalize_text(F.col("c"), *arguments))._jdf.queryExecution().executedPlan().toString()
        assert "regexp_replace" not in plan
        assert plan.count("ArrowEvalPython") == 1


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "c string")
    assert df.select(normalize_text(F.col("c"))).first()[0] is None


def test_portuguese_profile_keeps_words_unstemmed(spark):
    df = spark.createDataFrame([("O pacote chegou 20 dias atrasado!",)], "c string")
    got = df.select(normalize_text(F.col("c"), "portuguese", stem=False)).first()[0]
    assert got == "pacote chegou dias atrasado"


@pytest.mark.parametrize(
    "word,stem",
    [
        ("envio", "envi"), ("llego", "lleg"), ("dias", "dias"), ("tarde", "tard"), ("toda", "tod"),
        ("bien", "bien"), ("comentarios", "comentari"), ("caro", "car"), ("mal_estado", "mal_est"),
        ("aplicaciones", "aplic"), ("aplicacion", "aplic"), ("devolucion", "devolu"), ("devoluciones", "devolu"),
        ("rapidamente", "rapid"), ("felicidades", "felic"),
        ("comiendolo", "com"), ("averiguen", "averig"), ("", ""), ("x", "x"),
    ],
)
def test_stemmer_word_pairs(word, stem):
    assert spanish_stemmer.stem(word) == stem


def test_stemmer_keeps_token_count():
    text = " caro  el envio "
    assert spanish_stemmer.stem_text(text).split(" ") == ["", "car", "", "el", "envi", ""]


def test_letters_of_all_latin_blocks_fold(spark):
    df = spark.createDataFrame([("Tiếng Việt ＡＢｃ",)], "t string")
    assert df.select(fold_to_ascii(F.col("t"))).first()[0] == "Tieng Viet ABc"
