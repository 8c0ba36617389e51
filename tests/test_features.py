"""Terms, vocabulary and TF-IDF weights on small hand-built rows."""

import math
import re

import pytest
from pyspark.sql import functions as F

from reasonscope.operators import features


def test_terms_drop_one_letter_tokens_before_ngrams(spark):
    df = spark.createDataFrame([(1, "aa x bb"), (2, "caro\nel envi"), (3, "z"), (4, "")], "id long, t string")
    got = {r["id"]: sorted(r["terms"]) for r in df.select("id", features.terms(F.col("t")).alias("terms")).collect()}
    assert got[1] == ["aa", "aa bb", "bb"]
    assert got[2] == sorted(["caro", "el", "envi", "caro el", "el envi", "caro el envi"])
    assert got[3] == [] and got[4] == []


def test_tokens_are_extracted_once_per_text(spark):
    plan = spark.createDataFrame([("uno dos tres",)], "t string").select(features.terms(F.col("t")).alias("terms"))
    assert plan._jdf.queryExecution().analyzed().toString().count("regexp_extract_all(") == 1


def test_word_ngrams_counts(spark):
    df = spark.createDataFrame([(1, "aa bb aa bb")], "row_id long, t string")
    got = {r["term"]: r["count"] for r in features.word_ngrams(df, "row_id", "t").collect()}
    assert got == {"aa": 2, "bb": 2, "aa bb": 2, "bb aa": 1, "aa bb aa": 1, "bb aa bb": 1}


def test_vocabulary_idf(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa cc")], "row_id long, t string")
    got = {r["term"]: (r["df"], r["idf"]) for r in features.fit_vocabulary(df, "row_id", "t").collect()}
    assert got["aa"] == (2, pytest.approx(1.0))
    for t in ("bb", "cc", "aa bb", "aa cc"):
        assert got[t][1] == pytest.approx(1.405465, abs=1e-6)


def test_rows_without_terms_count_in_n(spark):
    df = spark.createDataFrame([(1, "aa"), (2, "x")], "row_id long, t string")
    got = {r["term"]: r["idf"] for r in features.fit_vocabulary(df, "row_id", "t").collect()}
    assert got["aa"] == pytest.approx(math.log(3 / 2) + 1)


def test_tfidf_weights_and_norm(spark):
    vocab = spark.createDataFrame([("aa", 1.0), ("bb", 1.405465), ("aa bb", 1.405465)], "term string, idf double")
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa x bb"), (3, "zz")], "id long, t string")
    got = {}
    for r in features.tfidf(df, "id", "t", vocab).collect():
        got.setdefault(r["id"], {})[r["term"]] = r["weight"]
    for i in (1, 2):
        assert got[i]["aa"] == pytest.approx(0.449436, abs=1e-6)
        assert got[i]["bb"] == pytest.approx(0.631667, abs=1e-6)
        assert got[i]["aa bb"] == pytest.approx(0.631667, abs=1e-6)
        assert sum(w * w for w in got[i].values()) == pytest.approx(1.0)
    assert 3 not in got


def test_tfidf_features_belong_to_their_survey(spark, sf001):
    """Every (survey, load time, term, weight) against a calculation in plain Python."""
    from collections import Counter

    from reasonscope import catalog
    from reasonscope.functions.text import normalize_for_profile
    from reasonscope.profiles import HSP
    from reasonscope.sources import tables as tbl

    idf = {r["TERM"]: r["IDF"] for r in spark.read.parquet(f"{sf001}/reason_model_terms.parquet")
           .where("PROFILE = 'HSP'").collect()}
    texts = (tbl.survey_responses(spark, sf001).where(F.col("SITE").isin(list(HSP.sites)) & F.col("COMMENTS").isNotNull())
             .select("SURVEY_ID", "LOADED_AT", normalize_for_profile(F.col("COMMENTS"), HSP).alias("t")).collect())
    want = Counter()
    for row in texts:
        words = re.findall("[A-Za-z0-9_]{2,}", row["t"])
        counts = Counter(" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        raw = {t: n * idf[t] for t, n in counts.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want.update((row["SURVEY_ID"], row["LOADED_AT"], t, round(v / norm, 6)) for t, v in raw.items())
    got = Counter((r["SURVEY_ID"], r["LOADED_AT"], r["term"], round(r["weight"], 6))
                  for r in catalog.tfidf_features(spark, sf001).collect())
    assert len(want) > 1000 and got == want
