"""Scores of whole comments by a small hand-made model, against figures worked out by hand."""

import math

import pytest

from reasonscope import profiles
from reasonscope.operators.decide import classify
from reasonscope.operators.model import ReasonModel

TERMS = [("atraso", 2.0, [1.0, -1.0]), ("frete", 1.0, [-1.0, 2.0])]


def _scored(spark, profile, comments):
    terms = spark.createDataFrame(TERMS, "TERM string, IDF double, WEIGHTS array<double>")
    model = ReasonModel(profile, terms, ("late", "cost"), (0.1, -0.2))
    rows = spark.createDataFrame(list(enumerate(comments)), "id int, COMMENTS string")
    return {r.id: tuple(r.prediction) for r in classify(rows, model).collect()}


def test_probabilities_follow_from_counts_idf_and_weights(spark):
    got = _scored(spark, profiles.MLB, ["Atraso, atraso... FRETE!", "nenhuma palavra conhecida", "frete"])
    late, cost = (4 - 1) / math.sqrt(17) + 0.1, (-4 + 2) / math.sqrt(17) - 0.2
    share = (late + 1) / (late + cost + 2)
    assert got[0] == ("late", pytest.approx(share), "cost", pytest.approx(1 - share))
    # without a known term only the intercepts speak
    assert got[1] == ("late", pytest.approx(1.1 / 1.9), "cost", pytest.approx(0.8 / 1.9))
    # margins of -0.9 and 1.8, of which the second counts as 1
    assert got[2] == ("cost", pytest.approx(1 / 1.05), "late", pytest.approx(0.05 / 1.05))


def test_outlier_phrases_are_answered_without_the_model(spark):
    phrase = profiles.HSP.outlier_phrases[0]
    got = _scored(spark, profiles.HSP, [phrase, f"{phrase} frete"])
    assert got[0] == ("Outlier", 1.0, None, None)
    assert got[1][0] != "Outlier"
