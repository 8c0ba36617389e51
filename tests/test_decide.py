"""Ranking of reasons, probabilities and the business swap rules on fixed margins."""

import pytest
from pyspark.sql import functions as F

from reasonscope import profiles
from reasonscope.operators.decide import apply_swap_rules, top_two

LABELS = ("Costo del envío", "Demoras en la entrega", "Precio del producto", "Problemas en el retiro en sucursal")
COST, DELAY, PRICE, PICKUP = LABELS

# margins in class-code order -> (reason 1, p1, reason 2, p2) after the rules
CASES = [
    ([0.6, 0.2, -1.5, -1.0], (COST, 0.5714, DELAY, 0.4286)),
    ([1.2, -1.1, -2.0, -1.3], (COST, 1.0, DELAY, 0.0)),
    ([1.5, 1.1, -1.0, -1.0], (COST, 0.5, COST, 0.5)),
    ([1.1, 1.5, -1.0, -1.0], (COST, 0.5, DELAY, 0.5)),
    ([-2.0, -1.5, -1.2, -3.0], (COST, 0.25, PRICE, 0.25)),
    ([0.0, 0.5, -0.5, -1.0], (COST, 0.3333, DELAY, 0.5)),
    ([-0.6, 0.6, -1.0, -1.0], (DELAY, 0.8, COST, 0.2)),
    ([-1.0, 0.8, -1.0, -0.2], (PICKUP, 0.3077, DELAY, 0.6923)),
    ([-1.0, 0.5, 0.0, -1.0], (DELAY, 0.6, PRICE, 0.4)),
]


@pytest.mark.parametrize("margins,want", CASES)
def test_ranking_and_swaps(spark, margins, want):
    df = spark.createDataFrame([(margins,)], "m array<double>")
    pred = apply_swap_rules(top_two(F.col("m"), LABELS), profiles.HSP.swap_rules)
    r = df.select(pred.alias("p")).first()["p"]
    got = (r[0], round(r[1], 4), r[2], round(r[3], 4))
    assert got == want


def test_gap_compared_in_double(spark):
    # 0.65 - 0.35 is slightly above 0.3 in binary floating point, so no swap
    df = spark.createDataFrame([((DELAY, 0.65, COST, 0.35),)], "p struct<predicted_clase1:string,predicted_clase1_proba:double,predicted_clase2:string,predicted_clase2_proba:double>")
    r = df.select(apply_swap_rules(F.col("p"), profiles.HSP.swap_rules).alias("p")).first()["p"]
    assert r[0] == DELAY
