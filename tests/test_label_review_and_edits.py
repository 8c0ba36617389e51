"""Jobs that follow edited answers, tune the swap rules and choose or question labels."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reasonscope import catalog
from reasonscope.operators import decide, labelling
from reasonscope.operators import model as model_ops
from reasonscope.plans import tuning
from reasonscope.sources import tables as tbl

# Comments made up for the tests.
LATE, COSTLY, BROKEN = "El pedido llegó muy tarde", "El envío es muy caro", "Llegó roto y con defecto"


@pytest.fixture(scope="module")
def models(spark, sf0001):
    return {name: model_ops.load_stored(spark, sf0001, name) for name in ("HSP", "MLB")}


def _responses(spark, rows):
    """Rows of (survey, day loaded, comment, changes to the other columns)."""
    usual = {"ORDER_ID": 1, "BUYER_ID": 2, "ROL": "B", "SITE": "MLA", "NOTA_NPS": 3, "NPS": -1, "END_DATE": "2024-03-01 10:00:00"}
    full = [usual | {"ORDER_ID": 100 + survey} | changes | {"SURVEY_ID": survey, "LOADED_AT": f"2024-03-0{day} 00:00:00", "COMMENTS": text}
            for survey, day, text, changes in rows]
    names = [f.name for f in tbl.SURVEY_RESPONSES.fields]
    table = spark.createDataFrame([tuple(None if r.get(n) is None else str(r[n]) for n in names) for r in full],
                                  ", ".join(f"{n} string" for n in names))
    return table.select(*[F.col(f.name).cast(f.dataType) for f in tbl.SURVEY_RESPONSES.fields])


def test_swap_limits_match_rules_applied_one_by_one(spark, sf0001):
    store, training = catalog.new_model_store(spark, sf0001), catalog.training_set(spark, sf0001).persist()
    model = store.load(spark)
    ranked = decide.rank_reasons(training, model, normalised_col="COMMENTS_PREPROCESADOS").persist()
    rows = {r[:2]: r for r in map(tuple, tuning.tune_swap_limits(spark, training, store).collect())}
    assert len(rows) == 441
    for limits in [(0, 0), (30, 45), (15, 60), (100, 100)]:
        rules = [replace(rule, max_gap=limit / 100) for rule, limit in zip(model.profile.swap_rules, limits)]
        first = decide.apply_swap_rules(F.col("prediction"), rules)
        pairs = [tuple(r) for r in ranked.select(
            "categories", first["predicted_clase1"], first != F.col("prediction")).collect()]
        f1 = 0.0
        for label, support in Counter(p[0] for p in pairs).items():
            hits, named = sum(p[:2] == (label, label) for p in pairs), sum(p[1] == label for p in pairs)
            f1 += 2 * hits / (named + support) * support / len(pairs)
        assert rows[limits][2:5] == (sum(p[2] for p in pairs), pytest.approx(sum(p[0] == p[1] for p in pairs) / len(pairs)), pytest.approx(f1))
    best, = [r for r in rows.values() if r[5]]
    assert round(best[4], 9) == max(round(r[4], 9) for r in rows.values())
    assert [rule.max_gap for rule in store.load(spark).profile.swap_rules] == [best[0] / 100, best[1] / 100]
    assert store.undo(spark) == "stored"


def test_unsure_comments_come_once_and_in_order(spark, sf0001, models):
    model = models["HSP"]
    known = spark.createDataFrame([(1, BROKEN, "Otros"), (2, COSTLY, None)], "LABEL_ID long, COMMENTS string, DETRACTION_REASON string")
    rows = [(5, 1, LATE, {}), (4, 1, LATE.upper(), {}), (4, 1, LATE + "!", {}), (4, 1, LATE + "!", {}), (6, 1, "я " + LATE, {}),
            (7, 1, BROKEN, {}), (8, 1, "mejor", {}), (9, 1, "...", {}), (10, 1, None, {}), (11, 1, COSTLY, {}), (12, 1, "caja", {"NPS": 1})]
    got = labelling.unsure_comments(_responses(spark, rows), known, model).collect()
    assert {(r["SURVEY_ID"], r["COMMENTS"], r["surveys"]) for r in got} == {(4, LATE.upper(), 3), (11, COSTLY, 1)}

    responses = tbl.survey_responses(spark, sf0001)
    found = defaultdict(list)
    for r in labelling.unsure_comments(responses, known.limit(0), model, 10**6).collect():
        found[r["reason"]].append((r["rank"], r["gap"], -r["surveys"], r["text"]))
    for own in found.values():
        assert [r[1:] for r in sorted(own)] == sorted(r[1:] for r in own) and sorted(r[0] for r in own) == [*range(1, len(own) + 1)]
    few = labelling.unsure_comments(responses, known.limit(0), model, 3).collect()
    assert {(r["reason"], r["rank"], r["text"]) for r in few} == {
        (reason, r[0], r[3]) for reason, own in found.items() for r in own if r[0] <= 3}
