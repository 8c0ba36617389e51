"""Ticked reasons against single classifications, and rewriting of the predictions table."""

from collections import Counter

import pytest

from pyspark.sql import functions as F

from reasonscope import catalog
from reasonscope.operators import answers
from reasonscope.operators import model as model_ops
from reasonscope.operators.decide import classify
from reasonscope.plans import cleaning
from reasonscope.sources import tables as tbl

from helpers import Rows


def test_ticked_reasons_count_every_classified_row(spark, sf0001):
    got = catalog.ticked_vs_predicted_reasons(spark, sf0001).collect()
    rows = tbl.survey_responses(spark, sf0001).where(
        "ROL = 'B' AND NPS = -1 AND COMMENTS IS NOT NULL AND DETRACTION_REASON_NPS IS NOT NULL AND SITE <> 'MLV'")
    want = Counter({(r[0], r[1]): r[2] for r in rows.groupBy("SITE", "DETRACTION_REASON_NPS").count().collect()})
    counted, shares = Counter(), Counter()
    for r in got:
        counted[r.SITE, r.ticked] += r.rows
        shares[r.SITE, r.ticked] += r.share
    assert counted == want
    assert all(s == pytest.approx(1) for s in shares.values())


def test_next_answers_within_and_across_days(spark):
    rows = [  # made-up surveys: id, customer, time, score
        (1, 7, "2024-01-01 10:00:00", -1), (2, 7, "2024-01-01 11:00:00", 0), (4, 7, "2024-01-05 09:00:00", 1),
        (3, 7, "2024-01-05 09:00:00", -1), (5, 8, "2024-01-02 00:00:00", -1), (6, None, "2024-01-02 00:00:00", -1),
        (7, 8, None, 1),
    ]
    surveys = spark.createDataFrame(rows, "SURVEY_ID long, BUYER_ID long, t string, NPS int").withColumn(
        "END_DATE", F.col("t").cast("timestamp_ntz"))
    got = {(r.BUYER_ID, str(r.END_DATE)): r.next and (str(r.next.END_DATE), r.next.NPS)
           for r in answers.next_answers(surveys).collect()}
    assert got == {
        (7, "2024-01-01 10:00:00"): ("2024-01-01 11:00:00", 0), (7, "2024-01-01 11:00:00"): ("2024-01-05 09:00:00", -1),
        (7, "2024-01-05 09:00:00"): None, (8, "2024-01-02 00:00:00"): None,
    }


def test_cleaning_again_changes_nothing_and_archives_the_rest(spark, sf0001):
    history, store = tbl.prediction_history(spark, sf0001), catalog.new_store(spark, sf0001)
    once = cleaning.clean(spark, store, "first").collect()
    removed = spark.read.schema(tbl.PREDICTIONS).parquet(f"{store.run_dir('first')}/removed")
    assert Counter(history.collect()) == Counter(once) + Counter(removed.collect())
    assert Counter(cleaning.clean(spark, store, "second").collect()) == Counter(once)
    # other jobs now use the cleaned table
    assert Counter(store.read(spark).collect()) == Counter(once)


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", ["written", "replaced"])
def test_stopped_rescoring_leaves_a_whole_table(spark, sf0001, stop_at):
    store, history = catalog.new_store(spark, sf0001), Counter(tbl.prediction_history(spark, sf0001).collect())
    models = {name: model_ops.load_stored(spark, sf0001, name) for name in ("HSP", "MLB")}

    def hook(step):
        if step == stop_at:
            raise Stop(step)

    want = Counter(catalog.rescore_published(spark, sf0001).collect())
    with pytest.raises(Stop):
        cleaning.rescore(spark, store, models, "2024-07-01", hook)
    assert Counter(store.read(spark).collect()) == (history if stop_at == "written" else want)
    assert Counter(cleaning.rescore(spark, store, models, "2024-07-01").collect()) == want


def test_rescored_rows_have_the_current_models_reasons(spark, sf0001):
    history = tbl.prediction_history(spark, sf0001)
    got = catalog.rescore_published(spark, sf0001)
    models = {name: model_ops.load_stored(spark, sf0001, name) for name in ("HSP", "MLB")}
    mlb = F.col("DETRACTION_REASON_1").isin(list(models["MLB"].labels))
    want = None
    for rows, model in ((history.where(mlb), models["MLB"]), (history.where(~mlb), models["HSP"])):
        p = F.col("prediction")
        scored = classify(rows, model, "COMMENT").where(p["predicted_clase1"] != "Outlier").withColumns({
            "DETRACTION_REASON_1": p["predicted_clase1"], "DETRACTION_REASON_1_PROB": p["predicted_clase1_proba"],
            "DETRACTION_REASON_2": p["predicted_clase2"], "DETRACTION_REASON_2_PROB": p["predicted_clase2_proba"],
            "AUD_UPD_DTTM": F.lit("2024-07-01").cast("timestamp_ntz")}).select(*history.columns)
        want = scored if want is None else want.union(scored)
    assert Rows(got.collect()) == Rows(want.collect())
    assert got.count() < history.count()
