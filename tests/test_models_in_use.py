"""Explanations against scores worked out row by row, and the change of the model in use."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reasonscope import catalog
from reasonscope.functions.text import normalize_for_profile
from reasonscope.operators import decide, features
from reasonscope.operators import model as model_ops
from reasonscope.operators.explain import explain
from reasonscope.sources import tables as tbl


def test_explanations_match_features_and_weights(spark, sf0001):
    """Each comment's terms, from the features of all comments and the model's weights in plain Python."""
    model = model_ops.load_stored(spark, sf0001, "HSP")
    weights = {r["TERM"]: r["WEIGHTS"] for r in model.terms.collect()}
    rows = (tbl.survey_responses(spark, sf0001).where(F.col("SITE").isin(list(model.profile.sites)) & F.col("COMMENTS").isNotNull())
            .dropDuplicates(["SURVEY_ID"]).orderBy("SURVEY_ID").limit(400).persist())
    scored = decide.expand_prediction(decide.classify(rows.select("SURVEY_ID", "COMMENTS"), model))
    reasons = {r["SURVEY_ID"]: r["predicted_clase1"] for r in scored.collect()}
    texts = rows.select("SURVEY_ID", normalize_for_profile(F.col("COMMENTS"), model.profile).alias("t"))
    terms = defaultdict(list)
    for survey, term, weight in features.tfidf(texts, "SURVEY_ID", "t", model.vocabulary()).collect():
        if reasons[survey] != "Outlier":
            value = round(weight * weights[term][model.labels.index(reasons[survey])], 9)
            terms[survey] += [(-value, term)] if value > 0 else []
    want = {(survey, rank): (reasons[survey], term, -value)
            for survey, own in terms.items() for rank, (value, term) in enumerate(sorted(own)[:3], 1)}
    got = {(r["SURVEY_ID"], r["rank"]): (r["reason"], r["term"], pytest.approx(r["contribution"], abs=2e-9))
           for r in explain(rows, model, ["SURVEY_ID"]).collect()}
    assert len(got) > 300 and got == want


def test_repeated_and_odd_comments(spark, sf0001):
    model = model_ops.load_stored(spark, sf0001, "HSP")
    rows = spark.createDataFrame([(1, "El envío es muy caro"), (1, "El envío es muy caro"), (2, ""), (3, "Todo bien"), (4, "zzz")],
                                 "SURVEY_ID long, COMMENTS string")
    got = Counter((r["SURVEY_ID"], r["rank"]) for r in explain(rows, model, ["SURVEY_ID"]).collect())
    assert set(s for s, _ in got) == {1} and set(got.values()) == {2}


def test_small_and_large_vocabularies_score_alike(spark, sf0001):
    """A small vocabulary is read where the comments are, without a shuffle; a large one is joined."""
    model = model_ops.load_stored(spark, sf0001, "HSP")
    rows = (tbl.survey_responses(spark, sf0001).where("COMMENTS IS NOT NULL").dropDuplicates(["SURVEY_ID"]).orderBy("SURVEY_ID").limit(300)
            .select("SURVEY_ID", normalize_for_profile(F.col("COMMENTS"), model.profile).alias("t")).persist())
    local, joined = (decide.with_margins(rows, model, "t", local_limit=limit) for limit in (100_000, 0))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (local, joined)]
    assert "RoundRobin" not in plans[0] and plans[0].count("BroadcastHashJoin") == 0 < plans[1].count("BroadcastHashJoin")
    want = {r["SURVEY_ID"]: r["margins"] for r in joined.collect()}
    got = {r["SURVEY_ID"]: r["margins"] for r in local.collect()}
    assert len(got) == 300 and got == {survey: pytest.approx(margins, abs=1e-9) for survey, margins in want.items()}
    comments = rows.select("SURVEY_ID", F.col("t").alias("COMMENTS"))
    first, second = ({(r["SURVEY_ID"], r["rank"]): r["term"] for r in explain(comments, model, ["SURVEY_ID"], local_limit=limit).collect()}
                     for limit in (100_000, 0))
    assert first == second


def test_comments_without_label_codes_are_read_once(spark, sf001, monkeypatch):
    given = []
    monkeypatch.setattr(catalog.tuning, "tune_swap_limits", lambda spark, comments, store: given.append(comments))
    catalog.tune_swap_rules(spark, sf001)
    assert given[0]._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    columns, coded = ("row_id", "categories", "COMMENTS_PREPROCESADOS"), catalog.training_set(spark, sf001)
    assert sorted(given[0].select(*columns).collect()) == sorted(coded.select(*columns).collect())
