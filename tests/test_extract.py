"""The daily batch: filters, the anti-join with stored predictions, validation and plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reasonscope import profiles
from reasonscope.operators import extract
from reasonscope.sources import tables as tbl


def _responses(spark, rows):
    return spark.createDataFrame(rows, tbl.SURVEY_RESPONSES)


def _row(sid, order, site="MLA", rol="B", nps=-1, end=dt.datetime(2024, 3, 7, 12), comments="x"):
    return (sid, order, 10, rol, site, 3, nps, end, end, "r", None, comments)


def test_anti_join_keeps_null_and_unscored(spark):
    responses = _responses(spark, [_row(1, 1), _row(2, 2), _row(3, -1), _row(4, None)])
    preds = spark.createDataFrame([(1,), (1,), (-1,), (-1,)], "ORD_ORDER_ID long")
    out = extract.extract_batch(responses, preds, profiles.HSP, "2024-03-10")
    assert sorted((r["ORDER_ID"] is None, r["ORDER_ID"]) for r in out.collect()) == [(False, 2), (True, None)]


def test_filters_and_projection(spark):
    rows = [
        _row(1, 11),
        _row(2, 12, rol="S"),
        _row(3, 13, nps=0),
        _row(4, 14, site="MLB"),
        _row(5, 15, end=dt.datetime(2024, 3, 8, 0, 0)),
        _row(6, 16, end=dt.datetime(2024, 3, 7, 23, 59, 59)),
        _row(7, 17, end=dt.datetime(2024, 3, 7, 0, 0)),
        _row(8, 18, comments=None),
        _row(9, 19, comments=""),
        _row(10, 20, nps=None),
    ]
    preds = spark.createDataFrame([], "ORD_ORDER_ID long")
    out = extract.extract_batch(_responses(spark, rows), preds, profiles.HSP, "2024-03-10")
    assert sorted(r["SURVEY_ID"] for r in out.collect()) == [1, 6, 7, 9]
    assert out.columns == tbl.BATCH.names


def test_repeated_rows_each_kept(spark):
    rows = [_row(1, 11), _row(1, 11), _row(2, 11)]
    out = extract.extract_batch(_responses(spark, rows), spark.createDataFrame([], "ORD_ORDER_ID long"), profiles.HSP, "2024-03-10")
    assert out.count() == 3


def test_empty_batch_fails(spark):
    out = extract.extract_batch(_responses(spark, [_row(1, 1, site="MLV")]), spark.createDataFrame([], "ORD_ORDER_ID long"), profiles.HSP, "2024-03-10")
    with pytest.raises(extract.EmptyBatchError):
        extract.validate_non_empty(out)


def test_missing_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "survey_responses.parquet")
    spark.createDataFrame([(1, "MLA")], "SURVEY_ID long, SITE string").write.parquet(path)
    with pytest.raises(tbl.MissingColumnError):
        tbl.survey_responses(spark, str(tmp_path))


def test_plan_pushes_filters_and_uses_anti_join(spark, sf001):
    responses = tbl.survey_responses(spark, sf001)
    preds = tbl.prediction_history(spark, sf001)
    plan = extract.extract_batch(responses, preds, profiles.HSP, "2024-03-10")._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan
    assert "PushedFilters" in plan and "END_DATE" in plan
    assert "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "survey_responses" in line and "ReadSchema" in line]
    assert scan and "LOADED_AT" not in scan[0] and "SHIPPING_SELLER" not in scan[0]


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 12, 1),), (None,)], "d date")
    got = [tuple(r) for r in df.select(extract.quarter_label(F.col("d")), extract.response_year(F.col("d"))).collect()]
    assert got == [("Q1", 2024), ("Q4", 2024), (None, None)]
