"""Publishing: append once, survive restarts, backfill equals day-by-day runs, exports round-trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reasonscope import catalog
from reasonscope.operators import model as model_ops
from reasonscope.sources import storage
from reasonscope.sources import tables as tbl
from reasonscope.streaming.detractors import first_answers

from helpers import Rows

TAG = "test-loader"


def _setup(spark, tables_dir):
    store = catalog.new_store(spark, tables_dir)
    model = model_ops.load_stored(spark, tables_dir, "HSP")
    return store, model, tbl.survey_responses(spark, tables_dir)


def test_published_rows_shape(spark, sf001):
    rows = catalog.score_and_publish(spark, sf001, as_of="2024-03-10", run_ts="2024-03-10 05:00:00", tag=TAG)
    assert rows.schema == tbl.PREDICTIONS
    got = rows.collect()
    assert got
    for r in got:
        assert r["DETRACTION_REASON_1"] != "Outlier"
        assert r["SENTIMENT"] == "" and r["SENTIMENT_PROB"] == 1.0
        assert r["AUD_INS_DTTM"] == dt.datetime(2024, 3, 10, 5) == r["AUD_UPD_DTTM"]
        assert r["RESPONSE_END_DT"] == dt.date(2024, 3, 7)
        assert r["ORD_ORDER_ID"] is not None and r["CUS_CUST_ID"] is not None and r["NPS"] is not None


class Stop(RuntimeError):
    pass


def test_export_round_trip(spark, sf001):
    back = catalog.export_delimited(spark, sf001)
    orig = tbl.prediction_history(spark, sf001)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_export_odd_values(spark, tmp_path):
    from reasonscope.sources import delimited

    # made-up comments with separators, quotes, line breaks and edge white space
    rows = [
        (1, 2, 3, 'a|b "q"\r\nline', dt.date(2024, 1, 1), "", 0.1 + 0.2, "x", 1e-17, "", 1.0, " ", 1.0, "t", dt.datetime(2024, 1, 4, 2, 15, 21), dt.datetime(2024, 1, 4, 2, 15, 21), 0),
    ]
    rows += [(2, 2, 3, text, *rows[0][4:]) for text in ("\\N", "\\\\N", "N")]
    df = spark.createDataFrame(rows, tbl.PREDICTIONS).coalesce(1)
    path = str(tmp_path / "export")
    delimited.write_delimited(df, path)
    back = delimited.read_delimited(spark, path, tbl.PREDICTIONS)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_model_round_trip_scores_identically(spark, sf001):
    model = model_ops.load_stored(spark, sf001, "HSP")
    folder = model_ops.save(spark, model, storage.new_folder(spark, "model-test"))
    back = model_ops.load(spark, folder)
    assert back.labels == model.labels and back.intercepts == model.intercepts
    assert back.profile.swap_rules == model.profile.swap_rules
    rows = catalog._profile_comments(spark, sf001, model.profile).select("SURVEY_ID", "COMMENTS")
    from reasonscope.operators.decide import classify

    a = classify(rows, model).select("SURVEY_ID", "prediction").collect()
    b = classify(rows, back).select("SURVEY_ID", "prediction").collect()
    assert Rows([(r[0], tuple(r[1])) for r in a]) == Rows([(r[0], tuple(r[1])) for r in b])


def test_model_load_fails_on_missing_part(spark, sf001):
    model = model_ops.load_stored(spark, sf001, "MLB")
    folder = storage.new_folder(spark, "model-partial")
    model.terms.write.parquet(f"{folder}/terms")
    with pytest.raises(model_ops.ModelFormatError):
        model_ops.load(spark, folder)


def test_a_large_day_is_written_by_several_tasks(spark, sf001):
    store, _, _ = _setup(spark, sf001)
    rows = tbl.prediction_history(spark, sf001).withColumn("RESPONSE_END_DT", F.lit(dt.date(2024, 3, 7)))
    part = F.pmod(F.xxhash64("ORD_ORDER_ID"), F.lit(3))
    one_day = rows.where(part == 0).union(rows.where(part == 1)).union(rows.where(part == 2))  # three scans
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        store.append(one_day)
    finally:
        spark.conf.set(size, before)
    assert len(store.appended(spark).inputFiles()) > 1
    assert store.appended(spark).count() == one_day.count()


def test_first_answers_hold_across_micro_batches(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "ORDER_ID long, LOADED_AT string, SURVEY_ID long").withColumn(
            "LOADED_AT", F.col("LOADED_AT").cast("timestamp_ntz"))

    def kept(rows, number):
        return sorted(r["SURVEY_ID"] for r in first_answers(rows, f"{tmp_path}/first", number).collect())

    early = batch((1, "2024-03-01 10:00:00.000002", 1), (1, "2024-03-01 10:00:00.000001", 2), (1, "2024-03-01 10:00:00.000001", 3), (2, "2024-03-02", 4))
    late = batch((1, "2024-03-01 10:00:00.000001", 5), (1, "2024-02-01", 6), (2, "2024-03-03", 7), (3, "2024-03-03", 8))
    assert kept(early, 0) == [2, 3, 4]
    assert kept(late, 1) == [5, 8]
    assert kept(late, 1) == [5, 8]  # stopped and replayed
    assert kept(early, 0) == [2, 3, 4]
