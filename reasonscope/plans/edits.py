"""Following customers who edit their survey answers after these were scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reasonscope.operators.decide import PREDICTION_FIELDS, classify, expand_prediction
from reasonscope.operators.extract import filter_detractors, filter_sites
from reasonscope.plans import publish as pub
from reasonscope.plans.store import PredictionStore
from reasonscope.sources import storage
from reasonscope.sources.tables import PREDICTION_COLUMNS

#: Columns of a prediction that state the answer, and the survey's columns they come from.
ANSWER = {"ORD_ORDER_ID": "ORDER_ID", "CUS_CUST_ID": "BUYER_ID", "NPS": "NOTA_NPS", "COMMENT": "COMMENTS",
          "RESPONSE_END_DT": "END_DATE"}
REASONS = ("DETRACTION_REASON_1", "DETRACTION_REASON_1_PROB", "DETRACTION_REASON_2", "DETRACTION_REASON_2_PROB")
#: What decides between versions of a survey, in this order; NULL is smallest.
NEWEST = ("LOADED_AT", "ORDER_ID", "BUYER_ID", "ROL", "SITE", "NOTA_NPS", "NPS", "END_DATE", "COMMENTS")


def _answer(version: str = "") -> list:
    return [F.col(version + old).cast("date" if old == "END_DATE" else "string" if old == "COMMENTS" else "long").alias(new)
            for new, old in ANSWER.items()]


def outdated_answers(responses: DataFrame) -> DataFrame:
    """Answers that some survey once held and none holds now, with the current version of the survey.

    Returns the five columns of ``ANSWER`` and ``now``, a struct of the columns of ``NEWEST``. If several surveys
    held the answer, the one with the lowest SURVEY_ID counts. Answers with a NULL part are left out.
    """
    versions = responses.select("SURVEY_ID", *NEWEST).distinct()
    current = versions.groupBy("SURVEY_ID").agg(F.max(F.struct(*NEWEST)).alias("now"))
    held = versions.select("SURVEY_ID", *_answer()).dropna().distinct()
    valid = current.select(*_answer("now.")).distinct()
    edited = held.join(valid, list(ANSWER), "left_anti").groupBy(*ANSWER).agg(F.min("SURVEY_ID").alias("SURVEY_ID"))
    return edited.join(current, "SURVEY_ID").select(*ANSWER, "now")


def update_edited(spark: SparkSession, responses: DataFrame, store: PredictionStore, models: dict, run_ts, hook=None) -> DataFrame:
    """Bring predictions of edited answers up to date; returns the new table.

    A prediction whose answer no survey holds any more takes the answer that replaced it, with new reasons
    and AUD_UPD_DTTM = ``run_ts``. It is removed if the new answer would not be published: not a buyer's
    detractor answer on a site of the ``models``, incomplete, or an outlier. All other rows stay as they are,
    repeats included. The table is replaced in one step when the new one is complete. A run is named by its
    time stamp; starting it again after it finished changes nothing.
    """
    ts = pub.timestamp_text(run_ts)

    def rewrite(predictions: DataFrame) -> DataFrame:
        folder = storage.new_folder(spark, "edited-answers")
        # Only edits of published answers are scored.
        edits = outdated_answers(responses).join(predictions.select(*ANSWER).distinct(), list(ANSWER), "left_semi")
        edits.select(F.struct(*ANSWER).alias("was"), "now.*").write.parquet(f"{folder}/found")
        found = spark.read.parquet(f"{folder}/found")
        for model in models.values():
            rows = filter_sites(filter_detractors(found), model.profile).dropna(subset=list(ANSWER.values()))
            scored = expand_prediction(classify(rows, model, "COMMENTS")).where(~pub.is_outlier())
            new = [F.col(old).alias(name) for name, old in zip(REASONS, PREDICTION_FIELDS, strict=True)]
            scored.select("was", F.struct(*_answer(), *new).alias("new")).write.mode("append").parquet(f"{folder}/scored")
        changes = (found.select("was").join(spark.read.parquet(f"{folder}/scored"), "was", "left")
                   .select("was.*", "new", F.lit(True).alias("edited")))
        joined = predictions.join(changes, list(ANSWER), "left").where("edited is null or new is not null")
        stamp = F.when(F.col("edited"), F.lit(ts).cast("timestamp_ntz")).otherwise(F.col("AUD_UPD_DTTM"))
        changed = {c: F.when(F.col("edited"), F.col("new")[c]).otherwise(F.col(c)) for c in (*ANSWER, *REASONS)}
        return joined.withColumns(changed | {"AUD_UPD_DTTM": stamp}).select(*PREDICTION_COLUMNS)

    return store.replace(spark, pub.run_id("edits", run_ts=ts), rewrite, hook)
