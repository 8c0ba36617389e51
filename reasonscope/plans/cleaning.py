"""Rewriting the predictions table: without leftovers of retried appends, or with the current models.

Both jobs replace the table through its store: every reader uses the old table until the new one is
complete, and a stopped run can be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reasonscope.operators.decide import PREDICTION_FIELDS, classify, expand_prediction
from reasonscope.plans import publish as pub
from reasonscope.plans.store import PredictionStore
from reasonscope.sources import storage
from reasonscope.sources.tables import PREDICTION_COLUMNS

ANSWER = ("ORD_ORDER_ID", "CUS_CUST_ID", "RESPONSE_END_DT", "COMMENT")


def clean(spark: SparkSession, store: PredictionStore, run_id: str, hook=None) -> DataFrame:
    """Keep each answer's latest prediction, once; archive all other rows; return the new table.

    Rows of one answer that share the latest time stamp but differ elsewhere all stay. Equal rows are
    counted before the shuffle, so an answer that was appended many times travels as one row. The
    archive is the folder ``removed`` of the run; it holds the removed rows with their repeats.
    """
    def rewrite(predictions: DataFrame) -> DataFrame:
        folder = storage.new_folder(spark, "judged-predictions")
        counted = predictions.groupBy(*PREDICTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
        newest = F.max("AUD_INS_DTTM").over(Window.partitionBy(*ANSWER))
        judged = counted.withColumn("_newest", newest).withColumn("_kept", F.col("AUD_INS_DTTM").eqNullSafe(F.col("_newest")))
        judged.drop("_newest").write.parquet(folder)
        judged = spark.read.parquet(folder)
        dropped = F.col("_copies") - F.col("_kept").cast("long")
        removed = judged.where(dropped > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), dropped)))
        removed.select(*PREDICTION_COLUMNS).write.mode("overwrite").parquet(f"{store.run_dir(run_id)}/removed")
        return judged.where("_kept").select(*PREDICTION_COLUMNS)

    return store.replace(spark, run_id, rewrite, hook)


def rescore(spark: SparkSession, store: PredictionStore, models: dict, run_ts, hook=None) -> DataFrame:
    """Score every stored prediction again with the current models; returns the new table.

    ``models`` has the profiles 'HSP' and 'MLB'. A row belongs to the MLB profile if its first reason
    is a label of that model, else to HSP. Only reasons, their probabilities and AUD_UPD_DTTM change.
    Rows whose comment now counts as an outlier are removed. Each distinct comment is scored once.
    """
    ts = pub.timestamp_text(run_ts)
    run_id = pub.run_id("rescore", run_ts=ts, models=[(m.labels, m.intercepts) for m in models.values()])

    def rewrite(predictions: DataFrame) -> DataFrame:
        folder = storage.new_folder(spark, "rescored-comments")
        profile = F.when(F.col("DETRACTION_REASON_1").isin(list(models["MLB"].labels)), "MLB").otherwise("HSP")
        rows = predictions.withColumns({"_profile": profile, "_text": F.coalesce("COMMENT", F.lit(""))})
        texts = rows.select("_profile", "_text").distinct()
        for name, model in models.items():
            scored = expand_prediction(classify(texts.where(F.col("_profile") == name), model, "_text"))
            scored.where(~pub.is_outlier()).write.mode("append").parquet(folder)
        new = dict(zip(("DETRACTION_REASON_1", "DETRACTION_REASON_1_PROB", "DETRACTION_REASON_2", "DETRACTION_REASON_2_PROB"),
                       PREDICTION_FIELDS, strict=True))
        joined = rows.drop(*new).join(spark.read.parquet(folder), ["_profile", "_text"])
        return (joined.withColumnsRenamed({old: name for name, old in new.items()})
                .withColumn("AUD_UPD_DTTM", F.lit(ts).cast("timestamp_ntz")).select(*PREDICTION_COLUMNS))

    return store.replace(spark, run_id, rewrite, hook)


CLEAN_PREDICTIONS_TABLE_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM prediction_history
  QUALIFY AUD_INS_DTTM IS NOT DISTINCT FROM
    max(AUD_INS_DTTM) OVER (PARTITION BY ORD_ORDER_ID, CUS_CUST_ID, RESPONSE_END_DT, COMMENT))
"""
