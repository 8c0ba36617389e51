"""Running the daily publish for a range of run dates, oldest first, resumable.

Day by day, the daily job extracts the answers of ``as_of - 3`` whose order has no prediction
in the table as left by the earlier days, so an order is published on the first day it has a
storable, non-outlier answer (all of that day's answers of the order), and never again.

What a comment's reasons are does not depend on the table, so the comments of the whole range are
classified in one pass, and all rows that the range would publish if nobody else wrote to the table
are staged by day. Each day then moves its files into the table, which runs no Spark job. Only if other
writers have added files to the table since the backfill started are the day's orders looked up in
those files and its rows staged again without them. Each day is a run of its own that appends exactly
once, so a stopped backfill resumes at the first unfinished date.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reasonscope.operators.extract import (
    anti_join_scored, as_date, drop_null_comments, filter_detractors, filter_sites, project_batch,
)
from reasonscope.plans import publish as pub
from reasonscope.plans.store import PredictionStore
from reasonscope.sources import storage
from reasonscope.sources.tables import PREDICTIONS

LAG_DAYS = 3


def run_dates(first, last) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def range_batch(responses: DataFrame, predictions: DataFrame, profile, first, last) -> DataFrame:
    """Unscored detractor comments answered on any day the range's runs cover."""
    lo = as_date(first) - dt.timedelta(days=LAG_DAYS)
    hi = as_date(last) - dt.timedelta(days=LAG_DAYS - 1)
    in_range = (F.col("END_DATE") >= F.lit(f"{lo} 00:00:00").cast("timestamp_ntz")) & (
        F.col("END_DATE") < F.lit(f"{hi} 00:00:00").cast("timestamp_ntz")
    )
    rows = drop_null_comments(filter_sites(filter_detractors(responses), profile).where(in_range))
    return project_batch(anti_join_scored(rows, predictions))


def backfill(
    spark: SparkSession, responses: DataFrame, store: PredictionStore, model, first, last, tag: str,
    hook=None,
) -> DataFrame:
    """Publish every run date from ``first`` to ``last``; returns all rows appended over the range."""
    days = run_dates(first, last)
    rid = pub.run_id("backfill", profile=model.profile.name, first=days[0], last=days[-1], tag=tag)
    run_dir = store.run_dir(rid)
    if storage.exists(spark, f"{run_dir}/DONE"):
        return appended_rows(spark, store, days, tag)
    if not storage.exists(spark, f"{run_dir}/START"):
        storage.write_text(spark, f"{run_dir}/START", "\n".join(store.files(spark)))
    known = frozenset(storage.read_text(spark, f"{run_dir}/START").split("\n"))
    if not storage.exists(spark, f"{run_dir}/STAGED"):
        if not storage.exists(spark, f"{run_dir}/scored/_SUCCESS"):
            batch = range_batch(responses, store.read(spark), model.profile, days[0], days[-1])
            pub.classify_batch(batch, model).write.mode("overwrite").parquet(f"{run_dir}/scored")
        saved = spark.read.parquet(f"{run_dir}/scored")
        pub.rejected(saved).write.mode("overwrite").parquet(f"{run_dir}/rejected")
        staged = f"{run_dir}/days-{uuid.uuid4().hex[:12]}"
        run_ts = F.date_add(F.col("END_DATE").cast("date"), LAG_DAYS).cast("timestamp_ntz")
        store.stage(pub.to_prediction_rows(first_days(pub.publishable(saved)), None, tag, audit_ts=run_ts), staged)
        storage.write_text(spark, f"{run_dir}/STAGED", staged)
    staged = storage.read_text(spark, f"{run_dir}/STAGED")
    if hook is not None:
        hook("staged")
    for as_of in days:
        folder = f"{staged}/RESPONSE_END_DT={as_of - dt.timedelta(days=LAG_DAYS)}"

        def rows(folder=folder) -> DataFrame | str:
            if not store.files_of_others(spark, f"{rid}-", known):
                return folder
            answers = spark.read.schema(PREDICTIONS).option("basePath", staged).parquet(folder)
            unpublished = store.unpublished(answers.withColumnRenamed("ORD_ORDER_ID", "ORDER_ID"), f"{rid}-", known)
            return unpublished.withColumnRenamed("ORDER_ID", "ORD_ORDER_ID")

        if storage.exists(spark, folder):
            store.append_once(spark, f"{rid}-{as_of.isoformat()}", rows)
        if hook is not None:
            hook(f"day:{as_of.isoformat()}")
    storage.write_text(spark, f"{run_dir}/DONE", "")
    storage.remove_own(spark, f"{run_dir}/scored")
    storage.remove_own(spark, staged)
    return appended_rows(spark, store, days, tag)


def first_days(answers: DataFrame) -> DataFrame:
    """Answers of the first day on which their order has any."""
    day = F.col("END_DATE").cast("date")
    first = F.min(day).over(Window.partitionBy("ORDER_ID"))
    return answers.withColumn("_first", first).where(F.col("_first") == day).drop("_first")


def appended_rows(spark: SparkSession, store: PredictionStore, days, tag: str) -> DataFrame:
    """Rows the backfill appended: each response day stamped with its run date's midnight."""
    lo = days[0] - dt.timedelta(days=LAG_DAYS)
    hi = days[-1] - dt.timedelta(days=LAG_DAYS)
    run_ts = F.date_add(F.col("RESPONSE_END_DT"), LAG_DAYS).cast("timestamp_ntz")
    return store.appended(spark).where(
        F.col("RESPONSE_END_DT").between(F.lit(lo), F.lit(hi))
        & (F.col("AUD_INS_DTTM") == run_ts)
        & (F.col("AUD_FROM_INTERFACE") == F.lit(tag))
    ).select(*PREDICTIONS.names)
