"""Selecting the survey answers a daily scoring run must classify.

The daily batch is the buyers' detractor answers of one profile's sites, completed on the day
three days before the run date, with a comment, whose order has no stored prediction yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many distinct batch orders, the scored-order lookup is a shuffle join instead of
# a broadcast of the batch's order keys.
BROADCAST_KEYS_LIMIT = 2_000_000


class EmptyBatchError(RuntimeError):
    """A stage produced no rows, so there is nothing to hand to the next job."""


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def response_date(c: Column) -> Column:
    """Calendar date of a response time."""
    return F.to_date(c)


def quarter_label(date_col: Column) -> Column:
    """'Q1' to 'Q4' from the month of a date; NULL stays NULL."""
    return F.concat(F.lit("Q"), F.quarter(date_col).cast("string"))


def response_year(date_col: Column) -> Column:
    return F.year(date_col)


def on_day(ts: Column, day) -> Column:
    """Timestamps on one calendar day, as a range the Parquet scan can use for pruning."""
    day = as_date(day)
    start = F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")
    end = F.lit((day + dt.timedelta(days=1)).isoformat() + " 00:00:00").cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def filter_detractors(responses: DataFrame) -> DataFrame:
    """Buyers (ROL 'B') who gave a detractor score (NPS -1)."""
    return responses.where((F.col("ROL") == "B") & (F.col("NPS") == -1))


def filter_sites(responses: DataFrame, profile) -> DataFrame:
    return responses.where(F.col("SITE").isin(list(profile.sites)))


def filter_lag_day(responses: DataFrame, as_of, lag_days: int = 3) -> DataFrame:
    """Answers completed exactly ``lag_days`` before the run date, whenever they were loaded."""
    return responses.where(on_day(F.col("END_DATE"), as_date(as_of) - dt.timedelta(days=lag_days)))


def drop_null_comments(df: DataFrame, column: str = "COMMENTS") -> DataFrame:
    """Drops NULL comments; empty and blank texts stay."""
    return df.where(F.col(column).isNotNull())


def anti_join_scored(
    batch: DataFrame, predictions: DataFrame, order_col: str = "ORDER_ID",
    broadcast_keys_limit: int = BROADCAST_KEYS_LIMIT,
) -> DataFrame:
    """Drops answers whose order already has a stored prediction. A NULL order matches nothing.

    The predictions table grows without bound while a day's batch is small, so when the batch
    holds at most ``broadcast_keys_limit`` distinct orders, its keys are broadcast to filter the
    predictions scan map-side (no shuffle of the big table), and the few matches are then
    broadcast back for the anti-join. Beyond the limit a plain shuffled anti-join is used.
    """
    scored = predictions.select(F.col("ORD_ORDER_ID").alias(order_col)).where(
        F.col(order_col).isNotNull()
    )
    keys = batch.select(order_col).where(F.col(order_col).isNotNull()).distinct()
    if keys.count() <= broadcast_keys_limit:
        hits = scored.join(F.broadcast(keys), order_col, "left_semi").distinct()
        return batch.join(F.broadcast(hits), order_col, "left_anti")
    return batch.join(scored, order_col, "left_anti")


def project_batch(responses: DataFrame, extra_columns=()) -> DataFrame:
    """The nine columns handed to scoring, renamed for the predictions table mapping."""
    return responses.select(
        F.col("SITE"),
        F.col("BUYER_ID").alias("CUST_ID"),
        F.col("ORDER_ID"),
        response_date(F.col("END_DATE")).alias("END_DATE"),
        F.col("NOTA_NPS"),
        F.col("NPS"),
        F.col("DETRACTION_REASON_NPS").alias("DETRACTION_REASON"),
        F.col("COMMENTS"),
        F.col("SURVEY_ID"),
        *[F.col(c) for c in extra_columns],
    )


def extract_batch(
    responses: DataFrame, predictions: DataFrame | None, profile, as_of, lag_days: int = 3,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The day's unscored detractor comments of a profile (lazy; one scan per table).

    With ``predictions`` None, past predictions are ignored (re-scoring a day).
    """
    rows = drop_null_comments(
        filter_lag_day(filter_sites(filter_detractors(responses), profile), as_of, lag_days)
    )
    if predictions is not None:
        rows = anti_join_scored(rows, predictions)
    return project_batch(rows, extra_columns)


def validate_non_empty(df: DataFrame, what: str = "batch") -> DataFrame:
    """Raise before anything is written if a stage produced no rows."""
    if df.isEmpty():
        raise EmptyBatchError(f"The {what} must be non-empty, but nothing is left to process.")
    return df


def batch_sql(sites, as_of, lag_days: int = 3) -> str:
    """The daily batch as SQL over ``survey_responses`` and ``prediction_history``."""
    day = (as_date(as_of) - dt.timedelta(days=lag_days)).isoformat()
    site_list = ", ".join(f"'{s}'" for s in sites)
    return f"""
SELECT r.SITE, r.BUYER_ID AS CUST_ID, r.ORDER_ID, CAST(r.END_DATE AS DATE) AS END_DATE, r.NOTA_NPS,
       r.NPS, r.DETRACTION_REASON_NPS AS DETRACTION_REASON, r.COMMENTS, r.SURVEY_ID
FROM survey_responses r
WHERE r.ROL = 'B' AND r.NPS = -1 AND r.SITE IN ({site_list})
  AND CAST(r.END_DATE AS DATE) = DATE '{day}' AND r.COMMENTS IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM prediction_history p WHERE p.ORD_ORDER_ID = r.ORDER_ID)
"""


# The Spanish-site and Portuguese-site batches for the run of 2024-03-10, as SQL.
EXTRACT_BATCH_HSP_SQL = batch_sql(("MLM", "MLA", "MLC", "MCO", "MPE", "MLU", "MEC"), "2024-03-10")
EXTRACT_BATCH_MLB_SQL = batch_sql(("MLB",), "2024-03-10")
