"""Reports that bring survey answers and their predicted reasons together.

Rows are counted per key before they are joined, so that frequent keys travel as one row, and the
shares are taken over the small counted tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reasonscope.operators.decide import classify
from reasonscope.operators.extract import response_date
from reasonscope.operators.reports import commented_detractors, latest_versions, scored_orders


def _with_share(counted: DataFrame, *within: str) -> DataFrame:
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy(*within)))


def reason_share_by_site_week(responses: DataFrame, predictions: DataFrame) -> DataFrame:
    """Weekly mix of first reasons per site; a prediction has the site of the answer it scored.

    Where several sites match, the first counts; a prediction without a matching answer has site NULL.
    """
    answer = ["ORD_ORDER_ID", "CUS_CUST_ID", "RESPONSE_END_DT", "COMMENT"]
    sites = responses.groupBy(
        F.col("ORDER_ID").alias("ORD_ORDER_ID"), F.col("BUYER_ID").alias("CUS_CUST_ID"),
        response_date(F.col("END_DATE")).alias("RESPONSE_END_DT"), F.col("COMMENTS").alias("COMMENT"),
    ).agg(F.min("SITE").alias("SITE"))
    week = F.date_trunc("week", F.col("RESPONSE_END_DT")).cast("date")
    counted = predictions.join(sites, answer, "left").groupBy(
        "SITE", week.alias("week"), F.col("DETRACTION_REASON_1").alias("reason")
    ).agg(F.count(F.lit(1)).alias("rows"), F.avg("DETRACTION_REASON_1_PROB").alias("mean_prob"))
    return _with_share(counted, "SITE", "week").select("SITE", "week", "reason", "rows", "share", "mean_prob")


def rejected_rows_report(responses: DataFrame, predictions: DataFrame, sites) -> DataFrame:
    """Unscored answers that cannot be published for want of an order, customer or score."""
    batch = commented_detractors(responses, sites).join(scored_orders(predictions), "ORDER_ID", "left_anti")
    missing = {"no_order": "ORDER_ID", "no_customer": "BUYER_ID", "no_score": "NOTA_NPS"}
    incomplete = F.greatest(*[F.col(c).isNull() for c in missing.values()])
    return batch.groupBy("SITE", response_date(F.col("END_DATE")).alias("END_DATE")).agg(
        F.count(F.lit(1)).alias("batch_rows"), F.count_if(incomplete).alias("rejected"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in missing.items()],
    ).where("rejected > 0")


def latest_reasons(predictions: DataFrame) -> DataFrame:
    """(ORD_ORDER_ID, reason): first reason of each order's latest prediction."""
    newest = Window.partitionBy("ORD_ORDER_ID").orderBy(
        F.desc("AUD_INS_DTTM"), F.desc("DETRACTION_REASON_1_PROB"), F.asc("DETRACTION_REASON_1")
    )
    return predictions.withColumn("_n", F.row_number().over(newest)).where("_n = 1").select(
        "ORD_ORDER_ID", F.col("DETRACTION_REASON_1").alias("reason")
    )


def nps_points_lost_by_reason(responses: DataFrame, predictions: DataFrame) -> DataFrame:
    """Net Promoter Score points that each predicted reason costs a site per month.

    A survey counts in its latest version, with the latest prediction of its order.
    """
    surveys = latest_versions(
        responses.select("SURVEY_ID", "LOADED_AT", "ORDER_ID", "NPS", "SITE", "END_DATE", "ROL")
    ).where((F.col("ROL") == "B") & F.col("NPS").isNotNull())
    month = F.trunc(F.col("END_DATE").cast("date"), "month")
    # only detractors keep their order, so all other surveys collapse before the join
    order = F.when(F.col("NPS") == -1, F.col("ORDER_ID"))
    counted = (
        surveys.groupBy("SITE", month.alias("month"), "NPS", order.alias("ORD_ORDER_ID")).agg(F.count(F.lit(1)).alias("n"))
        .join(latest_reasons(predictions), "ORD_ORDER_ID", "left")
        .groupBy("SITE", "month", "NPS", "reason").agg(F.sum("n").alias("n"))
    )
    whole = Window.partitionBy("SITE", "month")
    balance = F.when(F.col("NPS") == 1, F.col("n")).when(F.col("NPS") == -1, -F.col("n")).otherwise(0)
    return (
        counted.withColumn("responses", F.sum("n").over(whole))
        .withColumn("_balance", 100.0 * F.sum(balance).over(whole) / F.col("responses"))
        .where("NPS = -1")
        .select("SITE", "month", "reason", F.col("n").alias("detractors"),
                (100.0 * F.col("n") / F.col("responses")).alias("points_lost"), "responses", F.col("_balance").alias("nps"))
    )


def next_answers(surveys: DataFrame) -> DataFrame:
    """(BUYER_ID, END_DATE, next): time and NPS of what each customer answered next, NULL after the last.

    Of several answers at one instant the lowest SURVEY_ID counts. Answers are ordered within a day
    first and then by day, so that a customer account with very many answers is not one task's work.
    """
    instants = surveys.where(F.col("BUYER_ID").isNotNull() & F.col("END_DATE").isNotNull()).groupBy(
        "BUYER_ID", "END_DATE").agg(F.min(F.struct("SURVEY_ID", "NPS"))["NPS"].alias("NPS"))
    instants = instants.select("BUYER_ID", F.col("END_DATE").cast("date").alias("day"), F.struct("END_DATE", "NPS").alias("answer"))
    later_day = F.lead("first").over(Window.partitionBy("BUYER_ID").orderBy("day")).alias("later")
    days = instants.groupBy("BUYER_ID", "day").agg(F.min("answer").alias("first")).select("BUYER_ID", "day", later_day)
    same_day = F.lead("answer").over(Window.partitionBy("BUYER_ID", "day").orderBy("answer"))
    return instants.withColumn("same", same_day).join(days, ["BUYER_ID", "day"]).select(
        "BUYER_ID", "answer.END_DATE", F.coalesce("same", "later").alias("next"))


def recovery_after_complaint(responses: DataFrame, predictions: DataFrame) -> DataFrame:
    """How many complaints per site and reason were followed by a better answer of the same customer.

    A survey counts in its latest version. The next answer may be about any order on any site. A
    complaint without a customer has none; one without a prediction has reason NULL.
    """
    surveys = latest_versions(
        responses.select("SURVEY_ID", "LOADED_AT", "ORDER_ID", "NPS", "SITE", "END_DATE", "ROL", "BUYER_ID")
    ).where((F.col("ROL") == "B") & F.col("NPS").isNotNull())
    complaints = surveys.where("NPS = -1").select("SITE", F.col("ORDER_ID").alias("ORD_ORDER_ID"), "BUYER_ID", "END_DATE")
    follows = next_answers(surveys)
    # complaints without a customer find nothing and stay out of the join, where they would share a task
    followed = complaints.where("BUYER_ID IS NOT NULL").join(follows, ["BUYER_ID", "END_DATE"], "left").unionByName(
        complaints.where("BUYER_ID IS NULL").withColumn("next", F.lit(None).cast(follows.schema["next"].dataType)))
    days = F.date_diff(F.col("next.END_DATE").cast("date"), F.col("END_DATE").cast("date"))
    totals = ("complaints", "returned", "recovered", "days")
    return (
        followed.groupBy("SITE", "ORD_ORDER_ID").agg(
            F.count(F.lit(1)).alias("complaints"), F.count("next").alias("returned"),
            F.count_if(F.col("next.NPS") != -1).alias("recovered"), F.sum(days).alias("days"))
        .join(latest_reasons(predictions), "ORD_ORDER_ID", "left")
        .groupBy("SITE", "reason").agg(*[F.sum(c).alias(c) for c in totals])
        .select("SITE", "reason", "complaints", "returned", "recovered",
                F.try_divide("recovered", "returned").alias("recovery_rate"), F.try_divide("days", "returned").alias("mean_days"))
    )


def ticked_vs_predicted_reasons(responses: DataFrame, models) -> DataFrame:
    """How the reasons that detractors ticked relate to those the models read in their comments."""
    read = None
    for model in models:
        rows = commented_detractors(responses, model.profile.sites).where(F.col("DETRACTION_REASON_NPS").isNotNull())
        part = classify(rows.select("SITE", F.col("DETRACTION_REASON_NPS").alias("ticked"), "COMMENTS"), model, "COMMENTS").select(
            "SITE", "ticked", F.col("prediction.predicted_clase1").alias("predicted"),
            F.col("prediction.predicted_clase1_proba").alias("prob"),
        )
        read = part if read is None else read.unionByName(part)
    counted = read.groupBy("SITE", "ticked", "predicted").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prob").alias("mean_prob")
    )
    return _with_share(counted, "SITE", "ticked").select("SITE", "ticked", "predicted", "rows", "share", "mean_prob")


REASON_SHARE_BY_SITE_WEEK_SQL = """
WITH placed AS (
  SELECT p.DETRACTION_REASON_1, p.DETRACTION_REASON_1_PROB, CAST(date_trunc('week', p.RESPONSE_END_DT) AS DATE) AS week,
         (SELECT min(r.SITE) FROM survey_responses r
          WHERE r.ORDER_ID = p.ORD_ORDER_ID AND r.BUYER_ID = p.CUS_CUST_ID
            AND CAST(r.END_DATE AS DATE) = p.RESPONSE_END_DT AND r.COMMENTS = p.COMMENT) AS SITE
  FROM prediction_history p)
SELECT SITE, week, DETRACTION_REASON_1 AS reason, count(*) AS "rows",
       count(*) / sum(count(*)) OVER (PARTITION BY SITE, week) AS share, avg(DETRACTION_REASON_1_PROB) AS mean_prob
FROM placed GROUP BY SITE, week, DETRACTION_REASON_1
"""

REJECTED_ROWS_REPORT_SQL = """
SELECT SITE, CAST(END_DATE AS DATE) AS END_DATE, count(*) AS batch_rows,
       count(*) FILTER (ORDER_ID IS NULL OR BUYER_ID IS NULL OR NOTA_NPS IS NULL) AS rejected,
       count(*) FILTER (ORDER_ID IS NULL) AS no_order, count(*) FILTER (BUYER_ID IS NULL) AS no_customer,
       count(*) FILTER (NOTA_NPS IS NULL) AS no_score
FROM survey_responses r
WHERE ROL = 'B' AND NPS = -1 AND COMMENTS IS NOT NULL
  AND SITE IN ('MLM', 'MLA', 'MLC', 'MCO', 'MPE', 'MLU', 'MEC', 'MLB')
  AND NOT EXISTS (SELECT 1 FROM prediction_history p WHERE p.ORD_ORDER_ID = r.ORDER_ID)
GROUP BY ALL HAVING rejected > 0
"""

NPS_POINTS_LOST_BY_REASON_SQL = """
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY SURVEY_ID ORDER BY LOADED_AT DESC NULLS LAST, ORDER_ID DESC NULLS LAST,
    NPS DESC NULLS LAST, SITE DESC NULLS LAST, END_DATE DESC NULLS LAST, ROL DESC NULLS LAST) = 1),
surveys AS (
  SELECT SITE, CAST(date_trunc('month', END_DATE) AS DATE) AS month, NPS, ORDER_ID FROM latest
  WHERE ROL = 'B' AND NPS IS NOT NULL),
totals AS (
  SELECT SITE, month, count(*) AS responses,
         100.0 * (count(*) FILTER (NPS = 1) - count(*) FILTER (NPS = -1)) / count(*) AS nps
  FROM surveys GROUP BY SITE, month),
reasons AS (
  SELECT ORD_ORDER_ID, DETRACTION_REASON_1 AS reason FROM prediction_history
  QUALIFY row_number() OVER (PARTITION BY ORD_ORDER_ID ORDER BY AUD_INS_DTTM DESC NULLS LAST,
    DETRACTION_REASON_1_PROB DESC NULLS LAST, DETRACTION_REASON_1 NULLS FIRST) = 1)
SELECT s.SITE, s.month, r.reason, count(*) AS detractors, 100.0 * count(*) / any_value(t.responses) AS points_lost,
       any_value(t.responses) AS responses, any_value(t.nps) AS nps
FROM surveys s JOIN totals t ON s.SITE IS NOT DISTINCT FROM t.SITE AND s.month IS NOT DISTINCT FROM t.month
LEFT JOIN reasons r ON r.ORD_ORDER_ID = s.ORDER_ID
WHERE s.NPS = -1 GROUP BY s.SITE, s.month, r.reason
"""

RECOVERY_AFTER_COMPLAINT_SQL = """
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY SURVEY_ID ORDER BY LOADED_AT DESC NULLS LAST, ORDER_ID DESC NULLS LAST,
    NPS DESC NULLS LAST, SITE DESC NULLS LAST, END_DATE DESC NULLS LAST, ROL DESC NULLS LAST, BUYER_ID DESC NULLS LAST) = 1),
surveys AS (SELECT * FROM latest WHERE ROL = 'B' AND NPS IS NOT NULL),
reasons AS (
  SELECT ORD_ORDER_ID, DETRACTION_REASON_1 AS reason FROM prediction_history
  QUALIFY row_number() OVER (PARTITION BY ORD_ORDER_ID ORDER BY AUD_INS_DTTM DESC NULLS LAST,
    DETRACTION_REASON_1_PROB DESC NULLS LAST, DETRACTION_REASON_1 NULLS FIRST) = 1),
followed AS (
  SELECT c.SITE, c.ORDER_ID, n.NPS, date_diff('day', CAST(c.END_DATE AS DATE), CAST(n.END_DATE AS DATE)) AS days
  FROM surveys c LEFT JOIN surveys n ON n.BUYER_ID = c.BUYER_ID AND n.END_DATE > c.END_DATE
  WHERE c.NPS = -1
  QUALIFY row_number() OVER (PARTITION BY c.SURVEY_ID ORDER BY n.END_DATE, n.SURVEY_ID NULLS FIRST) = 1)
SELECT f.SITE, r.reason, count(*) AS complaints, count(f.NPS) AS returned, count(*) FILTER (f.NPS <> -1) AS recovered,
       count(*) FILTER (f.NPS <> -1) / nullif(count(f.NPS), 0) AS recovery_rate, avg(f.days) AS mean_days
FROM followed f LEFT JOIN reasons r ON r.ORD_ORDER_ID = f.ORDER_ID
GROUP BY f.SITE, r.reason
"""
