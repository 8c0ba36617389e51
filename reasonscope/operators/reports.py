"""Monitoring reports over the survey responses and the predictions table.

Each report is one declarative plan: filters and projections reach the Parquet scan, and
aggregations run with map-side partial aggregation before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reasonscope.operators.extract import quarter_label, response_date, response_year
from reasonscope.sources.tables import PREDICTION_COLUMNS


def latest_versions(responses: DataFrame) -> DataFrame:
    """One row per SURVEY_ID: its latest-loaded version.

    Rows tied on LOADED_AT should be exact repeats; if they are not, the largest row (columns
    compared left to right, NULL smallest) wins, so the result never depends on row order.
    A survey has a handful of versions, so the shuffle on SURVEY_ID is even, and the max
    aggregate keeps one row per key with partial aggregation before the exchange.
    """
    cols = ["LOADED_AT"] + [c for c in responses.columns if c not in ("SURVEY_ID", "LOADED_AT")]
    return (
        responses.groupBy("SURVEY_ID")
        .agg(F.max(F.struct(*cols)).alias("v"))
        .select("SURVEY_ID", "v.*")
    )


def detractor_counts_by_quarter(responses: DataFrame) -> DataFrame:
    latest = latest_versions(responses.select("SURVEY_ID", "LOADED_AT", "SITE", "END_DATE", "NPS", "COMMENTS"))
    d = response_date(F.col("END_DATE"))
    is_detractor = F.coalesce(F.col("NPS") == -1, F.lit(False))
    return latest.groupBy(
        "SITE", response_year(d).alias("YEAR"), quarter_label(d).alias("QUARTER")
    ).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(is_detractor).alias("detractors"),
        F.count_if(is_detractor & F.col("COMMENTS").isNotNull()).alias("commented_detractors"),
    )


def commented_detractors(responses: DataFrame, sites) -> DataFrame:
    return responses.where(
        (F.col("ROL") == "B") & (F.col("NPS") == -1) & F.col("SITE").isin(list(sites))
        & F.col("COMMENTS").isNotNull()
    )


def scored_orders(predictions: DataFrame) -> DataFrame:
    """Distinct scored order ids (aggregated before the shuffle, so the result is compact)."""
    return predictions.select(F.col("ORD_ORDER_ID").alias("ORDER_ID")).where(
        F.col("ORDER_ID").isNotNull()
    ).distinct()


def late_response_audit(responses: DataFrame, predictions: DataFrame, sites, lag_days: int = 3) -> DataFrame:
    d = response_date(F.col("END_DATE"))
    loaded = F.to_date(F.col("LOADED_AT"))
    late = commented_detractors(responses, sites).where(loaded > F.date_add(d, lag_days))
    flagged = late.join(
        scored_orders(predictions).withColumn("scored", F.lit(True)), "ORDER_ID", "left"
    )
    return flagged.select(
        "SURVEY_ID", "SITE", d.alias("END_DATE"), "LOADED_AT",
        F.datediff(loaded, F.date_add(d, lag_days)).alias("days_late"),
        F.coalesce(F.col("scored"), F.lit(False)).alias("scored"),
    )


def unscored_backlog(responses: DataFrame, predictions: DataFrame, sites) -> DataFrame:
    rows = commented_detractors(responses, sites).join(scored_orders(predictions), "ORDER_ID", "left_anti")
    return rows.groupBy("SITE", response_date(F.col("END_DATE")).alias("END_DATE")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ORDER_ID").alias("orders")
    )


def duplicate_predictions_audit(predictions: DataFrame) -> DataFrame:
    """Orders stored more than once; distinct_rows compares all 17 columns.

    Rows are first reduced to distinct full rows with their multiplicity (partial aggregation
    map-side), then to orders, so no group is collected whole.
    """
    cols = list(PREDICTION_COLUMNS)
    per_row = predictions.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("ORD_ORDER_ID")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("AUD_INS_DTTM").alias("first_ins"),
            F.max("AUD_INS_DTTM").alias("last_ins"),
        )
        .where(F.col("rows") >= 2)
    )


def reason_counts(predictions: DataFrame) -> DataFrame:
    """Rows per first reason, largest first; the order is part of the result."""
    return (
        predictions.where(F.col("DETRACTION_REASON_1").isNotNull())
        .groupBy(F.col("DETRACTION_REASON_1").alias("reason"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("reason").asc())
    )


def reason_counts_by_day(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("RESPONSE_END_DT", F.col("DETRACTION_REASON_1").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ORD_ORDER_ID").alias("orders"),
        F.avg("DETRACTION_REASON_1_PROB").alias("mean_prob"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's row count and the column's NULL count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
    ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("__rows").alias("rows"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns
        ])).alias("s"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"), "s.column_name", "rows", "s.nulls"
    )


def preview_rows(predictions: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order; a top-k, so each task keeps only ``n`` rows."""
    return predictions.orderBy(
        "ORD_ORDER_ID", "AUD_INS_DTTM", "COMMENT", "DETRACTION_REASON_1_PROB"
    ).limit(n)


def training_class_counts(training_sets: dict) -> DataFrame:
    """Rows per class of each profile's prepared training set."""
    parts = [
        t.groupBy(F.col("categories").alias("label"), "y").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("profile"), "label", "y", "rows")
        for name, t in training_sets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




def reason_share_by_week(predictions: DataFrame) -> DataFrame:
    """Weekly mix of first reasons: rows, share of the week's rows and mean probability.

    Weeks start on Monday of the response date. The share is computed on the aggregated table
    (weeks x reasons rows), so its window never sees raw rows.
    """
    week = F.date_trunc("week", F.col("RESPONSE_END_DT")).cast("date")
    per = predictions.groupBy(week.alias("week_start"), F.col("DETRACTION_REASON_1").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("DETRACTION_REASON_1_PROB").alias("mean_prob")
    )
    total = F.sum("rows").over(Window.partitionBy("week_start"))
    return per.select("week_start", "reason", "rows", (F.col("rows") / total).alias("share"), "mean_prob")

# ---- the same reports as SQL over tables named survey_responses and prediction_history ------

_COMMENTED_DETRACTOR_SQL = (
    "r.ROL = 'B' AND r.NPS = -1 AND r.SITE IN ('MLM', 'MLA', 'MLC', 'MCO', 'MPE', 'MLU', 'MEC', 'MLB') "
    "AND r.COMMENTS IS NOT NULL"
)

DETRACTOR_COUNTS_BY_QUARTER_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY SURVEY_ID
      ORDER BY LOADED_AT DESC, SITE DESC NULLS LAST, END_DATE DESC NULLS LAST, NPS DESC NULLS LAST,
               COMMENTS DESC NULLS LAST) AS rn
    FROM survey_responses) WHERE rn = 1)
SELECT SITE, CAST(year(CAST(END_DATE AS DATE)) AS INTEGER) AS YEAR,
       'Q' || CAST(quarter(CAST(END_DATE AS DATE)) AS VARCHAR) AS QUARTER,
       count(*) AS surveys,
       count(*) FILTER (WHERE NPS = -1) AS detractors,
       count(*) FILTER (WHERE NPS = -1 AND COMMENTS IS NOT NULL) AS commented_detractors
FROM latest GROUP BY 1, 2, 3
"""

LATE_RESPONSE_AUDIT_SQL = f"""
SELECT r.SURVEY_ID, r.SITE, CAST(r.END_DATE AS DATE) AS END_DATE, r.LOADED_AT,
       CAST(date_diff('day', CAST(r.END_DATE AS DATE) + 3, CAST(r.LOADED_AT AS DATE)) AS INTEGER) AS days_late,
       EXISTS (SELECT 1 FROM prediction_history p WHERE p.ORD_ORDER_ID = r.ORDER_ID) AS scored
FROM survey_responses r
WHERE {_COMMENTED_DETRACTOR_SQL} AND CAST(r.LOADED_AT AS DATE) > CAST(r.END_DATE AS DATE) + 3
"""

UNSCORED_BACKLOG_SQL = f"""
SELECT r.SITE, CAST(r.END_DATE AS DATE) AS END_DATE, count(*) AS rows, count(DISTINCT r.ORDER_ID) AS orders
FROM survey_responses r
WHERE {_COMMENTED_DETRACTOR_SQL}
  AND NOT EXISTS (SELECT 1 FROM prediction_history p WHERE p.ORD_ORDER_ID = r.ORDER_ID)
GROUP BY 1, 2
"""

DUPLICATE_PREDICTIONS_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM prediction_history GROUP BY ALL)
SELECT ORD_ORDER_ID, sum(n) AS rows, count(*) AS distinct_rows,
       min(AUD_INS_DTTM) AS first_ins, max(AUD_INS_DTTM) AS last_ins
FROM d GROUP BY ORD_ORDER_ID HAVING sum(n) >= 2
"""

REASON_COUNTS_SQL = """
SELECT DETRACTION_REASON_1 AS reason, count(*) AS count
FROM prediction_history WHERE DETRACTION_REASON_1 IS NOT NULL
GROUP BY 1 ORDER BY count DESC, reason ASC
"""

REASON_COUNTS_BY_DAY_SQL = """
SELECT RESPONSE_END_DT, DETRACTION_REASON_1 AS reason, count(*) AS rows,
       count(DISTINCT ORD_ORDER_ID) AS orders, avg(DETRACTION_REASON_1_PROB) AS mean_prob
FROM prediction_history GROUP BY 1, 2
"""

PREVIEW_PREDICTIONS_SQL = """
SELECT * FROM prediction_history
ORDER BY ORD_ORDER_ID, AUD_INS_DTTM, COMMENT, DETRACTION_REASON_1_PROB LIMIT 5
"""


def null_profile_sql(tables: dict) -> str:
    """One SELECT per column of each table, unioned: rows and NULL count."""
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}"
        for t, cols in tables.items() for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = null_profile_sql({
    "survey_responses": (
        "SURVEY_ID", "ORDER_ID", "BUYER_ID", "ROL", "SITE", "NOTA_NPS", "NPS", "END_DATE", "LOADED_AT",
        "DETRACTION_REASON_NPS", "SHIPPING_SELLER", "COMMENTS",
    ),
    "prediction_history": PREDICTION_COLUMNS,
})

REASON_SHARE_BY_WEEK_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('week', RESPONSE_END_DT) AS DATE) AS week_start, DETRACTION_REASON_1 AS reason,
         count(*) AS rows, avg(DETRACTION_REASON_1_PROB) AS mean_prob
  FROM prediction_history GROUP BY 1, 2)
SELECT week_start, reason, rows, rows / sum(rows) OVER (PARTITION BY week_start) AS share, mean_prob
FROM per
"""
