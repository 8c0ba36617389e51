"""Which comments annotators should label next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reasonscope.functions.text import normalize_for_profile
from reasonscope.operators.decide import rank_reasons
from reasonscope.operators.extract import drop_null_comments, filter_detractors, filter_sites
from reasonscope.operators.parallel import spread

DECIMALS = 9
OTHER_SCRIPTS = r"[\p{L}&&[^\p{IsLatin}]]"


def _text(comment: Column, profile) -> Column:
    """The comment as the classifier reads it, without letters of scripts that it cannot read."""
    return normalize_for_profile(F.regexp_replace(comment, OTHER_SCRIPTS, ""), profile)


def unsure_comments(responses: DataFrame, labelled: DataFrame, model, per_reason: int = 200) -> DataFrame:
    """For each reason, the ``per_reason`` detractor comments whose first two reasons are closest.

    Returns (profile, reason, rank, text, gap, surveys, SURVEY_ID, COMMENTS). Each text that the
    classifier reads alike counts once, with the number of surveys that hold it; of equally unsure
    texts, those of more surveys come first. Texts with a label, empty ones and outlier phrases are
    left out. A text that very many surveys share is reduced to one row a survey, then to one row,
    before anything is scored, and every task keeps only its best rows of a reason.
    """
    profile = model.profile
    comments = spread(drop_null_comments(filter_sites(filter_detractors(responses), profile)))
    by_survey = (comments.select("SURVEY_ID", "COMMENTS", _text(F.col("COMMENTS"), profile).alias("text"))
                 .groupBy("text", "SURVEY_ID").agg(F.min("COMMENTS").alias("COMMENTS")))
    texts = by_survey.groupBy("text").agg(
        F.count(F.lit(1)).alias("surveys"), F.min(F.struct("SURVEY_ID", "COMMENTS")).alias("first"))
    known = spread(labelled.where(F.col(profile.label_column).isNotNull() & F.col("COMMENTS").isNotNull())).select(
        _text(F.col("COMMENTS"), profile).alias("text")).distinct()
    candidates = texts.where(~F.col("text").isin("", *profile.outlier_phrases)).join(known, "text", "left_anti")
    found = F.col("prediction")
    ranked = rank_reasons(candidates, model, normalised_col="text").select(
        F.lit(profile.name).alias("profile"), found["predicted_clase1"].alias("reason"), "text",
        F.round(found["predicted_clase1_proba"] - found["predicted_clase2_proba"], DECIMALS).alias("gap"), "surveys", "first.*")
    order = Window.partitionBy("reason").orderBy("gap", F.desc("surveys"), "text")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_reason)
            .select("profile", "reason", "rank", "text", "gap", "surveys", "SURVEY_ID", "COMMENTS"))
