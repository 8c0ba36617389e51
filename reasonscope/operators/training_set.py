"""Turning hand-labelled comments into a training set.

Rows with an excluded or missing label or a NULL comment are dropped, comments are normalised,
rows whose normalised text is empty are dropped, and the remaining labels are coded 0..K-1 in
ascending code-point order. Coding runs last so that every code occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reasonscope.functions.text import normalize_for_profile
from reasonscope.operators.parallel import spread


def exclude_labels(df: DataFrame, label_col: str, excluded) -> DataFrame:
    return df.where(F.col(label_col).isNotNull() & ~F.col(label_col).isin(list(excluded)))


def encode_labels(df: DataFrame, label_col: str = "categories", code_col: str = "y") -> DataFrame:
    """Code each distinct label by its rank in ascending code-point order.

    The distinct labels are a class-sized table: they are ranked in one small task and
    broadcast back, so the big side is never sorted or shuffled for it.
    """
    labels = df.select(label_col).distinct()
    # binary collation compares UTF-8 bytes, which orders like code points
    coded = labels.select(
        label_col, (F.row_number().over(Window.orderBy(F.col(label_col))) - 1).cast("int").alias(code_col)
    )
    return df.join(F.broadcast(coded), label_col)


def prepared_comments(labelled: DataFrame, profile) -> DataFrame:
    """row_id, COMMENTS, categories, COMMENTS_PREPROCESADOS: the training set before its labels are coded.

    Coding the labels reads all comments once more, which jobs that need no codes can spare.
    """
    label_col = profile.label_column
    rows = spread(exclude_labels(labelled, label_col, profile.excluded_labels).where(
        F.col("COMMENTS").isNotNull()
    ))
    return rows.select(
        F.col("LABEL_ID").alias("row_id"),
        F.col("COMMENTS"),
        F.col(label_col).alias("categories"),
        normalize_for_profile(F.col("COMMENTS"), profile).alias("COMMENTS_PREPROCESADOS"),
    ).where(F.col("COMMENTS_PREPROCESADOS") != "")


def build_training_set(labelled: DataFrame, profile) -> DataFrame:
    """row_id, COMMENTS, categories, y, COMMENTS_PREPROCESADOS (lazy)."""
    coded = encode_labels(prepared_comments(labelled, profile))
    return coded.select("row_id", "COMMENTS", "categories", "y", "COMMENTS_PREPROCESADOS")


def class_counts(training: DataFrame) -> DataFrame:
    return training.groupBy(F.col("categories").alias("label"), "y").agg(F.count(F.lit(1)).alias("rows"))
