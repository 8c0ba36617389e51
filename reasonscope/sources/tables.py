"""Declared schemas and readers for the tables the jobs use.

Every reader checks that the stored table has the columns a job needs before reading it with
the declared types, so a renamed or missing column fails loudly instead of reading as NULL.
Readers only project and cast; filters and column pruning applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnError(ValueError):
    pass


SURVEY_RESPONSES = T.StructType([
    T.StructField("SURVEY_ID", T.LongType()),
    T.StructField("ORDER_ID", T.LongType()),
    T.StructField("BUYER_ID", T.LongType()),
    T.StructField("ROL", T.StringType()),
    T.StructField("SITE", T.StringType()),
    T.StructField("NOTA_NPS", T.LongType()),
    T.StructField("NPS", T.IntegerType()),
    T.StructField("END_DATE", T.TimestampNTZType()),
    T.StructField("LOADED_AT", T.TimestampNTZType()),
    T.StructField("DETRACTION_REASON_NPS", T.StringType()),
    T.StructField("SHIPPING_SELLER", T.StringType()),
    T.StructField("COMMENTS", T.StringType()),
])

# Columns of the responses table that the extract reads; the others are optional.
SURVEY_REQUIRED = (
    "SURVEY_ID", "ORDER_ID", "BUYER_ID", "ROL", "SITE", "NOTA_NPS", "NPS", "END_DATE",
    "DETRACTION_REASON_NPS", "COMMENTS",
)

PREDICTIONS = T.StructType([
    T.StructField("ORD_ORDER_ID", T.LongType()),
    T.StructField("CUS_CUST_ID", T.LongType()),
    T.StructField("NPS", T.LongType()),
    T.StructField("COMMENT", T.StringType()),
    T.StructField("RESPONSE_END_DT", T.DateType()),
    T.StructField("DETRACTION_REASON_1", T.StringType()),
    T.StructField("DETRACTION_REASON_1_PROB", T.DoubleType()),
    T.StructField("DETRACTION_REASON_2", T.StringType()),
    T.StructField("DETRACTION_REASON_2_PROB", T.DoubleType()),
    T.StructField("SENTIMENT", T.StringType()),
    T.StructField("SENTIMENT_PROB", T.DoubleType()),
    T.StructField("NEGATIVE_EMOTION", T.StringType()),
    T.StructField("NEGATIVE_EMOTION_PROB", T.DoubleType()),
    T.StructField("AUD_FROM_INTERFACE", T.StringType()),
    T.StructField("AUD_INS_DTTM", T.TimestampNTZType()),
    T.StructField("AUD_UPD_DTTM", T.TimestampNTZType()),
    T.StructField("AUD_TRANSACTION_ID", T.LongType()),
])
PREDICTION_COLUMNS = tuple(PREDICTIONS.names)

BATCH = T.StructType([
    T.StructField("SITE", T.StringType()),
    T.StructField("CUST_ID", T.LongType()),
    T.StructField("ORDER_ID", T.LongType()),
    T.StructField("END_DATE", T.DateType()),
    T.StructField("NOTA_NPS", T.LongType()),
    T.StructField("NPS", T.IntegerType()),
    T.StructField("DETRACTION_REASON", T.StringType()),
    T.StructField("COMMENTS", T.StringType()),
    T.StructField("SURVEY_ID", T.LongType()),
])

LABELLED_HSP = T.StructType([
    T.StructField("LABEL_ID", T.LongType()),
    T.StructField("SITE", T.StringType()),
    T.StructField("COMMENTS", T.StringType()),
    T.StructField("DETRACTION_REASON", T.StringType()),
])

LABELLED_MLB = T.StructType([
    T.StructField("LABEL_ID", T.LongType()),
    T.StructField("SITE", T.StringType()),
    T.StructField("COMMENTS", T.StringType()),
    T.StructField("review", T.StringType()),
])

AFFECT_OUTPUTS = T.StructType([
    T.StructField("SURVEY_ID", T.LongType()),
    T.StructField("MODEL", T.StringType()),
    T.StructField("OUTPUT", T.StringType()),
    T.StructField("LABELS", T.ArrayType(T.StringType())),
    T.StructField("PROBAS", T.ArrayType(T.DoubleType())),
    T.StructField("SCORED_AT", T.TimestampNTZType()),
])

MODEL_TERMS = T.StructType([
    T.StructField("PROFILE", T.StringType()),
    T.StructField("TERM", T.StringType()),
    T.StructField("IDF", T.DoubleType()),
    T.StructField("WEIGHTS", T.ArrayType(T.DoubleType())),
])

MODEL_CLASSES = T.StructType([
    T.StructField("PROFILE", T.StringType()),
    T.StructField("Y", T.IntegerType()),
    T.StructField("LABEL", T.StringType()),
    T.StructField("INTERCEPT", T.DoubleType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, required=None
) -> DataFrame:
    """Read a Parquet table with a declared schema, failing if a required column is absent.

    Optional columns that the table lacks are added as typed NULLs.
    """
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    required = schema.names if required is None else required
    missing = [c for c in required if c not in stored]
    if missing:
        raise MissingColumnError(f"{path} lacks required columns {missing}")
    present = T.StructType([f for f in schema.fields if f.name in stored])
    df = spark.read.schema(present).parquet(path)
    absent = [f for f in schema.fields if f.name not in stored]
    if absent:
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})
    return df.select(*schema.names)


def survey_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(
        spark, table_path(tables_dir, "survey_responses"), SURVEY_RESPONSES, SURVEY_REQUIRED
    )


def prediction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "prediction_history"), PREDICTIONS)


def labelled_comments(spark: SparkSession, tables_dir: str, profile) -> DataFrame:
    if profile.name == "MLB":
        return read_declared(spark, table_path(tables_dir, "labelled_comments_mlb"), LABELLED_MLB)
    return read_declared(spark, table_path(tables_dir, "labelled_comments_hsp"), LABELLED_HSP)


def affect_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "affect_outputs"), AFFECT_OUTPUTS)


def model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "reason_model_terms"), MODEL_TERMS)


def model_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "reason_model_classes"), MODEL_CLASSES)


def empty_predictions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PREDICTIONS)
