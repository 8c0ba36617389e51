"""A fitted reason classifier held as Spark tables.

The model is a vocabulary table (term, idf, one weight per class) and a class table (code,
label, intercept) plus the profile parameters (outlier phrases, swap rules). Only the class
table, a handful of rows, is ever brought to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reasonscope import profiles
from reasonscope.sources import storage
from reasonscope.sources import tables as tbl


class ModelFormatError(RuntimeError):
    """A saved model folder lacks one of its parts."""


@dataclass
class ReasonModel:
    profile: profiles.Profile
    terms: DataFrame  # TERM string, IDF double, WEIGHTS array<double> (indexed by class code)
    labels: tuple[str, ...]  # label of class code 0..K-1
    intercepts: tuple[float, ...]

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    def vocabulary(self) -> DataFrame:
        return self.terms.select(F.col("TERM").alias("term"), F.col("IDF").alias("idf"), F.col("WEIGHTS").alias("weights"))


def from_tables(terms: DataFrame, classes: DataFrame, profile) -> ReasonModel:
    """Select one profile's rows of the two model tables. Rows repeated on the key are copies."""
    profile = profiles.get(profile)
    t = (
        terms.where(F.col("PROFILE") == profile.name)
        .dropDuplicates(["TERM"])
        .select("TERM", "IDF", "WEIGHTS")
    )
    rows = (
        classes.where(F.col("PROFILE") == profile.name)
        .dropDuplicates(["Y"])
        .orderBy("Y")
        .collect()
    )
    if not rows:
        raise ModelFormatError(f"no classes for profile {profile.name}")
    codes = [r["Y"] for r in rows]
    if codes != list(range(len(codes))):
        raise ModelFormatError(f"class codes must be 0..K-1, got {codes}")
    return ReasonModel(
        profile, t, tuple(r["LABEL"] for r in rows), tuple(float(r["INTERCEPT"]) for r in rows)
    )


def load_stored(spark: SparkSession, tables_dir: str, profile) -> ReasonModel:
    """The stored model of a profile from the two shared model tables."""
    return from_tables(tbl.model_terms(spark, tables_dir), tbl.model_classes(spark, tables_dir), profile)


def class_table(spark: SparkSession, model: ReasonModel) -> DataFrame:
    return spark.createDataFrame(
        [(model.profile.name, y, lab, b) for y, (lab, b) in enumerate(zip(model.labels, model.intercepts))],
        tbl.MODEL_CLASSES,
    )


def profile_parameters(profile: profiles.Profile) -> dict:
    return {
        "profile": profile.name,
        "outlier_phrases": list(profile.outlier_phrases),
        "swap_rules": [
            {"second": r.second, "firsts": list(r.firsts), "max_gap": r.max_gap}
            for r in profile.swap_rules
        ],
    }


def _profile_from_parameters(params: dict) -> profiles.Profile:
    base = profiles.get(params["profile"])
    rules = tuple(
        profiles.SwapRule(r["second"], tuple(r["firsts"]), float(r["max_gap"]))
        for r in params["swap_rules"]
    )
    return profiles.Profile(
        name=base.name, sites=base.sites, language=base.language, stem=base.stem,
        label_column=base.label_column, excluded_labels=base.excluded_labels,
        outlier_phrases=tuple(params["outlier_phrases"]), swap_rules=rules,
    )


def save(spark: SparkSession, model: ReasonModel, folder: str, metrics: DataFrame | None = None) -> str:
    """Write a model folder: ``terms`` and ``classes`` Parquet tables and ``params.json``.

    The parameter file is written last, so a folder with it is complete.
    """
    model.terms.select(
        F.lit(model.profile.name).alias("PROFILE"), "TERM", "IDF", "WEIGHTS"
    ).write.mode("overwrite").parquet(f"{folder}/terms")
    class_table(spark, model).write.mode("overwrite").parquet(f"{folder}/classes")
    if metrics is not None:
        metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    storage.write_text(spark, f"{folder}/params.json", json.dumps(profile_parameters(model.profile)))
    return folder


def load(spark: SparkSession, folder: str) -> ReasonModel:
    """Read a model folder; fails if any part is missing."""
    for part in ("terms", "classes", "params.json"):
        if not storage.exists(spark, f"{folder}/{part}"):
            raise ModelFormatError(f"model folder {folder} lacks {part}")
    params = json.loads(storage.read_text(spark, f"{folder}/params.json"))
    profile = _profile_from_parameters(params)
    terms = spark.read.schema(tbl.MODEL_TERMS).parquet(f"{folder}/terms")
    classes = spark.read.schema(tbl.MODEL_CLASSES).parquet(f"{folder}/classes")
    return from_tables(terms, classes, profile)


def metrics_schema() -> T.StructType:
    return T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])
