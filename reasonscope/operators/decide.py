"""Scoring comments with a reason model: margins, probabilities, top two reasons, business rules.

For a comment with TF-IDF vector x, class y has margin m_y = w_y . x + b_y. Probabilities are
s_y = (clip(m_y, -1, 1) + 1) / 2 divided by their sum (1/K each if the sum is 0). The first
reason is the class of largest margin (lowest code on ties). The second is the second-largest
probability counting repeats, labelled with the lowest code holding that probability, so it
can repeat the first reason on a tie or be any class at probability 0.

With a small vocabulary every task works out its comments' margins on the spot. With a large one,
margins for a whole table take one shuffle: each row is exploded into one element carrying the
row and one element per term occurrence, joined to the (size-checked, broadcast) vocabulary
map-side, hash-partitioned on a row key, and reduced twice on that same partitioning (count per
term, then dot products and norm per row). Rows without known terms keep their element and are
scored from the intercepts. Ranking and rules are array expressions on each row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reasonscope.functions.text import normalize_for_profile
from reasonscope.operators.features import (
    VOCAB_BROADCAST_LIMIT, VOCAB_LOCAL_LIMIT, LocalVocabulary, _vocab_side, local_vocabulary, read_locally, terms,
)
from reasonscope.operators.parallel import spread

PREDICTION_FIELDS = ("predicted_clase1", "predicted_clase1_proba", "predicted_clase2", "predicted_clase2_proba")
OUTLIER_LABEL = "Outlier"


def _local_margins(rows: DataFrame, cols: list[str], vocabulary: LocalVocabulary, intercepts) -> DataFrame:
    """The columns ``cols`` and the margins of the text in ``_scored_text``."""
    k = len(intercepts)

    def read(batch: pa.RecordBatch, vocabulary: LocalVocabulary) -> pa.RecordBatch:
        row, term, weight = vocabulary.weigh(batch.column("_scored_text"))
        margins = np.tile(np.array(intercepts, dtype=float), (len(batch), 1))
        if len(row):
            for y in range(k):
                margins[:, y] += np.bincount(row, weight * vocabulary.weights[term, y], minlength=len(batch))
        lists = pa.ListArray.from_arrays(np.arange(0, margins.size + 1, k, dtype=np.int32), pa.array(margins.ravel()))
        return pa.RecordBatch.from_arrays([*batch.select(cols).columns, lists], [*cols, "margins"])

    schema = T.StructType([*rows.select(*cols).schema.fields, T.StructField("margins", T.ArrayType(T.DoubleType()))])
    return read_locally(rows, "_scored_text", vocabulary, read, schema)


def with_margins(
    df: DataFrame, model, text_col: str, skip: Column | None = None,
    broadcast_limit: int = VOCAB_BROADCAST_LIMIT, carry: list[str] | None = None, local_limit: int = VOCAB_LOCAL_LIMIT,
) -> DataFrame:
    """``df`` plus ``margins`` (array<double>, one per class code). Repeated rows stay repeated.

    Rows where ``skip`` is true get no terms (they are scored from the intercepts, cheaply).
    ``carry`` names the columns kept in the result (all by default); helper columns left out
    are not shuffled.
    """
    k = model.n_classes
    cols = carry if carry is not None else df.columns
    row_type = df.select(F.struct(*cols).alias("r")).schema["r"].dataType
    text = F.col(text_col)
    if skip is not None:
        text = F.when(skip, F.lit("")).otherwise(text)
    vocabulary = local_vocabulary(model.vocabulary(), local_limit)
    if vocabulary is not None:
        return _local_margins(df.select(*cols, text.alias("_scored_text")), cols, vocabulary, model.intercepts)
    elem_type = T.StructType([T.StructField("term", T.StringType()), T.StructField("row", row_type)])
    elements = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("term"), F.struct(*cols).alias("row"))),
        F.transform(terms(text), lambda t: F.struct(t.alias("term"), F.lit(None).cast(row_type).alias("row"))),
    ).cast(T.ArrayType(elem_type))
    occ = (
        df.withColumn("_rk", F.monotonically_increasing_id())
        .select("_rk", F.explode(elements).alias("e"))
        .select("_rk", "e.term", "e.row")
    )
    vocab = model.vocabulary()
    known = occ.join(_vocab_side(vocab, broadcast_limit), "term", "left").where(
        F.col("term").isNull() | F.col("idf").isNotNull()
    )
    per_term = (
        known.repartition("_rk")
        .groupBy("_rk", "term")
        .agg(
            F.first("row", ignorenulls=True).alias("row"),
            (F.count(F.lit(1)) * F.first("idf")).alias("raw"),
            F.first("weights").alias("weights"),
        )
    )
    dots = [F.sum(F.col("raw") * F.col("weights")[y]) for y in range(k)]
    per_row = per_term.groupBy("_rk").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.sum(F.col("raw") * F.col("raw")).alias("sumsq"),
        *[d.alias(f"_d{y}") for y, d in enumerate(dots)],
    )
    norm = F.sqrt(F.coalesce(F.col("sumsq"), F.lit(0.0)))
    margins = F.array(*[
        F.when(norm > 0, F.col(f"_d{y}") / norm).otherwise(F.lit(0.0)) + F.lit(float(b))
        for y, b in enumerate(model.intercepts)
    ])
    return per_row.select("row.*", margins.alias("margins"))


def probabilities(margins: Column, k: int) -> Column:
    s = F.transform(margins, lambda m: (F.least(F.greatest(m, F.lit(-1.0)), F.lit(1.0)) + 1.0) / 2.0)
    total = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total == 0, F.array_repeat(F.lit(1.0 / k), k)).otherwise(
        F.transform(s, lambda x: x / total)
    )


def top_two(margins: Column, labels) -> Column:
    """struct(predicted_clase1, predicted_clase1_proba, predicted_clase2, predicted_clase2_proba)."""
    k = len(labels)
    p = probabilities(margins, k)
    label_arr = F.array(*[F.lit(lab) for lab in labels])
    i1 = F.array_position(margins, F.array_max(margins))
    p2 = F.element_at(F.sort_array(p, asc=False), 2) if k > 1 else F.lit(None).cast("double")
    i2 = F.array_position(p, p2)
    return F.struct(
        F.element_at(label_arr, i1.cast("int")).alias("predicted_clase1"),
        F.element_at(p, i1.cast("int")).alias("predicted_clase1_proba"),
        F.element_at(label_arr, i2.cast("int")).alias("predicted_clase2"),
        p2.alias("predicted_clase2_proba"),
    )


def apply_swap_rules(pred: Column, rules) -> Column:
    """Swap the two reasons when a rule fires; the gap is computed once, before any swap."""
    c1, p1 = pred["predicted_clase1"], pred["predicted_clase1_proba"]
    c2, p2 = pred["predicted_clase2"], pred["predicted_clase2_proba"]
    gap = p1 - p2
    fire = F.lit(False)
    for rule in reversed(rules):
        cond = (c2 == F.lit(rule.second)) & c1.isin(list(rule.firsts)) & (gap <= F.lit(rule.max_gap))
        fire = F.when(cond, F.lit(True)).otherwise(fire)
    fire = F.coalesce(fire, F.lit(False))
    return F.when(
        fire,
        F.struct(c2.alias("predicted_clase1"), p2.alias("predicted_clase1_proba"),
                 c1.alias("predicted_clase2"), p1.alias("predicted_clase2_proba")),
    ).otherwise(pred)


def outlier_prediction() -> Column:
    return F.struct(
        F.lit(OUTLIER_LABEL).alias("predicted_clase1"),
        F.lit(1.0).alias("predicted_clase1_proba"),
        F.lit(None).cast("string").alias("predicted_clase2"),
        F.lit(None).cast("double").alias("predicted_clase2_proba"),
    )


def rank_reasons(df: DataFrame, model, text_col: str = "COMMENTS", normalised_col: str | None = None) -> DataFrame:
    """``df`` plus a ``prediction`` struct from the raw model ranking (no phrases, no rules)."""
    df = spread(df)
    if normalised_col is None:
        df = df.withColumn("_t", normalize_for_profile(F.col(text_col), model.profile))
        normalised_col = "_t"
    keep = [c for c in df.columns if c != "_t"]
    scored = with_margins(df, model, normalised_col, carry=keep)
    return scored.withColumn("prediction", top_two(F.col("margins"), model.labels)).drop("margins")


def classify(df: DataFrame, model, text_col: str = "COMMENTS", keep_normalised: bool = False) -> DataFrame:
    """``df`` plus ``prediction``: outlier phrases answered without the model, then the ranking
    with the profile's swap rules. ``keep_normalised`` adds the text that the model read as ``_t``."""
    profile = model.profile
    t = F.col("_t")
    df = spread(df).withColumn("_t", normalize_for_profile(F.col(text_col), profile))
    phrases = list(profile.outlier_phrases)
    is_outlier = t.isin(phrases) if phrases else F.lit(False)
    keep = [c for c in df.columns if c != "_t" or keep_normalised] + ["_outlier"]
    scored = with_margins(df.withColumn("_outlier", is_outlier), model, "_t", skip=F.col("_outlier"), carry=keep)
    ranked = top_two(F.col("margins"), model.labels)
    if profile.swap_rules:
        ranked = apply_swap_rules(ranked, profile.swap_rules)
    pred = F.when(F.col("_outlier"), outlier_prediction()).otherwise(ranked)
    return scored.withColumn("prediction", pred).drop("margins", "_outlier")


def expand_prediction(df: DataFrame) -> DataFrame:
    """Spread the prediction struct into its four columns next to the input."""
    return df.select(*[c for c in df.columns if c != "prediction"], *[F.col("prediction")[f].alias(f) for f in PREDICTION_FIELDS])
