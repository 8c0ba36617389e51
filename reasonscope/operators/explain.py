"""Which words and phrases spoke most for a comment's first reason."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reasonscope.operators.decide import OUTLIER_LABEL, classify
from reasonscope.operators.features import VOCAB_LOCAL_LIMIT, LocalVocabulary, _vocab_side, local_vocabulary, read_locally, tfidf
from reasonscope.operators.parallel import cut_lineage

DECIMALS = 9


def _explain_locally(scored: DataFrame, keep: list[str], vocabulary: LocalVocabulary, most: int) -> DataFrame:
    """The strongest terms of rows (``keep``, code, _t), each found where its row is."""

    def read(batch: pa.RecordBatch, vocabulary: LocalVocabulary) -> pa.RecordBatch:
        row, term, weight = vocabulary.weigh(batch.column("_t"))
        code = batch.column("code").to_numpy(zero_copy_only=False)
        contribution = np.round(weight * vocabulary.weights[term, code[row] - 1], DECIMALS) if len(row) else weight
        row, term, contribution = (x[contribution > 0] for x in (row, term, contribution))
        order = np.lexsort((term, -contribution, row))
        row, term, contribution = row[order], term[order], contribution[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        row, term, contribution, rank = (x[rank <= most] for x in (row, term, contribution, rank))
        return pa.RecordBatch.from_arrays(
            [*batch.select(keep).take(pa.array(row)).columns, pa.array(rank.astype(np.int32)), vocabulary.terms.take(pa.array(term)),
             pa.array(contribution)], [*keep, "rank", "term", "contribution"])

    schema = T.StructType([*scored.select(*keep).schema.fields, T.StructField("rank", T.IntegerType()),
                           T.StructField("term", T.StringType()), T.StructField("contribution", T.DoubleType())])
    return read_locally(scored, "_t", vocabulary, read, schema)


def explain(comments: DataFrame, model, keep: list[str], text_col: str = "COMMENTS", most: int = 3,
            local_limit: int = VOCAB_LOCAL_LIMIT) -> DataFrame:
    """(the columns ``keep``, reason, rank, term, contribution): up to ``most`` terms for each comment.

    A term's contribution is its TF-IDF weight times its weight for the reason; only contributions
    above zero count, rounded to nine decimals, ties to the term that comes first. The reason is the
    comment's first one after swap rules. Outliers, and comments without such a term, give no rows;
    repeated rows each give theirs. Every task keeps its comments' strongest terms only.
    """
    reason = F.col("prediction")["predicted_clase1"]
    scored = classify(comments.select(*keep, text_col), model, text_col, keep_normalised=True).where(reason != OUTLIER_LABEL)
    code = F.array_position(F.array(*[F.lit(label) for label in model.labels]), reason).cast("int")
    vocabulary = local_vocabulary(model.vocabulary(), local_limit)
    if vocabulary is not None:
        return _explain_locally(scored.select(*keep, reason.alias("reason"), code.alias("code"), "_t"), [*keep, "reason"], vocabulary, most)
    # Saved once: a row's number must not change if a task is run again.
    rows = cut_lineage(scored.select(
        F.struct(F.monotonically_increasing_id().alias("n"), *keep, reason.alias("reason"), code.alias("code")).alias("row"), "_t"))
    vocabulary = model.vocabulary()
    weighted = tfidf(rows, "row", "_t", vocabulary).join(_vocab_side(vocabulary.select("term", "weights")), "term")
    contribution = F.round(F.col("weight") * F.element_at("weights", F.col("row.code")), DECIMALS)
    order = Window.partitionBy("row").orderBy(F.desc("contribution"), "term")
    return (weighted.withColumn("contribution", contribution).where("contribution > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(*[F.col("row")[c].alias(c) for c in [*keep, "reason"]], "rank", "term", "contribution"))
