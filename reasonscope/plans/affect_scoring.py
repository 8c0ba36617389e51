"""Running pretrained sentiment and emotion models over detractor comments.

The models themselves are supplied by the caller: a loader per model name returns a function
from a list of texts to results (``output`` and ``probas``). Each task loads a model once and
scores Arrow batches of comments, so the work spreads over the cluster with the comments. The
result has the layout of the stored model outputs (SURVEY_ID, MODEL, OUTPUT, LABELS, PROBAS,
SCORED_AT), ready for ``operators.affect.attach_sentiment`` and ``attach_negative_emotion``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reasonscope.operators import affect
from reasonscope.operators.parallel import spread


def detractor_comments(responses: DataFrame, sites) -> DataFrame:
    """(SURVEY_ID, COMMENTS) of buyers' detractor answers with a comment on the given sites."""
    return responses.where(
        (F.col("ROL") == "B") & (F.col("NPS") == -1) & F.col("SITE").isin(list(sites))
        & F.col("COMMENTS").isNotNull()
    ).select("SURVEY_ID", "COMMENTS")


def score_affect(comments: DataFrame, loaders: dict, scored_at) -> DataFrame:
    """Raw results of every model in ``loaders`` (name -> loader) over the comments."""
    comments = spread(comments)
    ts = F.lit(str(scored_at)).cast("timestamp_ntz")
    parts = [
        affect.affect_results(comments, name, affect.score_with_model(load), ts)
        for name, load in loaders.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
