"""The scoring stream and the daily jobs of both profiles in turn, on one predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reasonscope.plans import publish as pub
from reasonscope.plans.store import PredictionStore
from reasonscope.streaming import detractors


def publish_all(
    spark: SparkSession, stream: DataFrame, responses: DataFrame, store: PredictionStore, models: dict, as_of, run_ts,
    tag: str, checkpoint: str,
) -> None:
    """Score what has arrived on the stream, then run the day's HSP and MLB jobs.

    Each writer leaves out the orders that it finds in the table. A day without a batch appends
    nothing. Started again after a stop, with the same checkpoint, nothing is appended twice.
    """
    detractors.start_scoring(spark, stream, store, models["HSP"], tag, checkpoint).awaitTermination()
    for model in (models["HSP"], models["MLB"]):
        pub.empty_batch_ok(lambda model=model: pub.score_and_publish(spark, responses, store, model, as_of, run_ts, tag))
