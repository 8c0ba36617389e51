"""Incremental extract and continuous scoring of detractor comments with Structured Streaming.

Survey answers arrive as a stream (ordered by ``LOADED_AT``). Two jobs read it:

* ``start_extract`` emits every Spanish-site detractor comment whose order has no stored
  prediction, for every response date, late arrivals included, exact repeated rows once. It
  writes a Parquet folder through the file sink, whose commit log makes each micro-batch
  appear exactly once across restarts.

* ``start_scoring`` classifies the same rows and appends them to the predictions table that the
  daily jobs use. Outliers are dropped, rows that cannot be stored go to a rejected folder, and per
  order only the answers with the earliest ``LOADED_AT`` are published; that rule is kept across
  micro-batches by a table in the checkpoint folder (one timestamp per published order). Orders that a
  daily job has published meanwhile are left out. Each micro-batch is a run of its own in the
  table's store, so a replayed batch is appended once.

The stored predictions the extract is compared with are snapshotted into the checkpoint folder
at the first start, so a restart sees the table as it was then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reasonscope.functions.text import normalize_for_profile
from reasonscope.operators.extract import project_batch
from reasonscope.plans import publish as pub
from reasonscope.plans.store import PredictionStore
from reasonscope.sources import storage
from reasonscope.sources.tables import SURVEY_RESPONSES


def responses_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Survey answers arriving as Parquet files in ``folder``, with the declared schema."""
    reader = spark.readStream.schema(SURVEY_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def scored_orders_snapshot(spark: SparkSession, predictions: DataFrame, checkpoint: str) -> DataFrame:
    """Distinct scored order ids, saved at the first start and reused on every restart."""
    path = f"{checkpoint}/scored_orders"
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        predictions.select(F.col("ORD_ORDER_ID").alias("ORDER_ID")).where(
            F.col("ORDER_ID").isNotNull()
        ).distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unscored_detractors(stream: DataFrame, scored_orders: DataFrame, profile, keep=()) -> DataFrame:
    """Detractor comments of the profile's sites whose order is unscored (NULL matches nothing).

    Exact repeated rows are emitted once, however late they arrive: the state keeps a checksum of
    every row that passed the filters, and none is dropped for its age. Scored orders are a static table joined to every
    micro-batch; a NULL order never matches, so it is kept.
    """
    rows = stream.where(
        (F.col("ROL") == "B") & (F.col("NPS") == -1) & F.col("SITE").isin(list(profile.sites))
        & F.col("COMMENTS").isNotNull()
    )
    microseconds = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    whole_row = F.sha2(F.to_json(F.struct(*SURVEY_RESPONSES.names), microseconds), 256)
    rows = rows.withColumn("_row", whole_row).dropDuplicates(["_row"]).drop("_row")
    rows = rows.join(scored_orders, "ORDER_ID", "left_anti")
    return project_batch(rows, keep)


def start_extract(
    spark: SparkSession, stream: DataFrame, predictions: DataFrame, profile, out_dir: str, checkpoint: str,
    available_now: bool = True,
):
    """Start the incremental extract; returns the StreamingQuery."""
    orders = scored_orders_snapshot(spark, predictions, checkpoint)
    rows = unscored_detractors(stream, orders, profile)
    writer = (
        rows.writeStream.format("parquet").option("path", out_dir)
        .option("checkpointLocation", f"{checkpoint}/extract").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---- continuous scoring --------------------------------------------------------------------

FIRST_ANSWERS = "ORDER_ID long, LOADED_AT timestamp_ntz, batch long"


def first_answers(candidates: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The rows of a micro-batch with the earliest LOADED_AT of their order, in this and all earlier micro-batches.

    ``folder`` keeps when the first answer of each order was loaded, by the micro-batch that brought it. A replayed
    micro-batch writes its own part anew and reads only what came before, so it finds the same rows.
    """
    spark = candidates.sparkSession
    first = candidates.groupBy("ORDER_ID").agg(F.min("LOADED_AT").alias("LOADED_AT"))
    if storage.exists(spark, folder):
        earlier = spark.read.schema(FIRST_ANSWERS).parquet(folder).where(F.col("batch") < batch_id)
        first = first.join(earlier, "ORDER_ID", "left_anti")
    first.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    known = spark.read.schema(FIRST_ANSWERS).parquet(folder).where(F.col("batch") <= batch_id)
    return candidates.join(known.drop("batch"), ["ORDER_ID", "LOADED_AT"], "left_semi")


def _publish_micro_batch(store: PredictionStore, model, tag: str, stream_id: str, checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, run_id = batch.sparkSession, f"{stream_id}-{batch_id}"
        rejected = f"{store.run_dir(run_id)}/rejected"
        batch = batch.persist()
        try:
            if not storage.exists(spark, f"{rejected}/_SUCCESS"):
                pub.rejected(batch).drop("_outlier").write.mode("overwrite").parquet(rejected)

            def rows() -> DataFrame:
                candidates = batch.where(pub.storable(batch) & ~F.col("_outlier")).drop("_outlier")
                publish = store.unpublished(first_answers(candidates, f"{checkpoint}/first_answers", batch_id), stream_id)
                second = F.date_trunc("second", F.col("LOADED_AT")).cast("timestamp_ntz")
                return pub.to_prediction_rows(pub.classify_batch(publish, model), None, tag, audit_ts=second)

            store.append_once(spark, run_id, rows)
        finally:
            batch.unpersist()

    return handle


def start_scoring(
    spark: SparkSession, stream: DataFrame, store: PredictionStore, model, tag: str, checkpoint: str,
    available_now: bool = True,
):
    """Start continuous scoring into the store's table; returns the StreamingQuery."""
    orders = scored_orders_snapshot(spark, store.read(spark), checkpoint)
    phrases = list(model.profile.outlier_phrases)
    rows = unscored_detractors(stream, orders, model.profile, keep=("LOADED_AT",)).withColumn(
        "_outlier", normalize_for_profile(F.col("COMMENTS"), model.profile).isin(phrases) if phrases else F.lit(False))
    stream_id = pub.run_id("stream", checkpoint=checkpoint, profile=model.profile.name)
    writer = (
        rows.writeStream.foreachBatch(_publish_micro_batch(store, model, tag, stream_id, checkpoint))
        .option("checkpointLocation", f"{checkpoint}/scoring").outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
