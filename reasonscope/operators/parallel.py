"""Spreading CPU-heavy row-wise work over the cluster's cores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reasonscope.sources import storage

#: Spark setting that removes a query's shuffle files when it ends, not when the driver next collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """At least one partition per core before text normalisation or scoring.

    A scan of a big table already yields many partitions and passes through unchanged (no
    shuffle). A small table stored as a single row group would otherwise be normalised and
    scored by one task, so it is redistributed round-robin (deterministic on retry). The size is
    the optimiser's estimate, which runs no job.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size < target * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        return df.repartition(target)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and continue from the saved copy.

    Iterative jobs (training) act on the same data many times; a short plan keeps each action
    cheap to plan, and a lost executor re-reads the saved copy instead of recomputing the text
    normalisation and neighbour search behind it.
    """
    return df.checkpoint(eager=True)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile remove their shuffle files when they end."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def save_rows(df: DataFrame) -> DataFrame:
    """``df`` saved as a compressed table in the session's shared folder, and read from there.

    Like ``cut_lineage``, for rows that take much disk: they are compressed, and the shuffle files that they were
    made with are removed at once.
    """
    spark = df.sparkSession
    folder = storage.new_folder(spark, "rows")
    with shuffle_files_removed(spark):
        df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
