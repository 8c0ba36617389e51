"""Ready-to-run jobs over a folder of tables, ``fn(spark, tables_dir)``.

Each applies one operator of this package, with production settings, to the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reasonscope.llm import (cross_polytope, decontaminate, lexical_search, licenses, quality, secret_scan, simhash,
                             sorted_packing, stream_packing, subword_lm, toxicity, warc, whitening)
from reasonscope.llm.tokens import read_tokenizer
from reasonscope.llm.words import id_remainder
from reasonscope.sources import storage

SEQUENCE = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is not learned from."""
    return subword_lm.score_documents(_table(spark, tables_dir, "documents"), id_remainder("doc_id", 10) == 0,
                                      read_tokenizer())


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def write_token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token-id matrices, and read the matrices back."""
    folder = storage.new_folder(spark, "token-matrices")
    sorted_packing.packed_matrices(_table(spark, tables_dir, "documents"), read_tokenizer(), SEQUENCE).write.parquet(folder)
    return spark.read.parquet(folder)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a third of the labels is held out."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"),
                                   id_remainder("doc_id", 3) == 1)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return stream_packing.pack_documents(_table(spark, tables_dir, "documents"), read_tokenizer(), SEQUENCE)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the labels is held out."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"),
                                 id_remainder("doc_id", 5) == 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return cross_polytope.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a checksum of the pattern matches, all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives that keep each payload once, and read the archives back."""
    folder = storage.new_folder(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.resolve_revisits(warc.read_archives(spark, folder))


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document states: places of set phrases, all labels, and the surest detection."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"))
    phrases = F.filter("detections", lambda d: d["kind"] == "phrase")
    places = F.transform(phrases, lambda d: d["first_word"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(phrases).alias("base_labels"),
                        labels(F.col("detections")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("detections", lambda d: d["certainty"])), F.lit(0.0)).alias("score"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading components of every embedding at unit variance."""
    white = whitening.whiten(_table(spark, tables_dir, "embeddings"), 8)
    return white.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
