"""From raw documents to packed training sequences.

Every stage takes (spark, documents, tables_dir) and works on all that the stage before it kept. Between
stages the documents are written to the session's shared folder and read again, so that a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reasonscope.llm import decontaminate, quality, secret_scan, simhash, stream_packing
from reasonscope.llm.jobs import SEQUENCE
from reasonscope.llm.tokens import read_tokenizer
from reasonscope.llm.words import id_remainder
from reasonscope.sources import storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects.

    Null and empty texts are judged by their statistics alone; repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = quality.score_quality(docs, labels, id_remainder("doc_id", 5) == 0, whole_rows=True)
    return scored.filter("predicted = 1").select("document.*")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose doc_id is not in the only column of ``ids``. A null id is in no table."""
    ids = ids.toDF("dropped").distinct()
    return docs.join(ids, docs["doc_id"] == ids["dropped"], "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and rows with equal id and text once.

    Null texts, empty ones and those without words are copies of each other.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    return _without(docs, groups.filter("doc_id != component_id").select("doc_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts contain none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontaminate.find_leaks(docs, benchmark).select("doc_id"))


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and correct the recorded length.

    Every row stays; null and empty texts stay as they are.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in others]).alias("others"))
    clean = secret_scan.find_secrets(rows, also=["others"], mark="[SECRET]")
    values = {c: F.col("others").getField(c) for c in others} | {c: F.col(c) for c in ("doc_id", "text")}
    changed = F.when(F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    values["n_chars"] = F.coalesce(changed, values["n_chars"])
    return clean.select([values[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences; a null or empty text takes one token, its end."""
    return stream_packing.pack_documents(docs, read_tokenizer(), SEQUENCE)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = storage.new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
