"""Connected components of a large graph by alternating star operations.

Each round rewrites the links so that every node points nearer to the smallest node of its
component; a few rounds suffice even for long chains. Links are saved in the session's shared
folder after every round, so a lost executor never costs earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reasonscope.sources import storage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``low``: the smallest of a and its neighbours b."""
    low = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Roots of all nodes that ``links`` (two columns of one orderable type) mention.

    Returns (node, root) with root the smallest node reachable. Repeated, reversed and self links
    are harmless; links with a null end are ignored; no links give an empty table.
    """
    spark = links.sparkSession
    folder = storage.new_folder(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    (links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
     .write.parquet(f"{folder}/0"))
    done, before = 0, None
    while True:
        now = spark.read.parquet(f"{folder}/{done}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        # Large star: neighbours above a node link to the smallest node around it.
        both = now.union(now.select("b", "a"))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its neighbours below it link to the smallest of these.
        small = _to_smallest(large)
        (small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
         .filter("a != b").distinct().write.parquet(f"{folder}/{done + 1}"))
        storage.remove_own(spark, f"{folder}/{done}")
        done, before = done + 1, state
