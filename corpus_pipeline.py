"""Turn a folder of raw documents into packed training sequences.

Stages run in order.  Each takes what the one before it kept, as written Parquet,
and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.llm import jobs, quality, simhash, toxicity
from relaysync.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or that the quality trees reject."""
    trees = quality.train(docs, jobs.table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    stats = docs.withColumn("__stats", quality.assess(spark, F.col("text"), trees))
    good = ~quality.base_failed(F.col("__stats")) & (F.col("__stats.score") >= jobs.GOOD_SCORE)
    return stats.where(good).drop("__stats")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model marks."""
    model = toxicity.train(docs, jobs.table(spark, sf_dir, "labels"), "doc_id", "text", "toxic")
    return docs.where(toxicity.score(spark, F.col("text"), model) < jobs.TOXIC_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, repeated rows included."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    found = simhash.near_duplicates(rows, "__row", "text")
    first = found.where(F.col("__row") == F.col("component_id")).select("__row")
    return rows.join(first, "__row", "left_semi").drop("__row")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into tokens and place them in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
