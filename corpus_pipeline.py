"""From raw documents to an encoded training mix, in stages.

Each stage takes the documents that the one before it left, so a run can be
resumed at any stage from the rows written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.llm import bpe, exact_dedup, mixing, near_duplicates, quality_rules
from ticklake.llm.columns import read
from ticklake.llm.jobs import vocabulary_path
from ticklake.session import scratch_path


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good_documents(docs, read(spark, folder, "labels"))


def drop_exact_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix takes them."""
    return mixing.repeat_to_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the mixed documents."""
    return bpe.encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_bad_documents),
    ("exact repeats", drop_exact_repeats),
    ("near repeats", drop_near_repeats),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to shared storage and read by the next stage."""
    root = scratch_path(spark, "corpus")
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
