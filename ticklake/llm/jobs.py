"""Runnable corpus jobs: ``job(spark, folder)`` over a folder of stored tables."""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import (
    bpe,
    centroid_clusters,
    exact_dedup,
    html_text,
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    token_rollup,
    vector_codes,
)
from ticklake.llm.columns import read, stored
from ticklake.session import scratch_path


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def license_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in each document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    return quality_rules.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def vocabulary_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, as digests, with the text decoded from them."""
    return bpe.encode_documents(read(spark, folder, "documents"), vocabulary_path())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return html_text.extract_main_texts(read(spark, folder, "pages"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, with and without exact repeats.

    Two batches reach the ledger: all documents as they arrived, then the
    change that leaves one row of each text.  ``documents`` and ``tokens`` are
    the totals after the first, ``unique_documents`` and ``unique_tokens``
    those after both.
    """
    docs = read(spark, folder, "documents")
    counts = stored(token_rollup.token_counts(docs, vocabulary_path(), os.path.splitext(bpe.VOCABULARY_FILE)[0]))
    ledger = scratch_path(spark, "token-ledger")
    token_rollup.commit(token_rollup.inserts(counts), ledger, "arrivals")
    token_rollup.commit(token_rollup.revisions(counts, token_rollup.without_repeats(counts)), ledger, "exact repeats")
    unique = token_rollup.totals(spark, ledger).toDF("u_source", "u_lang", "u_tokenizer", "unique_documents", "unique_tokens")
    same_group = reduce(and_, [F.col(name).eqNullSafe(F.col(f"u_{name}")) for name in token_rollup.GROUP])
    return (
        token_rollup.totals(spark, ledger, ["arrivals"])
        .join(unique, same_group, "left")
        .select(*token_rollup.GROUP, "documents", "tokens", *[F.coalesce(n, F.lit(0)).alias(n) for n in unique.columns[3:]])
        .orderBy(F.col("tokens").desc(), *token_rollup.GROUP)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model of the corpus."""
    return language_model.score_documents(read(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that repeat in the corpus."""
    return repeated_passages.remove_repeats(read(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding, with the error it makes."""
    return vector_codes.compress_vectors(read(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    return packing.pack_documents(read(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding and its distance to the centroid."""
    return centroid_clusters.cluster_vectors(read(spark, folder, "embeddings"))
