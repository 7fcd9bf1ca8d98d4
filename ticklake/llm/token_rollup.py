"""Token totals kept up to date by signed changes.

Totals are sums, so a change is a row that adds or takes away: a new document
adds its tokens, a deleted one takes them away, and a revised count does both.
A batch of changes is summed to one row per group and appended to a ledger
under its batch id.  Once all its rows are in place, a mark declares the attempt
complete.  Committing a batch again, say after a lost answer, appends the same
rows under another attempt; the totals read one complete attempt of each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.bpe import encode_text, load_vocabulary
from ticklake.llm.columns import text_digest, whole_text

GROUP = ["source", "lang", "tokenizer"]
LEDGER_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long, batch_id string, attempt string"
)
MARK_SCHEMA = "batch_id string, attempt string"


def token_counts(docs: DataFrame, vocabulary_path: str, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, digest, tokens of each whole text and tokenizer (a version name); null counts as empty."""
    schema = "doc_id long, source string, lang string, digest binary, tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            tokens = pa.array([len(encode_text(vocabulary, text.as_py())) for text in batch["text"]], pa.int64())
            kept = [batch["doc_id"], batch["source"], batch["lang"], batch["digest"], tokens]
            yield pa.RecordBatch.from_arrays(kept, ["doc_id", "source", "lang", "digest", "tokens"])

    doc_id, digest = F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest")
    texts = docs.select(doc_id, "source", "lang", digest, whole_text().alias("text"))
    return texts.mapInArrow(count, schema).withColumn("tokenizer", F.lit(tokenizer))


def without_repeats(counts: DataFrame) -> DataFrame:
    """One of the counted rows for each text: that with the largest doc_id, null being the least."""
    row = F.struct("doc_id", *GROUP, "tokens")
    return counts.groupBy("digest").agg(F.max(row).alias("row")).select("row.*")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the counted documents."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take the counted documents away."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace the old counts of documents by new ones, in whatever group either stands."""
    return deletes(old).unionByName(inserts(new))


def commit(changes: DataFrame, ledger: str, batch_id: str) -> None:
    """Append a batch's summed changes to the ledger folder; committing a batch twice counts once."""
    summed = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    stamp = {"batch_id": F.lit(batch_id), "attempt": F.lit(uuid.uuid4().hex)}
    summed.withColumns(stamp).write.mode("append").parquet(f"{ledger}/changes")
    mark = changes.sparkSession.range(0, 1, 1, 1).withColumns(stamp).drop("id")
    mark.write.mode("append").parquet(f"{ledger}/complete")


def totals(spark: SparkSession, ledger: str, batch_ids: list[str] | None = None) -> DataFrame:
    """documents and tokens by source, lang and tokenizer over the given batches, or all committed ones.

    Groups whose documents have all gone are left out.  Null sources and
    languages are groups of their own.
    """
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger}/changes")
    complete = spark.read.schema(MARK_SCHEMA).parquet(f"{ledger}/complete")
    if batch_ids is not None:
        complete = complete.where(F.col("batch_id").isin(batch_ids))
    once = rows.join(complete.groupBy("batch_id").agg(F.min("attempt").alias("attempt")), ["batch_id", "attempt"])
    summed = once.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0 or tokens != 0")
