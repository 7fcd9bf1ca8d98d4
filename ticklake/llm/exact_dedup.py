"""Exact deduplication against an index of the digests seen before.

The index is a minimal perfect hash in shards: every distinct digest of the
history owns one slot, which holds the full digest, the id of the document
that stays and the number of copies.  A new batch is reduced to one row per
digest, looked up shard by shard, and compared byte by byte with the slot it
lands on, since a perfect hash sends unknown keys to some slot too.  Digests
that are not in the history form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import NO_ID, by_id, stored, text_digest

DIGEST_BYTES = 32
#: Bits offered per remaining key on each level of the perfect hash.
LOAD = 2
INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, keep_ids array<long>, copies array<long>"
GROUP_SCHEMA = "digest binary, keep_id long, copies long"


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text after lower-casing A to Z; null counts as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest(F.col("text")).alias("digest"),
    )


def _halves(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(packed, "<u8").reshape(-1, DIGEST_BYTES // 8)
    return words[:, 0], words[:, 1] | np.uint64(1)


def _position(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    mixed = (first + np.uint64(level + 1) * second) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(bits)).astype(np.int64)


def build_levels(packed: bytes) -> tuple[list[bytes], np.ndarray]:
    """The bit levels of a minimal perfect hash over distinct digests, and each key's slot.

    On each level a key claims one bit; keys that claim a bit alone keep it,
    the others go on to the next level.  A key's slot is the rank of its bit.
    """
    first, second = _halves(packed)
    left = np.arange(len(first))
    slot = np.zeros(len(first), np.int64)
    levels: list[bytes] = []
    before = 0
    while len(left):
        bits = max(64, LOAD * len(left))
        at = _position(first[left], second[left], len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        settled = alone[at]
        slot[left[settled]] = before + (np.cumsum(alone) - 1)[at[settled]]
        before += int(alone.sum())
        levels.append(np.packbits(alone).tobytes() + bits.to_bytes(8, "little"))
        left = left[~settled]
    return levels, slot


def find_slots(levels: list[bytes], packed: bytes) -> np.ndarray:
    """The slot each digest would own, or -1 where no level has its bit."""
    first, second = _halves(packed)
    slot = np.full(len(first), -1, np.int64)
    left = np.arange(len(first))
    before = 0
    for level, stored_bits in enumerate(levels):
        bits = int.from_bytes(stored_bits[-8:], "little")
        taken = np.unpackbits(np.frombuffer(stored_bits[:-8], np.uint8), count=bits).astype(bool)
        at = _position(first[left], second[left], level, bits)
        hit = taken[at]
        slot[left[hit]] = before + (np.cumsum(taken) - 1)[at[hit]]
        before += int(taken.sum())
        left = left[~hit]
    return slot


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The index of a history given as one row per digest (digest, keep_id, copies)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        packed = b"".join(rows["digest"])
        levels, slot = build_levels(packed)
        order = np.argsort(slot)
        cells = np.frombuffer(packed, np.uint8).reshape(-1, DIGEST_BYTES)[order]
        return pd.DataFrame(
            {
                "shard": [rows["shard"].iloc[0]],
                "levels": [levels],
                "digests": [cells.tobytes()],
                "keep_ids": [rows["keep_id"].to_numpy()[order]],
                "copies": [rows["copies"].to_numpy()[order]],
            }
        )

    return _sharded(history, shards).groupBy("shard").applyInPandas(build, INDEX_SCHEMA)


def merge_batch(index: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    """History and batch together, one row per digest with its winner and copies.

    ``batch`` has one row per digest.  A batch digest found in the index adds
    its copies there and takes the slot over when its doc_id is larger.
    """

    def merge(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if known.empty:
            return new[["digest", "keep_id", "copies"]]
        entry = known.iloc[0]
        cells = np.frombuffer(entry["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
        keep, copies = np.array(entry["keep_ids"]), np.array(entry["copies"])
        unknown = new.iloc[:0]
        if len(new):
            packed = b"".join(new["digest"])
            slot = find_slots(list(entry["levels"]), packed)
            asked = np.frombuffer(packed, np.uint8).reshape(-1, DIGEST_BYTES)
            same = (slot >= 0) & (cells[slot] == asked).all(axis=1)
            at = slot[same]
            keep[at] = np.maximum(keep[at], new["keep_id"].to_numpy()[same])
            copies[at] += new["copies"].to_numpy()[same]
            unknown = new[~same]
        merged = pd.DataFrame({"digest": [c.tobytes() for c in cells], "keep_id": keep, "copies": copies})
        return pd.concat([merged, unknown[["digest", "keep_id", "copies"]]], ignore_index=True)

    left, right = index.groupBy("shard"), _sharded(batch, shards).groupBy("shard")
    return left.cogroup(right).applyInPandas(merge, GROUP_SCHEMA)


def exact_duplicates(docs: DataFrame, keys_per_shard: int = 200_000) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  The document with the largest doc_id stays.  Documents up to the
    middle doc_id are the history, the later ones a batch that arrives on top.
    Rows that repeat a doc_id with the same text are reported each, and one of
    them is kept.  An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.
    """
    rows = stored(digests(docs).groupBy("doc_id", "digest").agg(F.count("*").alias("rows")))
    size = rows.agg(F.count("*").alias("n"), F.expr("percentile_approx(doc_id, 0.5)").alias("middle")).first()
    shards = size["n"] // keys_per_shard + 1
    is_old = F.coalesce(F.col("doc_id") <= F.lit(size["middle"]), F.lit(True))

    def grouped(part: DataFrame) -> DataFrame:
        return part.groupBy("digest").agg(
            F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.sum("rows").alias("copies")
        )

    index = build_index(grouped(rows.where(is_old)), shards)
    groups = merge_batch(index, grouped(rows.where(~is_old)), shards)
    keep_id = F.when(F.col("keep_id") != NO_ID, F.col("keep_id"))
    return (
        rows.join(groups, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep_id) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact repeats, with all their columns; one row of each text stays, whatever ids repeat or are null."""
    ids, digest = F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.unhex("text_sha256").alias("digest")
    keep = exact_duplicates(docs).where("kept").select(ids, digest)
    return by_id(docs).join(keep, ["id", "digest"], "left_semi").select("row.*")
