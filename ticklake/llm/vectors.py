"""Embeddings as exact integer vectors, stored for the passes that clustering makes over them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ticklake.llm.columns import stored

#: So many vectors are compared with the centroids at once.
AT_ONCE = 4096
COMPONENTS = "components"


def unpack(column: pa.Array, size: int) -> np.ndarray:
    """Stored components as one row of 64-bit integers a vector."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def integer_vectors(rows: DataFrame, vector: str, size: int, scale: int, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` and ``floor(scale * x)`` of every component, as stored rows.

    Vectors that are null, have other than ``size`` components or hold a null
    or non-finite one are left out.  A component so large that squared
    distances between vectors don't fit a long raises an error.
    """
    limit = math.isqrt(2**61 // size)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(COMPONENTS).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            scaled = np.floor(values.reshape(-1, size) * scale)
            finite = np.isfinite(scaled).all(axis=1)
            whole = scaled[finite]
            if (np.abs(whole) > limit).any():
                raise ValueError(f"components beyond {limit / scale:g} are too large for distances held in a long")
            packed = [row.tobytes() for row in whole.astype("<i8")]
            kept = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(packed, pa.binary())], names=batch.schema.names)

    chosen = rows.where(F.size(vector) == size).select(*keep, F.col(vector).cast("array<double>").alias(COMPONENTS))
    schema = StructType([*chosen.schema.fields[:-1], StructField(COMPONENTS, BinaryType())])
    return stored(chosen.mapInArrow(convert, schema))


def centroid_means(
    vectors: DataFrame, size: int, assign: Callable[[np.ndarray], np.ndarray], groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``groups`` groups, the floor of its vectors' mean, and whether it has any.

    ``assign`` gives each vector's group, or its groups by part (then a
    vector's parts count for the groups of their own).  Every task adds up its
    vectors, so only one row a task and group is shuffled, and one row a group
    reaches the program.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = None, np.zeros(groups, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                rows = unpack(batch.column(0).slice(start, AT_ONCE), size)
                group = assign(rows).reshape(len(rows), -1)
                parts = rows.reshape(group.size, -1)
                order = np.argsort(group.ravel(), kind="stable")
                found, first = np.unique(group.ravel()[order], return_index=True)
                sums = np.zeros((groups, parts.shape[1]), np.int64) if sums is None else sums
                sums[found] += np.add.reduceat(parts[order], first)
                counts += np.bincount(group.ravel(), minlength=groups)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"group": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64()),
             "sums": pa.array([] if sums is None else list(sums[used]), pa.list_(pa.int64()))}
        )

    exact = "decimal(38,0)"
    totals = (
        vectors.select(COMPONENTS)
        .mapInArrow(add_up, "group long, n long, sums array<long>")
        .select("group", "n", F.posexplode("sums").alias("position", "part_sum"))
        .groupBy("group", "position")
        .agg(F.sum(F.col("part_sum").cast(exact)).alias("total"), F.sum("n").alias("n"))
        .collect()
    )
    width = max((row["position"] for row in totals), default=-1) + 1
    means, used = np.zeros((groups, width), np.int64), np.zeros(groups, bool)
    for row in totals:
        means[row["group"], row["position"]] = int(row["total"]) // row["n"]
        used[row["group"]] = True
    return means, used
