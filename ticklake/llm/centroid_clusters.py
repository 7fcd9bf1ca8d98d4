"""Clusters of embeddings around centroids, with exact distances from bit planes.

The components of a vector are whole numbers.  Bit b of all 64 components is
packed into one 64-bit word, the vector's bit plane b.  The dot product of a
vector and a centroid is then the sum, over pairs of planes, of the number of
bits that both planes have set, weighted by the planes' powers of two.  Counts
of set bits are exact, so are the distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import stored
from ticklake.llm.vectors import AT_ONCE, COMPONENTS, centroid_means, integer_vectors, unpack

#: Components of a vector: the bits of a word.
SIZE = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
#: Salt of the hash that picks the first centroids.
SEED = 2
CLUSTER_SCHEMA = "vec_id long, cluster int, distance long"


def bit_planes(rows: np.ndarray, bits: int) -> np.ndarray:
    """One 64-bit word a row and bit: the planes of non-negative components."""
    planes = [np.packbits((rows >> bit).astype(np.uint8) & 1, axis=1).view(np.uint64)[:, 0] for bit in range(bits)]
    return np.stack(planes)


def plane_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The dot product of every row with every other row, from their planes.

    Pairs of planes with the same weight are added up before they are weighted.
    """
    weights = len(rows) + len(others) - 1
    counts = np.zeros((weights, rows.shape[1], others.shape[1]), np.uint16)
    for i, plane in enumerate(rows):
        for j, other in enumerate(others):
            counts[i + j] += np.bitwise_count(plane[:, None] & other[None, :])
    products = np.zeros(counts.shape[1:], np.int64)
    for weight, count in enumerate(counts):
        products += count.astype(np.int64) << weight
    return products


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and the squared distance to it.

    All components are moved by the least of them first, which changes no
    distance and leaves nothing negative.
    """
    least = min(rows.min(), centroids.min())
    rows, centroids = rows - least, centroids - least
    bits = max(int(max(rows.max(), centroids.max())).bit_length(), 1)
    products = plane_products(bit_planes(rows, bits), bit_planes(centroids, bits))
    distances = (rows**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(rows)), chosen]


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The vectors with the smallest hashes of their id, in the order of the hashes."""
    name = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(name.asc_nulls_last(), COMPONENTS).limit(count).select(COMPONENTS).toArrow()
    return unpack(chosen[COMPONENTS], SIZE)


def cluster_vectors(rows: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """The cluster of each embedding after ``rounds`` rounds of moving the centroids to their vectors' mean.

    Components become ``floor(256 * x)``.  The first centroids are the vectors
    whose ids have the smallest hashes; a null id comes last and equal ids go
    by their components.  Of equally near centroids the one with the smaller
    number counts, and a centroid without vectors stays where it is.  Embeddings
    that are null, have other than 64 components or hold a null or non-finite
    one are left out.  Repeated rows are reported each; with fewer vectors than
    centroids there are as many clusters as vectors, and none give no rows.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (the distances summed over the cluster and over all) and centroid_sha256
    (digest of the final centroid's components, joined by commas).
    """
    vectors = integer_vectors(rows, "embedding", SIZE, SCALE, ["vec_id"])
    centres = first_centroids(vectors, centroids)
    for _ in range(rounds if len(centres) else 0):
        means, used = centroid_means(vectors, SIZE, lambda part, centres=centres: nearest(part, centres)[0], len(centres))
        centres = np.where(used[:, None], means, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                cluster, distance = nearest(unpack(part.column(1), SIZE), centres)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"]
                )

    found = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), COMPONENTS).mapInArrow(assign, CLUSTER_SCHEMA))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    clusters = rows.sparkSession.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row a cluster, so its size has a bound.
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
