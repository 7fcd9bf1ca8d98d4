"""Short codes for embeddings: each part of a vector becomes the number of a similar entry in that part's codebook.

Distances are exact.  Components are whole numbers, split into limbs of 24
bits, so that every product and sum of a floating-point matrix product stays
below 2^53.  The products of the limbs are put together again as 64-bit
integers.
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

SIZE = 64
SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Bits of a limb: products of two, summed over up to 32 components, stay below 2^53.
LIMB_BITS = 24
#: A frequent label's rows are dealt over so many keys.
LABEL_KEYS = 64


def exact_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The dot product of every row with every other row, as integers, through floating-point matrix products."""
    limbs = [np.concatenate([m >> LIMB_BITS, m & (2**LIMB_BITS - 1)]).astype(np.float64) for m in (rows, others)]
    products = (limbs[0] @ limbs[1].T).astype(np.int64)
    high, low = products[: len(rows)], products[len(rows) :]
    n = len(others)
    return (high[:, :n] << 2 * LIMB_BITS) + ((high[:, n:] + low[:, :n]) << LIMB_BITS) + low[:, n:]


def encode(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the nearest entry, the first of equally near ones, and the squared distance to it.

    ``codebooks`` has the axes part, entry and position within the part.
    """
    parts = rows.reshape(len(rows), len(codebooks), -1)
    codes = np.empty(parts.shape[:2], np.int64)
    errors = np.empty(parts.shape[:2], np.int64)
    for number, book in enumerate(codebooks):
        part = np.ascontiguousarray(parts[:, number])
        distances = (part**2).sum(axis=1)[:, None] - 2 * exact_products(part, book) + (book**2).sum(axis=1)
        codes[:, number] = distances.argmin(axis=1)
        errors[:, number] = distances.min(axis=1)
    return codes, errors


def train_codebooks(vectors: DataFrame, size: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """A codebook for each part, begun with the vectors of the smallest ids and moved to the mean of what each entry stands for."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), COMPONENTS).limit(entries).select(COMPONENTS).toArrow()
    books = unpack(first[COMPONENTS], size).reshape(-1, parts, size // parts).swapaxes(0, 1)
    entries = books.shape[1]
    for _ in range(rounds if entries else 0):

        def groups(rows: np.ndarray, books: np.ndarray = books) -> np.ndarray:
            return encode(rows, books)[0] + np.arange(parts) * entries

        means, used = centroid_means(vectors, size, groups, parts * entries)
        books = np.where(used[:, None], means, books.reshape(parts * entries, -1)).reshape(books.shape)
    return books


def compress_vectors(
    rows: DataFrame, size: int = SIZE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> DataFrame:
    """The code of each embedding, with how far the entries it names are from the embedding.

    Components become ``floor(4096 * x)``, and a vector is cut into ``parts``
    equal parts.  Codebooks begin with the vectors of the smallest ids (a null
    id comes last, equal ids go by their components) and learn from all
    vectors for ``rounds`` rounds; unused entries stay.  Embeddings that are
    null, have other than ``size`` components or hold a null or non-finite one
    are left out.  Repeated rows are reported each, and no vectors give no rows.

    Returns vec_id, code (two hex digits a part), error (squared distances
    summed over the parts), label_error (errors summed over equal labels, null
    being one) and codebooks_sha256 (digest of all entries' components, joined
    by commas).
    """
    if size % parts or size // parts > 32 or entries > 256:
        raise ValueError("parts must be equal, of at most 32 components, and have at most 256 entries")
    vectors = integer_vectors(rows, "embedding", size, SCALE, ["vec_id", "label"])
    books = train_codebooks(vectors, size, parts, entries, rounds)

    def to_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                codes, errors = encode(unpack(part.column(2), size), books)
                texts = [code.tobytes().hex() for code in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(errors.sum(axis=1), pa.int64())],
                    ["vec_id", "label", "code", "error"],
                )

    kept = vectors.schema
    schema = f"vec_id {kept['vec_id'].dataType.simpleString()}, label {kept['label'].dataType.simpleString()}, code string, error long"
    coded = stored(vectors.select("vec_id", "label", COMPONENTS).mapInArrow(to_codes, schema))
    label_errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    keys = F.explode(F.sequence(F.lit(0), F.lit(LABEL_KEYS - 1)))
    spread = label_errors.select(F.col("label").alias("same_label"), "label_error", keys.alias("same_key"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (
        coded.withColumn("key", F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_KEYS)).cast("int"))
        .join(spread, F.col("label").eqNullSafe(F.col("same_label")) & (F.col("key") == F.col("same_key")))
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
    )
