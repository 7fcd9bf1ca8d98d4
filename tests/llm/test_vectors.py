"""Clusters and codes of embeddings against plain arithmetic over small vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from ticklake.llm import centroid_clusters, vector_codes

#: The columns ``components``, ``key`` and ``distance`` clash with names that the operators use.
SCHEMA = "vec_id long, embedding array<float>, label int, components string, key int, distance double"
CLASH = ("x", 1, 0.5)


def vectors() -> list[tuple]:
    """Vectors around a few centres, with ties, repeated rows, and some that cannot be used."""
    draw = random.Random(8)
    centres = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = []
    for vec_id in range(400):
        around = centres[0 if vec_id % 3 == 0 else vec_id % 5]
        label = None if vec_id % 11 == 0 else vec_id % 4
        rows.append((vec_id * 3 - 50, [float(np.float32(x + draw.gauss(0, 0.2))) for x in around], label, *CLASH))
    rows += rows[:7] + [(5000 + n, rows[3][1], 1, *CLASH) for n in range(4)]
    rows += [(6001, None, 1, *CLASH), (6002, [None] + [0.5] * 63, 1, *CLASH), (6003, [math.nan] * 64, 2, *CLASH)]
    rows += [(-9999, [math.inf] + [0.1] * 63, None, *CLASH), (6005, [0.5] * 63, 1, *CLASH), (6006, [], 1, *CLASH)]
    return rows + [(6007, [-30000.7] * 64, 1, *CLASH), (None, [0.25] * 64, 3, *CLASH)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(vectors(), SCHEMA).repartition(5)


def usable(scale: int) -> list[tuple]:
    found = []
    for vec_id, vector, label, *_ in vectors():
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            found.append((vec_id, [math.floor(scale * float(np.float32(x))) for x in vector], label))
    return found


def distance(a: list[int], b: list[int]) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(vector: list[int], entries: list[list[int]]) -> int:
    return min(range(len(entries)), key=lambda n: (distance(vector, entries[n]), n))


def moved(entries: list[list[int]], members: list[list[int]]) -> list[list[int]]:
    groups = defaultdict(list)
    for vector in members:
        groups[nearest(vector, entries)].append(vector)
    return [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if groups[n] else entry for n, entry in enumerate(entries)]


def joined_digest(numbers: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def test_clusters_equal_plain_arithmetic(rows):
    known = usable(256)
    ids = [row for row in known if row[0] is not None]
    ids.sort(key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())
    centres = [vector for _, vector, _ in ids[:40]]
    for _ in range(5):
        centres = moved(centres, [vector for _, vector, _ in known])
    inertia = defaultdict(int)
    found = []
    for vec_id, vector, _ in known:
        cluster = nearest(vector, centres)
        found.append((vec_id, cluster, distance(vector, centres[cluster])))
        inertia[cluster] += found[-1][2]
    total = sum(inertia.values())
    expected = [(*row, inertia[row[1]], total, joined_digest(centres[row[1]])) for row in found]
    assert in_order(centroid_clusters.cluster_vectors(rows).collect()) == in_order(expected)


def test_codes_equal_plain_arithmetic(rows):
    known = usable(4096)
    first = sorted((row for row in known if row[0] is not None), key=lambda row: row[0])[:16]
    cut = [slice(n, n + 8) for n in range(0, 64, 8)]
    books = [[vector[part] for _, vector, _ in first] for part in cut]
    for _ in range(6):
        books = [moved(book, [vector[part] for _, vector, _ in known]) for book, part in zip(books, cut)]
    found, label_errors = [], defaultdict(int)
    for vec_id, vector, label in known:
        code = [nearest(vector[part], book) for book, part in zip(books, cut)]
        error = sum(distance(vector[part], book[n]) for part, book, n in zip(cut, books, code))
        found.append((vec_id, bytes(code).hex(), error, label))
        label_errors[label] += error
    digest = joined_digest([x for book in books for entry in book for x in entry])
    expected = [(vec_id, code, error, label_errors[label], digest) for vec_id, code, error, label in found]
    assert in_order(vector_codes.compress_vectors(rows).collect()) == in_order(expected)


@pytest.mark.parametrize("operator", [centroid_clusters.cluster_vectors, vector_codes.compress_vectors])
def test_no_vectors_and_few_vectors(spark, rows, operator):
    assert operator(rows.limit(0)).count() == 0
    assert operator(rows.where("embedding is null")).count() == 0
    assert operator(rows.where("vec_id between 5000 and 5001")).count() == 2
    with pytest.raises(Exception, match="too large"):
        operator(spark.createDataFrame([(1, [1e30] * 64, 1, *CLASH)], SCHEMA)).count()


def test_products_are_exact_for_large_and_negative_components():
    draw = np.random.default_rng(3)
    rows, others = draw.integers(-(2**26), 2**26, (50, 8)), draw.integers(-(2**26), 2**26, (9, 8))
    expected = [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in others] for a in rows]
    assert vector_codes.exact_products(rows, others).tolist() == expected
    rows, others = draw.integers(0, 2**24, (20, 64)), draw.integers(0, 2**24, (9, 64))
    planes = [centroid_clusters.bit_planes(m, 24) for m in (rows, others)]
    assert centroid_clusters.plane_products(*planes).tolist() == [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in others] for a in rows]
