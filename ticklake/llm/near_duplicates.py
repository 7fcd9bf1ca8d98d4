"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents with equal shingle sets form one class.  Two classes can only reach
the similarity if they share one of their rarest shingles, so classes meet in
cells, one for each such shingle.  A cell's first class is compared with all
others, which connects most groups of copies at once.  What is left in a cell,
classes not connected yet, is searched with an R-tree: shingles are hashed into
groups, the group counts of a class are a point, and the summed minima of two
points' coordinates bound how many shingles the classes can share.  A class
takes a few partners that pass the bound at a time; they are compared in full,
and what they connect is not searched again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.llm.columns import NO_ID, bitmap, by_id, in_bitmap, stored, text_digest, whole_text
from ticklake.llm.components import components
from ticklake.llm.shingles import mix, shingle_sets

#: Two sets are similar if 100 times their intersection is at least this times their union.
PERCENT = 75
#: Coordinates of a point.
GROUPS = 512
#: A coordinate is kept in one byte; this value stands for any count from there on.
FULL_COUNT = 255
#: So many texts are hashed before their rows are passed on.
AT_ONCE = 2048
#: A shingle counts as frequent if so many of the texts hashed together have it; at most so many are listed.
FREQUENT_TOGETHER = 3
MOST_FREQUENT = 500_000
#: Size of the bitmap that says which texts a comparison needs.
BITMAP_BITS = 1 << 24
#: Rows of a cell that are searched together; larger cells are searched in blocks.
BLOCK_ROWS = 4096
#: So many times blocks are searched one by one, before they are searched in pairs.
BLOCK_TURNS = 2
#: By this factor more partners are looked for where the first ones were not similar.
MORE_PARTNERS = 16
LEAF = 32
FREQUENT = np.uint64(1 << 63)


def least_shared(a: Column, b: Column) -> Column:
    """How many shingles similar sets of sizes a and b share at least."""
    return (a + b) * PERCENT / (100 + PERCENT)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    total = mix(shingles + np.uint64(7)).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total * np.uint64(31) + np.uint64(len(shingles))).view(np.int64)[0])


def _map_texts(docs: DataFrame, make: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Applies ``make`` to the rows and shingle sets of some texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                yield make(part, [*shingle_sets(part["text"])])

    return docs.mapInArrow(run, schema)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles found in several of the documents read together, the most frequent first if there are too many.

    They only set the order in which shingles are tried, so missing one costs
    time and loses nothing.
    """

    def count(_: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= FREQUENT_TOGETHER
        return pa.RecordBatch.from_pydict({"shingle": values[often].view(np.int64), "n": counts[often].astype(np.int64)})

    rows = _map_texts(docs, count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = rows.orderBy(F.col("n").desc(), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def cells(docs: DataFrame) -> DataFrame:
    """(cell, name): for each class the rarest shingles of which similar classes share at least one.

    A set of n shingles must share ceil(PERCENT n / 100) with a similar one, so
    it is enough to enter all but that many, plus one, rarest first.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def enter(_: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        known = np.append(frequent.value, np.uint64(2**64 - 1))
        sets = [shingles for shingles in sets if len(shingles)]
        every = np.concatenate([*sets, np.zeros(0, np.uint64)])
        is_frequent = known[np.searchsorted(known[:-1], every)] == every
        order = (every >> np.uint64(1)) | np.where(is_frequent, FREQUENT, np.uint64(0))
        ends = np.cumsum([len(shingles) for shingles in sets], dtype=np.int64)
        entered, counts = [np.zeros(0, np.uint64)], []
        for shingles, end in zip(sets, ends):
            counts.append(len(shingles) - (-(-PERCENT * len(shingles) // 100)) + 1)
            entered.append(np.partition(order[end - len(shingles) : end], counts[-1] - 1)[: counts[-1]])
        names = np.repeat(np.array([set_name(shingles) for shingles in sets], np.int64), np.array(counts, np.int64))
        return pa.RecordBatch.from_pydict({"cell": np.concatenate(entered).view(np.int64), "name": names})

    return _map_texts(docs, enter, "cell long, name long").repartition("cell").dropDuplicates(["cell", "name"])


def shared_cells(docs: DataFrame) -> DataFrame:
    """The cells that hold several classes, with their first class and number of classes."""
    cell = Window.partitionBy("cell")
    counted = cells(docs).select("*", F.min("name").over(cell).alias("first"), F.count("*").over(cell).alias("size"))
    return counted.where("size > 1")


def name_classes(docs: DataFrame) -> DataFrame:
    """id, doc_id and digest of each document, and n, name and point of its class."""

    def make(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        points = [np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]
        return pa.RecordBatch.from_pydict(
            {
                "id": rows["id"],
                "doc_id": rows["doc_id"],
                "digest": rows["digest"],
                "n": np.array([len(shingles) for shingles in sets], np.int64),
                "name": np.array([set_name(shingles) for shingles in sets], np.int64),
                "point": [np.minimum(point, FULL_COUNT).astype(np.uint8).tobytes() for point in points],
            }
        )

    return _map_texts(docs, make, "id long, doc_id long, digest binary, n long, name long, point binary")


def as_points(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Packed points as rows of counts."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, GROUPS)


def most_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets behind two points share at most; no limit where both have a full count."""
    least = np.minimum(a, b)
    return np.where((least == FULL_COUNT).any(axis=-1), np.int64(1 << 40), least.sum(axis=-1, dtype=np.int64))


def within_bound(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose points allow them to be similar."""
    sizes, points = classes.select("name", "n"), classes.select("name", "point")
    sized = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    near = sized.where(F.least("n_a", "n_b") >= least_shared(F.col("n_a"), F.col("n_b")))
    possible = near.join(points.toDF("a", "point_a"), "a").join(points.toDF("b", "point_b"), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = most_shared(as_points(batch["point_a"]), as_points(batch["point_b"]))
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            passed = pa.array(shared * (100 + PERCENT) >= sizes * PERCENT)
            yield batch.select(["a", "b"]).filter(passed)

    return possible.mapInArrow(check, "a long, b long")


def chosen_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """name and shingles of the classes in ``chosen``, each read from the document with its ``id``.

    A bitmap of fixed size, broadcast to all tasks, keeps most other texts from
    being hashed or moved; the join that follows removes the rest.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(chosen, BITMAP_BITS))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(wanted.value, batch["id"].to_numpy())))

    def make(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
        names = np.array([set_name(shingles) for shingles in sets], np.int64)
        return pa.RecordBatch.from_arrays(
            [rows["id"], pa.array(names), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["id", "name", "shingles"],
        )

    picked = docs.mapInArrow(pick, "id long, text string")
    sets = _map_texts(picked, make, "id long, name long, shingles array<long>")
    return sets.join(chosen, ["id", "name"], "left_semi").dropDuplicates(["id", "name"]).drop("id")


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar, by comparing them in full."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    sets = stored(chosen_sets(docs, stored(named.join(classes, "name").select("id", "name"))))
    compared = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return compared.where(shared >= least_shared(F.size("of_a"), F.size("of_b"))).select("a", "b")


class Node(NamedTuple):
    """A part of an R-tree: the smallest set in it, the largest count in each group, its component if it has just one, and its rows or parts."""

    least: int
    most: np.ndarray
    component: int | None
    rows: np.ndarray
    parts: list[Node]


def build_tree(sizes: np.ndarray, points: np.ndarray, rows: np.ndarray, component: np.ndarray | None = None) -> Node:
    """An R-tree over some rows, split by the size of the sets and then by the widest coordinate."""
    mine, lengths = points[rows], sizes[rows]
    only = None
    if component is not None and (component[rows] == component[rows[0]]).all():
        only = int(component[rows[0]])
    if len(rows) <= LEAF:
        return Node(int(lengths.min()), mine.max(axis=0), only, rows, [])
    spread = mine.max(axis=0) - mine.min(axis=0)
    by_size = lengths.max() > 1.1 * lengths.min()
    order = rows[np.argsort(lengths if by_size else mine[:, spread.argmax()], kind="stable")]
    parts = [build_tree(sizes, points, half, component) for half in np.array_split(order, 2)]
    return Node(min(p.least for p in parts), np.maximum(parts[0].most, parts[1].most), only, rows, parts)


def tree_pairs(
    a: Node,
    b: Node,
    sizes: np.ndarray,
    points: np.ndarray,
    component: np.ndarray | None = None,
    wanted: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of two trees whose bound on the shared shingles is high enough.

    With ``component``, only rows of different components are partners.  With
    ``wanted``, how many partners each row still looks for, no row gets more;
    those with the highest share come first, and the numbers are brought down.
    """
    if a.component is not None and a.component == b.component:
        return
    if wanted is not None and not (wanted[a.rows].any() or wanted[b.rows].any()):
        return
    if most_shared(a.most, b.most) * (100 + PERCENT) < PERCENT * (a.least + b.least):
        return
    if a.parts or b.parts:
        split_a = bool(a.parts) and (not b.parts or len(a.rows) >= len(b.rows))
        for part in a.parts if split_a else b.parts:
            yield from tree_pairs(*((part, b) if split_a else (a, part)), sizes, points, component, wanted)
        return
    both = sizes[a.rows][:, None] + sizes[b.rows][None]
    bound = most_shared(points[a.rows][:, None], points[b.rows][None])
    possible = bound * (100 + PERCENT) >= PERCENT * both
    if component is not None:
        possible &= component[a.rows][:, None] != component[b.rows][None]
    taken = possible
    if wanted is not None:
        share = np.where(possible, -bound / both, 1.0)
        taken = np.zeros_like(possible)
        for axis, rows in ((1, a.rows), (0, b.rows)):
            rank = share.argsort(axis=axis, kind="stable").argsort(axis=axis)
            taken |= possible & (rank < np.expand_dims(wanted[rows], axis))
        for axis, rows in ((1, a.rows), (0, b.rows)):
            wanted[rows] = np.maximum(wanted[rows] - possible.sum(axis=axis), 0)
    i, j = np.nonzero(taken)
    yield a.rows[i], b.rows[j]


def _search(rows: pa.Table, partners: int) -> pa.Table:
    """Pairs of unconnected classes in each cell that pass the bound, and which of the two may have more partners."""
    rows = rows.sort_by([("cell", "ascending"), ("one", "ascending"), ("other", "ascending")])
    cell, one, other, block, name, part, n = (
        rows[c].to_numpy() for c in ("cell", "one", "other", "block", "name", "component", "n")
    )
    points, wanted = as_points(rows["point"]), np.full(len(n), partners)
    changes = (np.diff(cell) != 0) | (np.diff(one) != 0) | (np.diff(other) != 0)
    bounds = [0, *(np.flatnonzero(changes) + 1), len(cell)]
    found: list[np.ndarray] = [np.zeros((0, 4), np.int64)]
    for start, end in zip(bounds[:-1], bounds[1:]):
        mine = np.arange(start, end)
        left, right = mine[block[start:end] == one[start]], mine[block[start:end] == other[start]]
        if not len(left) or not len(right):
            continue
        trees = [build_tree(n, points, side, part) for side in (left, right)]
        pairs = [np.stack(pair, axis=1) for pair in tree_pairs(*trees, n, points, part, wanted)]
        if pairs:
            pair = np.concatenate(pairs)
            pair = np.take_along_axis(pair, name[pair].argsort(axis=1), axis=1)
            found.append(np.unique(np.hstack([name[pair], wanted[pair] == 0]), axis=0))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "more_a": pairs[:, 2].astype(bool), "more_b": pairs[:, 3].astype(bool)})


def unconnected_pairs(
    shared: DataFrame, connected: DataFrame, classes: DataFrame, partners: int, turn: int, across: bool
) -> DataFrame:
    """Pairs (a, b) of classes that meet in a cell, are in different components and may be similar.

    Each class gets up to ``partners`` in a cell; ``more_a`` and ``more_b`` say
    whether it may have others.  Large cells are cut into blocks, other ones each
    ``turn``, which are searched one by one, or also in pairs if ``across`` is set.
    """
    named = shared.where("size > 2").join(connected.withColumnRenamed("node", "name"), "name", "left")
    placed = named.select("cell", "name", F.coalesce("component", "name").alias("component"))
    mixed = placed.groupBy("cell").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows")
    )
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    rows = (
        placed.join(mixed.where("low < high"), "cell")
        .withColumn("block", F.pmod(F.xxhash64("name", F.lit(turn)), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)) if across else F.col("block"))
        .select("cell", "name", "component", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
        .join(classes.select("name", "n", "point"), "name")
    )
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    share = F.pmod(F.xxhash64("cell", "one", "other"), F.lit(tasks)).alias("share")
    found = rows.select("*", share).groupBy("share").applyInArrow(
        lambda part: _search(part.drop(["share"]), partners), "a long, b long, more_a boolean, more_b boolean"
    )
    return found.groupBy("a", "b").agg(F.max("more_a").alias("more_a"), F.max("more_b").alias("more_b"))


def connect(shared: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) for all classes that are similar to another one.

    Each turn, every class looks for a few partners outside its component.
    Similar ones are linked, and components grow together, so that groups of
    copies need about as many comparisons as they have members.  A class whose
    partners prove unlike it gets more of them the next turn, until no pair
    that could be similar is left untested.
    """
    to_first = shared.where("name != first").select(F.col("first").alias("a"), F.col("name").alias("b")).distinct()
    tested = stored(within_bound(to_first, classes))
    links = stored(similar_pairs(tested, classes, texts))
    largest = shared.agg(F.max("size")).first()[0] or 0
    connected = components(links)
    turn, partners = 0, 1
    while True:
        across = largest <= BLOCK_ROWS or turn >= BLOCK_TURNS
        found = stored(unconnected_pairs(shared, connected, classes, partners, turn, across))
        if not found.isEmpty():
            new = stored(found.select("a", "b").join(tested, ["a", "b"], "left_anti"))
            similar = stored(similar_pairs(new, classes, texts))
            tested = tested.unionByName(new)
            if not similar.isEmpty():
                links = links.unionByName(similar)
                connected = components(links)
        if across:
            # Every pair of a class that got all its partners has been tested, so only the others are searched again.
            left = found.select(F.explode(F.array(F.when(F.col("more_a"), F.col("a")), F.when(F.col("more_b"), F.col("b")))).alias("name"))
            left = left.where("name is not null").distinct()
            if left.isEmpty():
                return connected
            shared = stored(shared.join(left, "name", "left_semi"))
        turn, partners = turn + 1, partners * MORE_PARTNERS


def grouped(docs: DataFrame) -> DataFrame:
    """doc_id, digest, n_shingles, component and component_id of every row.

    ``component`` names the group also where no document in it has an id; it
    is null for texts without words.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    # Ids may repeat or be null, so documents are told apart by their texts too.
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("id"), doc_id, text_digest(F.col("text")).alias("digest"), whole_text().alias("text")
    )
    texts = rows.select("id", "text")

    named = stored(name_classes(rows))
    copies = named.where("n > 0").groupBy("name").agg(F.min("id").alias("id"), F.min("doc_id").alias("least_id"))
    points = named.select("id", "name", "n", "point")
    classes = stored(copies.join(points, ["id", "name"]).dropDuplicates(["id", "name"]))
    shared = stored(shared_cells(texts))

    groups = connect(shared, classes, texts).withColumnRenamed("node", "name")

    least = (
        classes.join(groups, "name")
        .groupBy("component")
        .agg(F.min("least_id").alias("least"))
        .join(groups, "component")
        .select("name", "component", "least")
    )
    by_class = classes.join(least, "name", "left").select(
        "name", F.coalesce("component", "name").alias("component"), F.coalesce("least", "least_id").alias("component_id")
    )
    alone = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    return named.join(by_class, "name", "left").select("doc_id", "digest", F.col("n").alias("n_shingles"), "component", alone)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    A text is lower-cased (A to Z) and read as its set of distinct five-word
    shingles; with fewer words, all of them are the one shingle.  Documents are
    linked when the sets' Jaccard similarity is at least 0.75, and grouped by
    links over any number of steps.  Null texts and texts without words are
    linked with nothing.  Every row is a document, also where ids repeat.

    Returns doc_id, n_shingles and component_id, the least doc_id of the group
    (null if none of its documents has one).
    """
    return grouped(docs).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: the one with the least doc_id of each group stays, with all its columns.

    Documents without an id stay only where no other of the group has one.
    Texts without words all stay; rows that repeat a doc_id with the same text
    count as one.
    """
    found = stored(grouped(docs).select("n_shingles", "component", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "digest"))
    order = F.struct(F.col("id") == NO_ID, "id", "digest")
    first = found.where("n_shingles > 0").groupBy("component").agg(F.min(order).alias("first")).select("first.id", "first.digest")
    keep = first.unionByName(found.where("n_shingles = 0").select("id", "digest"))
    return by_id(docs).join(keep, ["id", "digest"], "left_semi").select("row.*")
