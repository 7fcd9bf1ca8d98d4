"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix.  What a document receives on average,
its rate, splits into certain whole copies and a remainder below one.  The
remainder is drawn by order sampling: every document gets random odds divided
by its inclusion odds, and the documents with the smallest ratios are taken
until the source's words are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.columns import stored, text_digest, whole_row, whole_text, words

#: Weights dealt to the sources in code-point order, null last, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source and no document is used more often than this.
MOST_COPIES = 3
#: Cells in which a source's ratios are summed to find where its words run out.
CELLS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target of each source.

    The targets share the size of the whole corpus by weight; a target stops
    at ``most`` times its source's size, and what is left over goes to the
    others by weight.  ``sizes`` is aggregated to one row per source before it
    is ordered.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources fill up in the order of limit / weight; one is full if all after it could be served at its level too.
    limit = F.col("source_size") * float(most)
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.col("full_before") + limit / F.col("weight") * F.col("weight_left") <= F.col("total")
    return (
        weighted.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full_before", F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit)
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", full)
        .withColumn("taken_up", F.sum(F.when(F.col("full"), limit).otherwise(0.0)).over(everything))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), limit)
            .otherwise((F.col("total") - F.col("taken_up")) * F.col("weight") / F.col("open_weight"))
            .alias("target"),
        )
    )


def _uniform(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and the seed only."""
    return (F.pmod(F.xxhash64("doc_id", "copy", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)


def mix_sources(docs: DataFrame, preference: str | None = None, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    A document's size is its number of words; null texts have none.
    ``preference`` names a column of positive numbers: documents of one source
    are then included in proportion to it (null counts as 1).  Repeated rows
    count as documents of their own.  Runs with the same seed agree.

    Returns doc_id, size, source_size, target, taken (words, repeats counted)
    and copies.  A source's taken words miss its target by at most about half a
    document, unless preferences push documents to the copy limit.
    """
    liked = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    rows = docs.select(
        F.col("doc_id"), F.col("source"), F.size(words(whole_text())).cast("long").alias("size"), liked.alias("liked")
    )
    repeated = rows.groupBy("doc_id", "source", "size", "liked").agg(F.count("*").alias("rows"))
    sizes = stored(repeated.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy")).drop("rows"))

    targets = source_targets(sizes)
    likes = sizes.groupBy(F.col("source").alias("liking")).agg(F.sum(F.col("size") * F.col("liked")).alias("liked_size"))
    per_source = targets.join(likes, F.col("source").eqNullSafe(F.col("liking"))).select(
        F.col("source").alias("of"), "source_size", "target", "liked_size"
    )
    expected = F.when(
        F.col("liked_size") > 0, F.least(F.col("target") * F.col("liked") / F.col("liked_size"), F.lit(float(MOST_COPIES)))
    ).otherwise(0.0)
    rated = sizes.join(per_source, F.col("source").eqNullSafe(F.col("of"))).withColumn("expected", expected)
    chance = F.col("expected") - F.col("whole")
    u = _uniform(seed)
    ratio = (u / (1 - u)) / (chance / (1 - chance))
    rated = (
        rated.withColumn("whole", F.floor("expected"))
        .withColumn("place", F.when(chance > 0, ratio / (1 + ratio)))
        .withColumn("cell", F.floor(F.col("place") * CELLS))
    )

    cells = rated.groupBy(F.col("source").alias("of"), F.col("cell").alias("last_cell")).agg(
        F.sum(F.when(F.col("cell").isNotNull(), F.col("size")).otherwise(0)).alias("cell_size"),
        F.sum(F.col("size") * F.col("whole")).alias("whole_size"),
        F.first("target").alias("goal"),
    )
    source_cells = Window.partitionBy("of")
    in_order = source_cells.orderBy(F.col("last_cell").asc_nulls_first())
    last = (
        cells.withColumn("left", F.col("goal") - F.sum("whole_size").over(source_cells))
        .withColumn("left", F.col("left") - (F.sum("cell_size").over(in_order) - F.col("cell_size")))
        .where("last_cell is not null and left > 0")
        .groupBy("of")
        .agg(F.max_by(F.struct("last_cell", "left"), "last_cell").alias("end"))
        .select(F.col("of").alias("ending"), "end.*")
    )
    placed = rated.join(last, F.col("source").eqNullSafe(F.col("ending")), "left")
    at_end = F.col("cell").eqNullSafe(F.col("last_cell")) & F.col("cell").isNotNull()
    running = Window.partitionBy("source").orderBy("place", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where(at_end).withColumn(
        "extra", (F.sum("size").over(running) - F.col("size") / 2 < F.col("left")).cast("long")
    )
    rest = placed.where(~at_end).withColumn("extra", F.coalesce(F.col("cell") < F.col("last_cell"), F.lit(False)).cast("long"))
    copies = F.col("whole") + F.col("extra")
    return edge.unionByName(rest).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    Every row counts as a document, also where ids repeat or are null.
    """
    # Rows with equal names are equal in all columns, so any of them can stand for the others.
    name = F.struct("doc_id", text_digest(F.col("text")).alias("digest"), F.xxhash64(F.to_json(whole_row(docs))).alias("rest"))
    single = docs.select(name.alias("name"), whole_row(docs).alias("row")).dropDuplicates(["name"])
    drawn = mix_sources(docs.withColumn("doc_id", name)).where("copies > 0")
    copies = drawn.groupBy(F.col("doc_id").alias("name")).agg(F.sum("copies").cast("int").alias("copies"))
    return single.join(copies, "name").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
