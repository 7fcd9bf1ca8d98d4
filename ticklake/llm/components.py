"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.columns import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Each node's neighbours and the node itself, linked to the least of them; ``links`` go from ``node`` to ``to``."""
    least = links.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = links.join(least, "node")
    both = moved.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
        least.select("node", F.col("least").alias("to"))
    )
    return both.where("node != to").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``, ``b``; a component is named by its least node.

    Links are moved towards the least neighbour, in turn over larger and over
    smaller neighbours, until every component is a star around its least node.
    Each step is a grouping and a join, so no node's links are gathered in one
    place.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct())
    state = None
    while True:
        both_ways = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = both_ways.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        hung = (
            both_ways.join(larger, "node")
            .where("to > node")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .distinct()
        )
        stars = stored(_towards_least(hung))
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)
