"""Connected components by alternating large-star and small-star steps.

Both steps turn each node's links into a star around the smallest node near
it; together they leave every node linked to the smallest node it can reach.
Only links move, never whole components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.stored import StoredTables


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id``, the smallest node reachable, for each linked node.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated or
    not.  Nodes that are the smallest of their component are left out, as are
    nodes without links.
    """
    tables = StoredTables(links.sparkSession, "components")
    links = tables.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        stars = tables.save(_small_star(_large_star(links)))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tables.drop(links)
        links = stars
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
