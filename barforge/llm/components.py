"""Connected components of a large edge table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barforge.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: the larger ones, or the others with the node."""
    around = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = around.join(least, "u")
    if large:
        linked = linked.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            least.select("u", F.col("m").alias("v")))
    return linked.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Every step keeps the components; it ends once each node points straight at its root.
    """
    def measured(links: DataFrame) -> tuple[DataFrame, dict]:
        """The stored links with their number and a sum of their hashes, taken while they are written."""
        seen = Observation()
        links = stored(links.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(
            F.xxhash64("u", "v").cast("decimal(20,0)")).alias("hashes")), "links")
        return links, seen.get

    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    (state, now), before = measured(pairs), None
    while now != before and now["n"]:
        before = now
        state, now = measured(_star(_star(state, True), False))
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return roots.unionAll(state.select(F.col("u").alias("node"), F.col("v").alias("root")))
