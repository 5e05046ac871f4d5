"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node of its component.

    ``edges`` has two long columns, a and b; each row links the two. Large-star and
    small-star steps turn every component into a star around its smallest node, in a number
    of rounds that grows with the logarithm of the longest chain. Each step is an aggregation
    to one minimum per node and a join, so a node with many links is never gathered. Returns
    node and component for all nodes with a link, and no row for the others.
    """
    known = written(_directed(edges), "links")
    state = _fingerprint(known)
    while True:
        both = known.union(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Links to larger neighbours move to the smallest one.
        large = _directed(known.select(F.col("b").alias("n"), F.col("a").alias("v")).join(least.withColumnRenamed("a", "n"), "n").select(F.col("v").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        known = written(_directed(moved), "links")
        before, state = state, _fingerprint(known)
        if state == before:
            return known.select(F.col("a").alias("node"), F.col("b").alias("component")).union(known.select("b", "b").distinct())


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
