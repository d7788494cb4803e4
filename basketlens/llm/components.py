"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import cut_lineage


def connected_components(links: DataFrame, low: str, high: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of a link.

    Links join columns ``low`` and ``high`` in either direction; repeated links, links of a node with itself and
    links with a null end don't matter.  Each round points the neighbours of every node at the smallest of them,
    so rounds grow with the logarithm of the longest path, and a hub's links are only ever reduced to a minimum or
    joined with it, which adaptive execution spreads over tasks.
    """
    ends = F.greatest(low, high).alias("u"), F.least(low, high).alias("v")
    proper = F.col(low) != F.col(high)
    stars = cut_lineage(links.where(proper).select(*ends).distinct())
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        stars = cut_lineage(_small_star(_large_star(stars)))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(stars: DataFrame) -> tuple:
    row = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(row)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at its smallest neighbour, or at itself if that is smaller."""
    both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
