"""Groups of rows connected by links, found in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the least node it is connected to, for every node of ``links`` (columns ``a`` and ``b``).

    In each round every node takes the least name among its neighbours' and then that node's own, so names travel
    twice as far every round.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    names = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("first")))
    while True:
        named = both.join(names.select(F.col("node").alias("b"), "first"), "b").groupBy(F.col("a").alias("node"))
        near = names.withColumnRenamed("first", "old").join(named.agg(F.min("first").alias("new")), "node")
        near = near.select("node", "old", F.least("old", "new").alias("next"))
        onward = names.select(F.col("node").alias("next"), F.col("first").alias("further"))
        moved = cut_lineage(near.join(onward, "next").select("node", "old", F.least("next", "further").alias("first")))
        names = moved.select("node", "first")
        if moved.where("first != old").isEmpty():
            return names
