"""Sums over all subtrees of a tree of any depth, by parallel tree contraction.

Each round rakes all leaves into their parents and takes out a share of the nodes with a single child, so a chain
shrinks by about a third per round and even a path as long as the tree needs few rounds.  Going back through the
rounds, every node that was taken out gets its total from the child it had then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import cut_lineage


def _plus(left: str, right: str) -> Column:
    return F.col(left) + F.coalesce(F.col(right), F.lit(0))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all nodes below it.

    ``tree`` has ``node`` (unique, not null), ``parent`` (null for a root) and the whole-number columns ``values``.
    Several roots and an empty tree are allowed; values may not be null.
    """
    # ``above_<value>`` is what nodes taken out between a node and its present parent had.
    tree = tree.select("node", "parent", *values, *(F.lit(0).cast("long").alias(f"above_{v}") for v in values))
    parents = tree.where("parent is not null").select(F.col("parent").alias("node")).distinct().withColumn("inner", F.lit(True))
    live = cut_lineage(tree.join(parents, "node", "left").withColumn("leaf", F.col("inner").isNull()).drop("inner"))
    raked, taken_out = [], []
    while not live.isEmpty():
        raked.append(live.where("leaf").select("node", *values))
        live = cut_lineage(_contract(live, values, len(raked)))
        taken_out.append(live.where("out is not null").select("out", "node", *(f"out_{v}" for v in values)))
    if not raked:
        return tree.select("node", *values)
    totals = raked.pop()
    for leaves, out in zip(reversed(raked), reversed(taken_out[:-1])):
        later = totals.union(leaves)
        below = out.join(later, "node").select(F.col("out").alias("node"), *(_plus(f"out_{v}", v).alias(v) for v in values))
        totals = cut_lineage(later.union(below))
    return totals


def _contract(live: DataFrame, values: list[str], round_number: int) -> DataFrame:
    """The tree without its leaves and without some of the nodes that have one child.

    A child of a node taken out names it in ``out``, with what the node has more than the child in ``out_<value>``.
    """
    children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.when(~F.col("leaf"), 1)).alias("inner"),
        F.min(F.when(~F.col("leaf"), F.col("node"))).alias("child"),
        *(F.sum(F.when(F.col("leaf"), F.col(v) + F.col(f"above_{v}"))).alias(f"raked_{v}") for v in values),
    )
    rest = live.where("not leaf").join(children, "node").select(
        "node", "parent", *(_plus(v, f"raked_{v}").alias(v) for v in values), *(f"above_{v}" for v in values), "inner", "child"
    )
    # Of neighbours in a chain, at most the one with the smallest draw goes.
    draw = {c: F.xxhash64(F.lit(round_number), c) for c in ("node", "parent", "child")}
    goes = (F.col("inner") == 1) & F.col("parent").isNotNull() & (draw["node"] < F.least(draw["parent"], draw["child"]))
    rest = cut_lineage(rest.withColumn("goes", goes))
    out = rest.where("goes").select(
        F.col("child").alias("node"),
        F.col("node").alias("out"),
        F.col("parent").alias("new_parent"),
        *(F.col(v).alias(f"out_{v}") for v in values),
        *(F.col(f"above_{v}").alias(f"further_{v}") for v in values),
    )
    return rest.where("not goes").join(out, "node", "left").select(
        "node",
        F.coalesce("new_parent", "parent").alias("parent"),
        *values,
        *((_plus(f"above_{v}", f"out_{v}") + F.coalesce(f"further_{v}", F.lit(0))).alias(f"above_{v}") for v in values),
        (F.col("inner") == 0).alias("leaf"),
        "out",
        *((F.col(f"out_{v}") + F.col(f"above_{v}")).alias(f"out_{v}") for v in values),
    )
