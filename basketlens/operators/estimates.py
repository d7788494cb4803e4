"""Estimates with stated error bounds.

Distinct counts use HyperLogLog sketches, which Spark builds map-side and
merges in the shuffle, so memory is bounded by the sketch, not the data.
Quantiles and heavy hitters are computed exactly from counts per distinct
value, which bounds the work by the number of distinct amounts or products.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numbers import read_amount
from basketlens.operators.analytics import dated_purchases
from basketlens.operators.sliced import running_aggregates

# 2**14 registers: a relative standard error of 0.8%.  Small counts are kept as lists of hashes and are exact.
SKETCH_BITS = 14


def approx_weekly_active_customers(purchases: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct buying customers per week start (HyperLogLog), with exact purchase counts."""
    dated = dated_purchases(purchases).where(F.col("customer_id").isNotNull())
    return dated.groupBy("week_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).cast("double").alias("active_customers_est"),
        F.count(F.lit(1)).alias("purchases"),
    )


def weighted_quantiles(counts: DataFrame, group: str, value: str, weight: str,
                       quantiles: dict[str, float]) -> DataFrame:
    """Per ``group``: the total weight and, for each ``{name: q}``, the smallest ``value`` whose cumulative
    weight reaches ``q`` times the total.

    ``counts`` holds one row per (group, value) with its ``weight``.  The
    cumulative weights are running sums over range-partitioned slices, so a
    group with very many distinct values still spreads over many tasks.
    """
    running = running_aggregates(counts, [group], [F.col(value).asc()], {"_cum": ("sum", weight)})
    totals = counts.groupBy(group).agg(F.sum(weight).alias("_total")).withColumnRenamed(group, "_g")
    joined = running.join(totals, running[group].eqNullSafe(totals["_g"]))
    reached = {}
    for name, q in quantiles.items():
        # Compared in whole numbers (cum * den >= num * total) so no rounding moves a boundary.
        frac = Fraction(q).limit_denominator(1_000_000)
        hit = F.col("_cum") * F.lit(frac.denominator) >= F.lit(frac.numerator) * F.col("_total")
        reached[name] = F.min(F.when(hit, F.col(value)))
    return joined.groupBy(group).agg(
        F.max("_total").alias("_total"), *[expr.alias(name) for name, expr in reached.items()]
    )


def approx_sales_quantiles_by_age_group(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per age band of the current record.

    Purchases are collapsed to (customer, amount, count) before they meet
    the customer table, a shuffle keyed on the amount as well, so a customer
    id holding a large share of all purchases reaches the join as at most one
    row per distinct amount.  The bands' counts per amount then give the
    quantiles from cumulative counts: the work grows with the number of
    distinct amounts, never with the number of purchases, and the quantiles
    are exact (rank error zero, well within the 1% the report allows).
    """
    per_customer = (
        purchases.select("customer_id", read_amount("sales").alias("amount"))
        .where(F.col("amount").isNotNull())
        .groupBy("customer_id", "amount")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bands = customers.select("cust_id", "age_group")
    joined = per_customer.join(bands, per_customer["customer_id"] == bands["cust_id"], "left")
    per_band = joined.groupBy("age_group", "amount").agg(F.sum("n").alias("n"))
    quantiles = weighted_quantiles(per_band, "age_group", "amount", "n", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return quantiles.select("age_group", F.col("_total").cast("bigint").alias("amounts"), "p50", "p90", "p99")


def heavy_hitter_products(purchases: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products on at least ``min_share`` of all purchase rows, with their row counts.

    Counting per product is a map-side combined aggregate, so it is exact at
    the cost of one row per distinct product in the shuffle; the total row
    count is a scalar subquery evaluated once.
    """
    per_product = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("count_est"))
    total = purchases.agg(F.count(F.lit(1))).scalar()
    # Compared in whole numbers (count * den >= num * total) so no rounding moves the threshold.
    share = Fraction(min_share).limit_denominator(1_000_000)
    at_least = F.col("count_est") * F.lit(share.denominator) >= F.lit(share.numerator) * total
    return per_product.where(at_least).select("product_id", "count_est")
