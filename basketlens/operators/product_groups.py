"""Finding the product group of products that have none, from what their buyers otherwise buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.dedupe import latest_per_key

_HOUSE_CARD = "1"


def missing_product_groups(products: DataFrame, receipts: DataFrame) -> DataFrame:
    """``product_id`` and ``product_group`` for every sold product that is listed without a group or not at all.

    Groups are compared regardless of case and surrounding spaces.  A product gets the group that its buyers bought
    from most beyond what chance would give, counted in different products; a buyer is a customer, or a single receipt
    without a card or on the shared house card.  A product whose buyers bought nothing with a group gets the group of
    most products.  Without any group there are no rows.

    Buyers are reduced to a count per group first, so what is joined with a product is at most one row per group.
    """
    group = F.lower(F.trim("product_group")).alias("product_group")
    grouped = products.where(F.trim("product_group") != "").select("product_id", group)
    buyer = F.when(F.col("customer_id") != _HOUSE_CARD, F.concat(F.lit("c"), "customer_id"))
    buyer = F.coalesce(buyer, F.concat(F.lit("r"), F.col("receipt_id").cast("string")))
    bought = receipts.select(buyer.alias("buyer"), F.explode("items.product_id").alias("product_id"))
    bought = bought.where("product_id is not null").distinct().join(grouped, "product_id", "left")

    known = bought.where("product_group is not null").groupBy("buyer", "product_group").agg(F.count(F.lit(1)).alias("n"))
    totals = known.groupBy("product_group").agg(F.sum("n").alias("of_group"))
    missing = bought.where("product_group is null").select("buyer", "product_id")
    counts = missing.join(known, "buyer").groupBy("product_id", "product_group").agg(F.sum("n").alias("n"))
    everything = totals.agg(F.sum("of_group").alias("of_all")).withColumn("one", F.lit(1))
    shares = totals.withColumn("one", F.lit(1)).join(everything, "one")  # one row
    shares = shares.select("product_group", (F.col("of_group") / F.col("of_all")).alias("share"))
    sums = counts.groupBy("product_id").agg(F.sum("n").alias("all"))
    expected = F.col("all") * F.col("share")
    scored = counts.join(sums, "product_id").join(shares, "product_group").withColumn("score", (F.col("n") - expected) / F.sqrt(expected))
    best = latest_per_key(scored.select("product_id", F.struct("score", "product_group").alias("best")), ["product_id"], "best")

    sizes = grouped.groupBy("product_group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.agg(F.max(F.struct("n", "product_group"))["product_group"].alias("largest")).where("largest is not null")
    found = missing.select("product_id").distinct().join(best, "product_id", "left").withColumn("one", F.lit(1))
    return found.join(largest.withColumn("one", F.lit(1)), "one").select(
        "product_id", F.coalesce("best.product_group", "largest").alias("product_group")
    )
