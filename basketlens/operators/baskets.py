"""What customers put in their baskets, and how large the baskets are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import week_start
from basketlens.functions.numbers import read_amount
from basketlens.operators.analytics import dated_purchases


def customer_basket_mix(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each customer's spend per product group and quarter, next to their last earlier quarter with spend.

    Returns don't count.  Groups are compared regardless of case and surrounding spaces; products without a group or
    missing from ``products`` form the group NULL.  ``previous_share`` is 0 for a group without spend in the earlier
    quarter and NULL without such a quarter.

    Purchases are summed per customer, quarter and product before they meet the products.  A customer's quarter is
    then one row with its list of groups, so the look back at the earlier quarter sorts a few rows per customer.
    """
    per_product = (
        dated_purchases(purchases)
        .where(F.col("customer_id").isNotNull() & (F.col("amount") > 0))
        .groupBy("customer_id", F.trunc("day", "quarter").alias("quarter_start"), "product_id")
        .agg(F.sum("amount").alias("spend"))
    )
    groups = products.select("product_id", F.lower(F.trim("product_group")).alias("product_group"))
    per_group = (
        per_product.join(groups, "product_id", "left")
        .groupBy("customer_id", "quarter_start", "product_group")
        .agg(F.sum("spend").alias("spend"))
    )
    quarters = per_group.groupBy("customer_id", "quarter_start").agg(
        F.collect_list(F.struct("product_group", "spend")).alias("mix"), F.sum("spend").alias("total")
    )
    by_quarter = Window.partitionBy("customer_id").orderBy("quarter_start")
    with_previous = quarters.withColumns(
        {"previous_mix": F.lag("mix").over(by_quarter), "previous_total": F.lag("total").over(by_quarter)}
    ).withColumn("own", F.explode("mix"))
    same_group = F.filter("previous_mix", lambda g: g["product_group"].eqNullSafe(F.col("own.product_group")))
    previous_spend = F.coalesce(F.get(same_group, F.lit(0))["spend"], F.lit(0.0))
    return with_previous.select(
        "customer_id",
        "quarter_start",
        "own.product_group",
        "own.spend",
        (F.col("own.spend") / F.col("total")).alias("share"),
        (previous_spend / F.col("previous_total")).alias("previous_share"),
    )


def weekly_basket_size_by_age_group(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Visits, items and spend per calendar week and age band of the customer's current record, from till receipts.

    A receipt is one visit, even without items, and its copies count once.  Returned items lower the spend but not the
    number of items.  Each receipt is reduced to its two sums before anything is shuffled.
    """
    quantity = F.aggregate(
        "items", F.lit(0).cast("bigint"), lambda total, item: total + F.greatest(item["quantity"], F.lit(0))
    )
    spend = F.aggregate(
        "items", F.lit(0.0), lambda total, item: total + F.coalesce(read_amount(item["amount"]), F.lit(0.0))
    )
    visits = receipts.select(
        "receipt_id",
        "customer_id",
        week_start(F.to_date("sold_at")).alias("week_start"),
        F.coalesce(quantity, F.lit(0)).alias("items"),
        F.coalesce(spend, F.lit(0.0)).alias("spend"),
    ).dropDuplicates(["receipt_id"])
    per_customer = visits.groupBy("week_start", "customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("items").alias("items"), F.sum("spend").alias("spend")
    )
    bands = customers.select(F.col("cust_id").alias("customer_id"), "age_group")
    per_band = (
        per_customer.join(bands, "customer_id", "left")
        .groupBy("week_start", "age_group")
        .agg(F.sum("visits").alias("visits"), F.sum("items").alias("items"), F.sum("spend").alias("spend_total"))
    )
    return per_band.select(
        "week_start",
        "age_group",
        "visits",
        "items",
        (F.col("items") / F.col("visits")).alias("items_per_visit"),
        "spend_total",
        (F.col("spend_total") / F.col("visits")).alias("spend_per_visit"),
    )
