"""What customers buy next: products bought one after another on separate visits."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import cut_lineage


def _followers(sequences: DataFrame, sold: DataFrame) -> DataFrame:
    """``products`` and ``followers``: how many customers of ``sold``, which has rows, follow each of ``sequences``.

    Every sequence without its last product must be in ``sequences`` too.  A customer is taken through a sequence by
    the earliest sale of each product after that of the one before, so each sequence takes one more look.
    """
    by_product = Window.partitionBy("customer_id", "product").orderBy(F.desc_nulls_last("at"), F.asc_nulls_first("sale"))
    later = F.last("sale", ignorenulls=True).over(by_product.rowsBetween(Window.unboundedPreceding, 0))
    sales = sold.select("customer_id", "product", F.col("sold_at").alias("at"), F.col("sold_at").alias("sale"))
    sales = sales.withColumn("products", F.lit(None).cast("array<string>"))
    none = F.lit(None).cast(sold.schema["sold_at"].dataType)
    reached = sold.select("customer_id").distinct().select("customer_id", F.array().cast("array<string>").alias("start"), none.alias("at"))
    found, length = None, 1
    while not reached.isEmpty():
        steps = sequences.where(F.size("products") == length).select(
            "products", F.slice("products", 1, length - 1).alias("start"), F.element_at("products", -1).alias("product")
        )
        waiting = steps.join(reached, "start").select("customer_id", "product", "at", none.alias("sale"), "products")
        taken = waiting.unionByName(sales).withColumn("next", later).where("products is not null and next is not null")
        reached = cut_lineage(taken.select("customer_id", F.col("products").alias("start"), F.col("next").alias("at")))
        found = reached if found is None else found.union(reached)
        length += 1
    return found.groupBy(F.col("start").alias("products")).agg(F.count(F.lit(1)).alias("followers"))


def purchase_sequences(
    receipts: DataFrame, min_customers: int = 3, min_share: float = 0.0005, most_sales: int = 2000
) -> DataFrame:
    """Sequences of two or more products that enough customers bought in that order, each strictly later than the last.

    ``receipts`` has ``receipt_id``, ``customer_id``, ``sold_at`` and ``items``.  Copies of a receipt count once, and
    receipts of a customer at the same moment are one visit.  Products with a quantity of 0 or less don't count.  A
    sequence needs ``min_customers`` and ``min_share`` of all customers with a product.  ``next_share`` is the share of
    those who follow it among all who follow it without its last product.

    Mining copies the rest of a customer's visits for every product in them, which is too much for a card that many
    people share.  The largest customers, with more than ``most_sales`` sales of products, are left out of it, and
    sequences may then lack as many followers.  Whether the largest customers follow what was found is looked up after
    that.  They are at most a tenth of the followers that a sequence needs.
    """
    sold_items = F.filter("items", lambda i: i["product_id"].isNotNull() & (F.coalesce(i["quantity"], F.lit(1)) > 0))
    bought = receipts.where("customer_id is not null").select("customer_id", "sold_at", F.explode(sold_items["product_id"]).alias("product"))
    n_customers = bought.select("customer_id").distinct().count()
    least = max(min_customers, -(-n_customers * round(min_share * 1_000_000) // 1_000_000))
    # Products that too few customers bought are in no sequence; without them visits are short.  Only products with
    # enough sales can have enough buyers, so only their buyers are told apart.  Both lists stay short enough to
    # broadcast: each product on them has sales for a min_share of all customers, so there are at most 1 / min_share
    # times as many as the sales of an average customer, however many customers there are.
    often = bought.groupBy("product").agg(F.count(F.lit(1)).alias("sales")).where(F.col("sales") >= least)
    buyers = bought.join(F.broadcast(often.select("product")), "product").groupBy("product")
    common = buyers.agg(F.countDistinct("customer_id").alias("buyers")).where(F.col("buyers") >= least)
    visits = bought.join(F.broadcast(common.select("product")), "product")
    visits = cut_lineage(visits.groupBy("customer_id", "sold_at").agg(F.collect_set("product").alias("products")))
    many = visits.groupBy("customer_id").agg(F.sum(F.size("products")).alias("count")).where(F.col("count") > most_sales)
    largest = cut_lineage(many.orderBy(F.desc("count"), "customer_id").limit(least // 10).select("customer_id"))
    n_largest = largest.count()
    kept = visits.join(F.broadcast(largest), "customer_id", "left_anti")
    orders = kept.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("sold_at", "products"))).alias("visits"))
    orders = cut_lineage(orders.select(F.col("visits.products").alias("sequence")))
    total = orders.count()
    if not total:
        return receipts.sparkSession.createDataFrame([], "products array<string>, customers long, next_share double")
    support = (least - n_largest - 0.5) / total
    found = PrefixSpan(minSupport=support, maxPatternLength=1000).findFrequentSequentialPatterns(orders)
    single = found.where(F.forall("sequence", lambda step: F.size(step) == 1))
    followed = cut_lineage(single.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")))
    if n_largest:
        sold = visits.join(F.broadcast(largest), "customer_id").select("customer_id", "sold_at", F.explode("products").alias("product"))
        more = _followers(followed, sold)
        customers = F.col("customers") + F.coalesce("followers", F.lit(0))
        followed = followed.join(more, "products", "left").select("products", customers.alias("customers"))
        followed = cut_lineage(followed.where(F.col("customers") >= least))
    before = followed.select(F.col("products").alias("start"), F.col("customers").alias("before"))
    longer = followed.where(F.size("products") > 1).withColumn("start", F.slice("products", 1, F.size("products") - 1))
    return longer.join(before, "start").select("products", "customers", (F.col("customers") / F.col("before")).alias("next_share"))
