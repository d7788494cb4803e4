"""Product groups found again after they were hidden."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from basketlens.operators.product_groups import missing_product_groups


def test_hidden_groups_are_found(spark, data_root):
    products = spark.read.parquet(f"{data_root}/sf0.01/products.parquet")
    receipts = spark.read.parquet(f"{data_root}/sf0.01/receipts.parquet")
    hidden = F.pmod(F.xxhash64("product_id"), F.lit(20)) == 7
    found = missing_product_groups(
        products.withColumn("product_group", F.when(~hidden, F.col("product_group"))), receipts
    ).collect()
    groups = {r.product_id: (r.product_group or "").strip().lower() for r in products.collect()}
    shown = {r.product_id for r in products.where(~hidden).collect() if groups[r.product_id]}
    assert len({r.product_id for r in found}) == len(found) and not shown & {r.product_id for r in found}
    assert {r.product_group for r in found} <= set(groups.values()) - {""}
    asked = [r for r in found if groups.get(r.product_id)]
    largest = Counter(groups[p] for p in shown).most_common(1)[0][0]
    right = sum(groups[r.product_id] == r.product_group for r in asked)
    assert right >= 5 * sum(groups[r.product_id] == largest for r in asked) and right >= len(asked) / 4


def test_odd_products(spark):
    products = spark.createDataFrame([("a", " Dairy"), ("b", "dairy"), ("c", " "), ("e", "fish")], "product_id string, product_group string")
    schema = "receipt_id long, customer_id string, items array<struct<product_id:string,quantity:int>>"
    receipts = spark.createDataFrame([(1, None, [("d", 1), ("e", 1)]), (1, None, [("d", 1), ("e", 1)]), (2, "1", [("c", 1)]), (3, "4", None)], schema)
    assert {tuple(r) for r in missing_product_groups(products, receipts).collect()} == {("d", "fish"), ("c", "dairy")}
    assert missing_product_groups(products.limit(0), receipts).count() == missing_product_groups(products, receipts.limit(0)).count() == 0
