"""Approximate answers within their stated error, and the learned models' basic guarantees."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from basketlens.functions.numbers import read_amount
from basketlens.operators import estimates
from basketlens.operators.analytics import current_customers, dated_purchases


@pytest.fixture(scope="module")
def mid_tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def purchases(spark, mid_tables):
    return spark.read.parquet(f"{mid_tables}/purchases.parquet")


def test_weekly_active_customers_within_error(purchases):
    est = {r["week_start"]: r for r in estimates.approx_weekly_active_customers(purchases).collect()}
    exact = (
        dated_purchases(purchases).where(F.col("customer_id").isNotNull())
        .groupBy("week_start").agg(F.countDistinct("customer_id").alias("n"), F.count(F.lit(1)).alias("p"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        got = est[r["week_start"]]
        assert got["purchases"] == r["p"]
        if r["n"] < 100:
            assert abs(got["active_customers_est"] - r["n"]) <= 1
        else:
            assert abs(got["active_customers_est"] - r["n"]) <= 0.05 * r["n"]


def test_weeks_with_few_customers_are_counted_within_one(spark):
    rows = [(f"{week}-{c}", f"2021-{1 + week // 4:02d}-{1 + 7 * (week % 4):02d}", "1") for week in range(40) for c in range(60 + week)]
    found = estimates.approx_weekly_active_customers(spark.createDataFrame(rows * 2, "customer_id string, date string, sales string"))
    assert [abs(r.active_customers_est - 60 - week) <= 1 for week, r in enumerate(found.orderBy("week_start").collect())] == [True] * 40


def test_sales_quantiles_have_ranks_within_one_percent(spark, purchases, mid_tables):
    customers = current_customers(spark.read.parquet(f"{mid_tables}/shoppers.parquet"), "2022-12-31")
    got = estimates.approx_sales_quantiles_by_age_group(purchases, customers).collect()
    amounts = purchases.select("customer_id", read_amount("sales").alias("amount")).where("amount IS NOT NULL")
    joined = amounts.join(customers.select("cust_id", "age_group"), F.col("customer_id") == F.col("cust_id"), "left")
    by_band = joined.groupBy("age_group").agg(F.sort_array(F.collect_list("amount")).alias("xs")).collect()
    exact = {r["age_group"]: r["xs"] for r in by_band}
    assert len(got) == len(exact)
    for r in got:
        xs = exact[r["age_group"]]
        n = len(xs)
        assert r["amounts"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i for i, x in enumerate(xs) if x == value]
            assert ranks, value
            assert min(abs(i - q * n) for i in (ranks[0], ranks[-1])) <= 0.01 * n + 1 or ranks[0] <= q * n <= ranks[-1]


def test_heavy_hitters_are_complete_and_counted(purchases):
    got = {r["product_id"]: r["count_est"] for r in estimates.heavy_hitter_products(purchases).collect()}
    counts = {r[0]: r[1] for r in purchases.groupBy("product_id").count().collect()}
    n = sum(counts.values())
    for product, count in counts.items():
        if count >= 0.005 * n:
            assert product in got
        if count < 0.004 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.001 * n
