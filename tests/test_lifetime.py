"""Expected customer value against what customers did, and against guessing last year again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.operators.analytics import dated_purchases
from basketlens.operators.lifetime import customer_lifetime_value

AS_OF = dt.date(2022, 1, 1)


def _with_last_year(purchases, found):
    year = dated_purchases(purchases).where("customer_id is not null and year(day) = 2021").groupBy("customer_id")
    last = year.agg(F.countDistinct("day").alias("days"), F.sum("amount").alias("spend"))
    return found.join(last, "customer_id", "left").fillna(0, ["days", "spend"]).toPandas()


@pytest.mark.parametrize("share", [1, 3])
def test_forecasts_beat_last_year(spark, data_root, share):
    purchases = spark.read.parquet(f"{data_root}/sf0.01/purchases.parquet").where(F.pmod(F.xxhash64("customer_id"), F.lit(share)) == 0)
    found = _with_last_year(purchases, customer_lifetime_value(purchases, AS_OF))
    assert len(found) and found.notna().all().all() and found.expected_days.between(0, 365).all()
    squared = lambda guess: ((guess - found.actual_days) ** 2).sum()
    off = lambda guess: (guess - found.actual_spend).abs().sum()
    assert squared(found.expected_days) <= 0.8 * squared(found.days)
    assert off(found.expected_spend) < off(found.spend)


def test_later_purchases_change_no_forecast(spark, small_tables):
    purchases = spark.read.parquet(f"{small_tables}/purchases.parquet")
    forecasts = lambda rows: sorted(map(tuple, customer_lifetime_value(rows, AS_OF).select("customer_id", F.round("expected_days", 6), F.round("expected_spend", 4)).collect()))
    before = purchases.where(F.col("date") < "2022")
    assert forecasts(purchases.where("date is not null")) == forecasts(before)
    assert customer_lifetime_value(purchases.limit(0), AS_OF).count() == 0
