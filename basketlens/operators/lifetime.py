"""How often customers will come back in a year, and what they will spend.

Customers buy at random with a rate of their own, and rates are spread over customers as a gamma distribution (the
negative binomial model of repeat buying).  Its two parameters have the greatest likelihood over how many customers
bought on how many days.  What became of customers by the time since their last purchase is learned a year earlier.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.analytics import dated_purchases
from basketlens.session import cut_lineage

_FACTORS = [i / 20 for i in range(2, 31)]
_AWAY = [45, 120, 240]  # days since the last purchase that part customers
_PRIOR_DAYS = 20.0  # that the group of a recency needs to count half


@dataclass
class BuyingRates:
    """Gamma distribution of yearly buying days over customers: its shape and mean, and the years it was seen in."""

    shape: float
    mean: float
    years: float

    @classmethod
    def fit(cls, customers: dict[int, int], years: float) -> BuyingRates:
        """``customers`` by their number of days with purchases, 1 or more, in the last ``years``."""
        total = sum(customers.values())

        def likelihood(shape: float, mean: float) -> float:
            none = shape * math.log(shape / (shape + mean * years))
            again = math.log(mean * years / (shape + mean * years))
            seen = sum(n * (math.lgamma(shape + x) - math.lgamma(shape) - math.lgamma(x + 1) + x * again) for x, n in customers.items())
            return seen + total * (none - math.log(-math.expm1(none)))  # those who never bought aren't known

        average = sum(x * n for x, n in customers.items()) / total / years
        best, step = (1.0, average), 4.0
        while step > 1.01:  # of both parameters, as a factor
            around = [(best[0] * a, best[1] * b) for a in (1 / step, 1, step) for b in (1 / step, 1, step)]
            better = max(around, key=lambda p: likelihood(*p))
            step, best = (step, better) if better != best else (math.sqrt(step), best)
        return cls(*best, years)

    def expected(self, days: str) -> Column:
        """Buying days in a year of a customer who had ``days`` in the years seen."""
        return (F.col(days) + self.shape) / (self.shape / self.mean + self.years)


def _habits(per_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers who bought before ``as_of``: their days and spend until then, and in the year from it on."""
    day, before = F.col("day"), F.col("day") < F.lit(as_of)
    after = ~before & (day < F.lit(as_of.replace(year=as_of.year + 1)))
    found = per_day.groupBy("customer_id").agg(
        F.count(F.when(before, 1)).alias("days"),
        F.sum(F.when(before, F.col("amount")).otherwise(0.0)).alias("spend"),
        F.max(F.when(before, day)).alias("last_day"),
        F.count(F.when(after, 1)).alias("next_days"),
        F.sum(F.when(after, F.col("amount")).otherwise(0.0)).alias("next_spend"),
    )
    away = F.datediff(F.lit(as_of), "last_day")
    return found.where("last_day is not null").withColumn("recency", sum((away > limit).cast("int") for limit in _AWAY))


def _rates(habits: DataFrame, first_day: dt.date, as_of: dt.date) -> BuyingRates | None:
    counts = {row.days: row["count"] for row in habits.groupBy("days").count().collect()}  # at most one row a calendar day
    return BuyingRates.fit(counts, (as_of - first_day).days / 365.25) if counts else None


def customer_lifetime_value(purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """Days with purchases and spend of each customer in the year from ``as_of`` on, expected and actual.

    Customers count who bought before ``as_of``, and only what was bought before it decides what is expected.  Expected
    spend is that of the expected days at the customer's usual spend, which is drawn towards everybody's where there
    are few days; a common factor, learned a year earlier, makes the typical error smallest.
    """
    dated = dated_purchases(purchases).where("customer_id is not null")
    per_day = cut_lineage(dated.groupBy("customer_id", "day").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")))
    known = per_day.where(F.col("day") < F.lit(as_of))
    first_day, mean = known.agg(F.min("day"), F.avg("amount")).first()
    habits, earlier = _habits(per_day, as_of), as_of.replace(year=as_of.year - 1)
    if first_day is None:
        return habits.select("customer_id", *(F.lit(0.0).alias(f"expected_{c}") for c in ("days", "spend")),
                             F.col("next_days").alias("actual_days"), F.col("next_spend").alias("actual_spend"))
    usual = F.greatest((F.col("spend") + 2 * mean) / (F.col("days") + 2), F.lit(0.0))

    past = cut_lineage(_habits(known, earlier))
    changes, factor = [1.0] * (len(_AWAY) + 1), 1.0
    if rates := _rates(past, first_day, earlier):
        past = past.withColumn("expected", rates.expected("days"))
        for row in past.groupBy("recency").agg(F.sum("next_days").alias("came"), F.sum("expected").alias("expected")).collect():
            changes[row.recency] = (row.came + _PRIOR_DAYS) / (row.expected + _PRIOR_DAYS)
        guess = F.col("expected") * F.element_at(F.array(*map(F.lit, changes)), F.col("recency") + 1) * usual
        errors = past.agg(*(F.sum(F.abs(guess * f - F.col("next_spend"))).alias(str(f)) for f in _FACTORS)).first()
        factor = min(zip(errors, _FACTORS))[1]
    days = _rates(habits, first_day, as_of).expected("days") * F.element_at(F.array(*map(F.lit, changes)), F.col("recency") + 1)
    found = habits.withColumn("expected_days", F.least(days, F.lit(365.0)))
    return found.select(
        "customer_id",
        "expected_days",
        (F.col("expected_days") * usual * factor).alias("expected_spend"),
        F.col("next_days").alias("actual_days"),
        F.col("next_spend").alias("actual_spend"),
    )
