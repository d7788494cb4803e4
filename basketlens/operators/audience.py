"""How many different people: buyers over any weeks, and recipients that campaigns share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.analytics import dated_purchases

_FIRST_SUNDAY = "1970-01-04"
_WEEKS = 64  # in each whole number of a bitmap


def buyer_weeks(purchases: DataFrame) -> DataFrame:
    """The weeks in which each customer bought, as bits: ``customer_id``, ``block`` and ``bits``.

    Block b holds week 64 * b and the 63 after it, counted from the first Sunday of 1970.
    """
    week = (F.datediff("week_start", F.lit(_FIRST_SUNDAY).cast("date")) / 7).cast("long")
    dated = dated_purchases(purchases).where("customer_id is not null").select("customer_id", week.alias("week"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("week", F.lit(_WEEKS)).cast("int"))
    rows = dated.select("customer_id", F.floor(F.col("week") / _WEEKS).alias("block"), bit.alias("bits"))
    return merge_buyer_weeks(rows)


def merge_buyer_weeks(rows: DataFrame) -> DataFrame:
    """One row per customer and block; merging again, in any order and however often, changes nothing."""
    return rows.groupBy("customer_id", "block").agg(F.bit_or("bits").alias("bits"))


def _weeks_of(block: Column, bits: Column) -> Column:
    places = F.filter(F.sequence(F.lit(0), F.lit(_WEEKS - 1)), lambda i: F.getbit(bits, i) == 1)
    return F.transform(places, lambda i: block * _WEEKS + i)


def customers_over_any_weeks(summary: DataFrame) -> DataFrame:
    """Different customers for every pair ``first_week`` <= ``last_week`` of weeks with buyers.

    ``summary`` is what ``buyer_weeks`` gives.  A customer counts in a range at the first of their weeks in it: the one
    whose week before lies ahead of the range.  So all ranges follow from how many customers have which week after
    which, a table as large as the calendar.
    """
    weeks = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda s: _weeks_of(s["block"], s["bits"])))
    own = summary.groupBy("customer_id").agg(weeks.alias("weeks"))
    before = F.concat(F.array(F.lit(None).cast("long")), "weeks")
    steps = own.select(F.explode(F.arrays_zip(F.col("weeks").alias("week"), before.alias("before"))).alias("s"))
    steps = steps.where("s.week is not null").groupBy("s.week", "s.before").agg(F.count(F.lit(1)).alias("n"))

    calendar = steps.groupBy(F.lit(0).alias("all")).agg(F.array_sort(F.collect_set("week")).alias("calendar"))
    dated = steps.withColumn("all", F.lit(0)).join(F.broadcast(calendar), "all")  # one row
    starts = F.filter("calendar", lambda w: w <= F.col("week"))
    first = dated.select("week", "before", "n", F.explode(starts).alias("first"))
    opened = F.sum(F.when(F.col("before").isNull() | (F.col("before") < F.col("first")), F.col("n")).otherwise(0))
    new = first.groupBy("first", "week").agg(opened.alias("new"))
    ranges = new.select("first", F.col("week").alias("last"), F.expr("sum(new) over (partition by first order by week)").alias("customers"))
    day = lambda week: F.date_add(F.lit(_FIRST_SUNDAY).cast("date"), (F.col(week) * 7).cast("int"))
    return ranges.select(day("first").alias("first_week"), day("last").alias("last_week"), "customers")


def offer_audience_overlap(offers: DataFrame) -> DataFrame:
    """Recipients of any two campaigns and how many they share, for campaigns with a recipient in common.

    Customers who were sent the same campaigns count together, so pairs are made once for each different set.
    """
    campaign = F.lower(F.regexp_replace("offer_name", r"^\s+|\s+$", ""))
    sent = offers.select("cust_id", campaign.alias("campaign")).where("cust_id is not null and campaign is not null")
    sets = sent.groupBy("cust_id").agg(F.array_sort(F.collect_set("campaign")).alias("campaigns"))
    sets = sets.groupBy("campaigns").agg(F.count(F.lit(1)).alias("n"))
    later = F.col("campaigns")
    pairs = sets.select("n", "campaigns", F.posexplode("campaigns").alias("place", "campaign_a"))
    pairs = pairs.select("n", "campaign_a", F.explode(F.slice(later, F.col("place") + 1, F.size(later))).alias("campaign_b"))
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("n").alias("shared_recipients"))
    sizes = shared.where("campaign_a = campaign_b").select("campaign_a", F.col("shared_recipients").alias("n"))  # with itself
    return (
        shared.where("campaign_a != campaign_b")
        .join(sizes.withColumnRenamed("n", "recipients_a"), "campaign_a")
        .join(sizes.select(F.col("campaign_a").alias("campaign_b"), F.col("n").alias("recipients_b")), "campaign_b")
        .select("campaign_a", "campaign_b", "recipients_a", "recipients_b", "shared_recipients")
    )
