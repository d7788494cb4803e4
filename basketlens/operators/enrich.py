"""Enrichment of customers, purchases and offers, and the expansion of offers over weeks.

* ``enrich_customers`` appends ``age`` and ``age_group``; an invalid birth date
  fails the job when the age is evaluated.
* ``enrich_transactions`` appends the Sunday-start ``sales_week_number`` and
  the weekday name ``day_of_sales_week``.
* ``expand_offer_weeks`` turns each offer row into one row per listed week
  between its begin and end weeks.
* ``band_transactions`` attaches the buyer's age band to each purchase by a
  known customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ages import age_band, checked_age
from basketlens.operators.checks import require_columns
from basketlens.functions.dates import read_date, week_number, week_start, weekday_name
from basketlens.functions.numbers import read_amount, read_int

# Week numbers run from 1 to 53; no date maps to any other number.
MIN_WEEK, MAX_WEEK = 1, 53

#: Offers live for one customer in one week for which a further task shares the customer's purchases.
OFFERS_PER_PART = 128


def enrich_customers(customers: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Customers plus ``age INT`` (as-of year minus birth year) and ``age_group``."""
    require_columns(customers, "customers", ["cust_dob"])
    return customers.withColumn("age", checked_age("cust_dob", as_of)).withColumn(
        "age_group", age_band("age")
    )


def enrich_transactions(transactions: DataFrame) -> DataFrame:
    """Purchases plus ``sales_week_number INT`` and ``day_of_sales_week``; both NULL for an unreadable date."""
    require_columns(transactions, "transactions", ["date"])
    day = read_date("date")
    return transactions.withColumns(
        {"sales_week_number": week_number(day), "day_of_sales_week": weekday_name(day)}
    )


def offer_week_bounds(offers: DataFrame) -> DataFrame:
    """Offers plus ``begin_week_number`` and ``end_week_number`` (NULL when the date is unreadable)."""
    require_columns(offers, "offers", ["begin_date", "end_date"])
    return offers.withColumns(
        {
            "begin_week_number": week_number(read_date("begin_date")),
            "end_week_number": week_number(read_date("end_date")),
        }
    )


def listed_weeks(weeks: DataFrame) -> DataFrame:
    """Distinct reportable week numbers with how often each is listed: ``week_number, copies``.

    Only 1 to 53 can match a date's week, so the result never exceeds 53 rows
    and is safe to broadcast whatever the size of the delivered list.
    """
    require_columns(weeks, "weeks", ["week_number"])
    wk = F.col("week_number")
    if dict(weeks.dtypes)["week_number"] != "int":
        wk = read_int(F.col("week_number").cast("string"))
    return (
        weeks.select(wk.alias("week_number"))
        .where(F.col("week_number").between(MIN_WEEK, MAX_WEEK))
        .groupBy("week_number")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def live_purchase_weeks(rows: DataFrame, begin: Column, end: Column, purchase_days: DataFrame) -> DataFrame:
    """Add ``live_weeks``: the Sundays of the weeks from ``begin`` to ``end`` within the span of ``purchase_days``.

    ``purchase_days`` has a ``day`` per purchase.  Weeks outside its span can match no purchase, so an offer left
    open until a far date takes no more weeks than there are purchases for.  NULL if no week is left.
    """
    span = purchase_days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    spanned = rows.withColumn("_first", span.select("first_day").scalar()).withColumn(
        "_last", span.select("last_day").scalar()
    )
    low, high = F.greatest(begin, F.col("_first")), F.least(end, F.col("_last"))
    weeks = F.sequence(week_start(low), week_start(high), F.expr("INTERVAL 7 DAYS"))
    readable = (begin <= end) & F.col("_first").isNotNull() & (week_start(low) <= week_start(high))
    return spanned.withColumn("live_weeks", F.when(readable, weeks)).drop("_first", "_last")


def offer_weeks_exploded(offers: DataFrame) -> DataFrame:
    """Offer rows with their bounds and one ``week_number`` per week from begin to end (none when reversed)."""
    bounded = offer_week_bounds(offers)
    b, e = F.col("begin_week_number"), F.col("end_week_number")
    return bounded.withColumn("week_number", F.explode(F.when(b <= e, F.sequence(b, e))))


def expand_offer_weeks(offers: DataFrame, weeks: DataFrame | None) -> DataFrame:
    """One row per offer row and listed week between its begin and end weeks, both ends included.

    The range join is generated rather than tested: each offer produces its
    own week numbers (``sequence``) and the bounded week list is broadcast for
    an equi-join, so no offer is ever compared with every week.  A week listed
    twice repeats its rows; an offer with a NULL bound or whose begin week is
    after its end week (for example across New Year) yields none.  Without a
    week list every week in range is kept.
    """
    require_columns(offers, "offers", ["offer_id", "offer_name", "cust_id", "begin_date", "end_date"])
    exploded = offer_weeks_exploded(offers)
    if weeks is not None:
        exploded = exploded.join(F.broadcast(listed_weeks(weeks)), "week_number").withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
        )
    return exploded.select(
        F.col("week_number").cast("int").alias("week_number"),
        "offer_id", "offer_name", "cust_id", "begin_date", "end_date",
        "begin_week_number", "end_week_number",
    )


def offer_weeks_per_customer(offer_weeks: DataFrame) -> DataFrame:
    """Per (week, customer): ``live_rows`` offer-week rows and ``received`` rows with an offer id."""
    wk = F.col("week_number")
    if dict(offer_weeks.dtypes)["week_number"] != "int":
        wk = read_int(F.col("week_number").cast("string"))
    return (
        offer_weeks.select(wk.alias("week_number"), "cust_id", "offer_id")
        .where(F.col("week_number").isNotNull() & F.col("cust_id").isNotNull())
        .groupBy("week_number", "cust_id")
        .agg(F.count(F.lit(1)).alias("live_rows"), F.count("offer_id").alias("received"))
    )


def offer_weeks_per_customer_from_offers(offers: DataFrame, weeks: DataFrame | None) -> DataFrame:
    """``offer_weeks_per_customer(expand_offer_weeks(offers, weeks))`` without materialising the copies.

    Offers with no recipient are dropped before the expansion, and a week
    listed several times multiplies the counts instead of repeating rows.
    """
    exploded = offer_weeks_exploded(offers.where(F.col("cust_id").isNotNull()))
    copies = F.lit(1)
    if weeks is not None:
        exploded = exploded.join(F.broadcast(listed_weeks(weeks)), "week_number")
        copies = F.col("copies")
    return exploded.groupBy("week_number", "cust_id").agg(
        F.sum(copies).alias("live_rows"),
        F.sum(F.when(F.col("offer_id").isNotNull(), copies).otherwise(0)).alias("received"),
    )


def band_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Enriched purchases of known customers with the buyer's ``age_group``.

    An inner join on the customer id as text: purchases of unknown or NULL
    customers are dropped and a customer delivered twice repeats the purchase.
    Only the customers are held in memory: purchases pass by unsorted, so a hot
    customer id (such as a shared house card) takes no more of it than others.
    """
    require_columns(transactions, "transactions", ["customer_id", "sales_week_number", "day_of_sales_week"])
    require_columns(customers, "customers", ["cust_id", "age_group"])
    cust = customers.select("cust_id", "age_group").hint("shuffle_hash")
    joined = transactions.join(cust, transactions["customer_id"] == cust["cust_id"], "inner")
    return joined.select(
        "transaction_id", "customer_id", "product_id", "store_id", "offer_id",
        "sales", "date", "sales_week_number", "day_of_sales_week", "age_group",
    )


def project_offer_roles(
    transactions: DataFrame, offer_weeks: DataFrame, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """The two sides of report 1's offer join, narrowed to what the report reads.

    A purchase's offer id is the offer it redeemed (``offer_redeemed``); an
    offer week's offer id is an offer received (``offer_received``).  Sales
    are read as numbers here, so unreadable amounts become NULL once.  ``keep``
    names further columns of the purchases.
    """
    purchases = transactions.select(
        "sales_week_number", read_amount("sales").alias("sales"), "customer_id",
        F.col("offer_id").alias("offer_redeemed"), *keep,
    )
    offers = offer_weeks.select(
        F.col("week_number").cast("int").alias("week_number"), F.col("offer_id").alias("offer_received"), "cust_id"
    )
    return purchases, offers


def _spread_crowded_weeks(purchases: DataFrame, offers: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Add ``part`` to both sides: one more for every ``most`` offers that are live for a customer in a week.

    Each purchase is in one part of its customer's week, by its ``row_hash``, and each live offer in all of them.
    """
    parts = F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts")
    crowded = offers.where("cust_id is not null").groupBy("week_number", "cust_id").agg(parts).where("parts > 1")
    crowded = F.broadcast(crowded)  # few customers are sent that many
    same_week = (F.col("sales_week_number") == F.col("week_number")) & (F.col("customer_id") == F.col("cust_id"))
    spread = purchases.join(crowded, same_week, "left").drop("week_number", "cust_id")
    spread = spread.withColumn("part", F.pmod("row_hash", F.coalesce("parts", F.lit(1))).cast("int")).drop("parts", "row_hash")
    copied = offers.join(crowded, ["week_number", "cust_id"], "left")
    copied = copied.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    return spread, copied


def join_active_offers(
    transactions: DataFrame, offer_weeks: DataFrame, keep: tuple[str, ...] = (), most: int = OFFERS_PER_PART
) -> DataFrame:
    """Every purchase next to every offer live for its customer in its week number (left join, row level).

    This is the join report 1 is defined on, one row per purchase and live
    offer, for auditing a report row.  The reports themselves never build it:
    they combine per-week aggregates of both sides instead.  ``keep`` names
    further columns of the purchases to keep.

    A shared card has many purchases and many live offers in a week.  The
    purchases of such a week are divided among tasks, one for every ``most``
    live offers.
    """
    hashed = transactions.withColumn("row_hash", F.xxhash64(*transactions.columns))
    purchases, offers = _spread_crowded_weeks(*project_offer_roles(hashed, offer_weeks, (*keep, "row_hash")), most)
    joined = purchases.join(
        offers,
        (purchases["sales_week_number"] == offers["week_number"])
        & (purchases["customer_id"] == offers["cust_id"])
        & (purchases["part"] == offers["part"]),
        "left",
    )
    return joined.select("sales_week_number", "sales", "customer_id", "offer_received", "offer_redeemed", *keep)


def join_demographics(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows keyed by ``customer_id`` with the customer's age and band (left join; unknown ids keep NULLs).

    As in ``band_transactions``, only the customers are held in memory.
    """
    cust = customers.select("cust_id", "age", "age_group").hint("shuffle_hash")
    joined = rows.join(cust, rows["customer_id"] == cust["cust_id"], "left")
    return joined.drop("cust_id")
