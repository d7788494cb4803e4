"""The three reports, their report order and previews, and table reconciliation.

Report 1, weekly status per customer
    Purchases are left-joined to offer weeks on week number and customer, then
    to customers; per (week, customer, age, band) the report sums sales and
    counts received offers, redeemed offers and visits over the joined rows.
    Week numbers carry no year, and every live offer of the week repeats each
    purchase, so overlapping offers multiply sales and visits.

Report 2, weekly totals
    Report 1 summed per week; ``customer_count`` counts report-1 rows with a
    customer id, not distinct customers.

Report 3, busiest weekday per age band
    Purchases of known customers counted per weekday and band; every weekday
    that reaches its band's maximum is kept, ties included.

The joins are never materialised row by row.  Each side is first reduced to
one row per join key (purchases per week and customer, offer weeks per week
and customer, customers per id, age and band) and the measures are scaled by
the multiplicities, which gives the same sums and counts.  The big purchase
scan is therefore aggregated map-side before any shuffle, and a hot customer
id (a shared house card with a large share of all purchases) reaches the
shuffle as a handful of partial rows instead of a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numbers import read_amount, read_int_strict
from basketlens.operators.checks import require_columns
from basketlens.operators.enrich import offer_weeks_per_customer


def purchases_per_customer_week(transactions: DataFrame, week: Column | None = None) -> DataFrame:
    """Per (week, customer): rows ``n``, sales sum ``s``, redeemed ``r`` and visits ``v`` (non-NULL weeks).

    ``week`` is the week key, by default the ``sales_week_number`` column.
    """
    return (
        transactions.select(
            (F.col("sales_week_number") if week is None else week).alias("week"),
            "customer_id",
            read_amount("sales").alias("amount"),
            "offer_id",
        )
        .groupBy("week", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("s"),
            F.count("offer_id").alias("r"),
            F.count("week").alias("v"),
        )
    )


def customers_per_band(customers: DataFrame) -> DataFrame:
    """Per (cust_id, age, age_group): how many customer rows carry it (``copies``)."""
    return (
        customers.select("cust_id", "age", "age_group")
        .where(F.col("cust_id").isNotNull())
        .groupBy("cust_id", "age", "age_group")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def customer_weekly_from_parts(
    purchases: DataFrame, offers_per_week: DataFrame, customers: DataFrame
) -> DataFrame:
    """Report 1 from its three pre-aggregated inputs.

    ``purchases`` as from ``purchases_per_customer_week``, ``offers_per_week``
    as from ``offer_weeks_per_customer`` and ``customers`` as from
    ``customers_per_band``.  Each purchase row meets ``max(live_rows, 1)``
    offer rows and ``copies`` customer rows, so sums and counts are scaled by
    those factors.  One row per (week, customer) and customer version comes
    out, already unique on the report key.
    """
    p = purchases.alias("p")
    o = offers_per_week.alias("o")
    c = customers.alias("c")
    joined = p.join(
        o,
        (F.col("p.week") == F.col("o.week_number")) & (F.col("p.customer_id") == F.col("o.cust_id")),
        "left",
    ).join(c, F.col("p.customer_id") == F.col("c.cust_id"), "left")
    offer_factor = F.greatest(F.coalesce(F.col("o.live_rows"), F.lit(0)), F.lit(1))
    received = F.coalesce(F.col("o.received"), F.lit(0))
    copies = F.coalesce(F.col("c.copies"), F.lit(1))
    return joined.select(
        F.col("p.week").alias("sales_week_number"),
        F.col("p.customer_id").alias("customer_id"),
        F.col("c.age").cast("int").alias("age"),
        F.col("c.age_group").alias("age_group"),
        (F.col("p.s") * offer_factor * copies).cast("double").alias("sales_sum"),
        (F.col("p.n") * received * copies).cast("bigint").alias("offer_received_count"),
        (F.col("p.r") * offer_factor * copies).cast("bigint").alias("offer_redeemed_count"),
        (F.col("p.v") * offer_factor * copies).cast("bigint").alias("no_of_visit"),
    )


def customer_weekly_status(
    customers: DataFrame, offer_weeks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Report 1 from enriched customers, expanded offer weeks and enriched purchases.

    Columns: sales_week_number, customer_id, age, age_group, sales_sum,
    offer_received_count, offer_redeemed_count, no_of_visit.  Purchases of
    unknown customers keep NULL age and band; a purchase with an unreadable
    date forms the NULL week, with sales but no visits.  Unordered: use
    ``sort_customer_weekly`` for report order.
    """
    require_columns(customers, "customers", ["cust_id", "age", "age_group"])
    require_columns(offer_weeks, "offer weeks", ["week_number", "cust_id", "offer_id"])
    require_columns(transactions, "transactions", ["sales_week_number", "customer_id", "sales", "offer_id"])
    return customer_weekly_from_parts(
        purchases_per_customer_week(transactions),
        offer_weeks_per_customer(offer_weeks),
        customers_per_band(customers),
    )


def overall_weekly_status(customer_weekly: DataFrame) -> DataFrame:
    """Report 2: report 1 summed per week number, NULL week included."""
    require_columns(customer_weekly, "customer weekly status", ["sales_week_number", "customer_id"])
    return customer_weekly.groupBy("sales_week_number").agg(
        F.count("customer_id").cast("int").alias("customer_count"),
        F.sum("offer_received_count").cast("bigint").alias("total_offer_received"),
        F.sum("offer_redeemed_count").cast("bigint").alias("total_offer_redeemed"),
        F.sum("sales_sum").cast("double").alias("total_amount"),
        F.sum("no_of_visit").cast("bigint").alias("no_of_visit"),
    )


def weekday_counts(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases of known customers per weekday and age band: ``day_of_sales_week, age_group, days_count``.

    Equal to counting non-NULL weekdays over ``band_transactions``, but the
    purchases are first counted per customer and weekday, so the join sees at
    most eight rows per customer.  The NULL weekday of unreadable dates is a
    group with count 0.
    """
    require_columns(transactions, "transactions", ["customer_id", "day_of_sales_week"])
    require_columns(customers, "customers", ["cust_id", "age_group"])
    return weekday_counts_from_parts(purchases_per_customer_weekday(transactions), customers)


def purchases_per_customer_weekday(transactions: DataFrame) -> DataFrame:
    """Per (customer_id, day_of_sales_week): ``n``, the purchases with a readable date."""
    return transactions.groupBy("customer_id", "day_of_sales_week").agg(
        F.count("day_of_sales_week").alias("n")
    )


def weekday_counts_from_parts(per_customer_day: DataFrame, customers: DataFrame) -> DataFrame:
    """Weekday counts per band from per-customer weekday counts and enriched customers."""
    per_band = (
        customers.select("cust_id", "age_group")
        .where(F.col("cust_id").isNotNull())
        .groupBy("cust_id", "age_group")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = per_customer_day.join(per_band, F.col("customer_id") == F.col("cust_id"), "inner")
    return joined.groupBy("day_of_sales_week", "age_group").agg(
        F.sum(F.col("n") * F.col("copies")).cast("bigint").alias("days_count")
    )


def keep_group_maxima(df: DataFrame, group: str, value: str, out: str = "total") -> DataFrame:
    """Rows whose ``value`` equals the maximum of their ``group`` (ties all kept), with that maximum as ``out``.

    One window pass instead of an aggregate joined back to its input.  Meant
    for groups that are already small (a band's or a store's weekdays).
    """
    top = F.max(value).over(Window.partitionBy(group))
    return df.withColumn(out, top).where(F.col(value) == F.col(out))


def peak_weekday_count(counts: DataFrame) -> DataFrame:
    """Per age band, the largest weekday count as ``total``."""
    return counts.groupBy("age_group").agg(F.max("days_count").cast("bigint").alias("total"))


def busiest_weekday(counts: DataFrame) -> DataFrame:
    """Report 3 from weekday counts: per band every weekday whose count is the band's maximum, ties kept.

    ``total`` is the purchase count, not money.  A NULL band never wins.  Each
    window partition holds at most eight rows (seven weekdays and NULL).
    """
    require_columns(counts, "weekday counts", ["day_of_sales_week", "age_group", "days_count"])
    banded = counts.where(F.col("age_group").isNotNull())
    return keep_group_maxima(banded, "age_group", "days_count").select(
        "day_of_sales_week", "age_group", F.col("total").cast("bigint").alias("total")
    )


def busiest_weekday_from_banded(banded: DataFrame) -> DataFrame:
    """Report 3 from ``band_transactions`` output, the form the report is defined on."""
    counts = banded.groupBy("day_of_sales_week", "age_group").agg(
        F.count("day_of_sales_week").alias("days_count")
    )
    return busiest_weekday(counts)


def customer_weekly_order() -> list[Column]:
    """Keys of report 1's order: week, customer id as a 32-bit integer, then as text, age and band."""
    return [F.col("sales_week_number"), read_int_strict("customer_id"), F.col("customer_id"), F.col("age"), F.col("age_group")]


def _with_order_keys(df: DataFrame, order: list[Column]) -> tuple[DataFrame, list[Column]]:
    """``df`` with the ``order`` keys as columns, and how to sort by them: ascending, NULLs first.

    Sorting compares rows many times, so a key that has to be read from text is read once per row beforehand.
    """
    names = [f"_order_{i}" for i in range(len(order))]
    return df.withColumns(dict(zip(names, order))), [F.col(name).asc_nulls_first() for name in names]


def sort_customer_weekly(customer_weekly: DataFrame) -> DataFrame:
    """Report 1 in report order (a total order on its key)."""
    keyed, order = _with_order_keys(customer_weekly, customer_weekly_order())
    return keyed.orderBy(*order).select(*customer_weekly.columns)


def sort_overall_weekly(overall: DataFrame) -> DataFrame:
    """Report 2 in report order: week number ascending, NULL first."""
    return overall.orderBy(F.col("sales_week_number").asc_nulls_first())


def preview_rows(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows by the ``order`` keys, ascending and NULLs first, with their position as ``rank``.

    ``orderBy`` followed by ``limit`` is planned as a top-k: each task keeps
    its best ``n`` rows and only those reach a single final task.
    """
    keyed, order = _with_order_keys(df, order)
    top = keyed.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("rank"), *df.columns)
