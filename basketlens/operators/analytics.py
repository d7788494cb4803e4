"""Customer and sales analytics beyond the three reports.

Calendar weeks here carry their year: a week is keyed by its Sunday
(``week_start``).  Customer attributes come from each customer's current
record, the latest delivery.  Purchases are always reduced to one row per
customer (and week or day) before they meet the customer table, so the join
and every later step see bounded, unskewed keys whatever share of purchases
one customer id holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ages import age_band, age_in_years
from basketlens.functions.dates import read_birth_date, read_date, week_number, week_start, weekday_name
from basketlens.functions.numbers import read_amount
from basketlens.operators.dedupe import latest_per_key, record_history
from basketlens.operators.enrich import live_purchase_weeks
from basketlens.operators.ranking import rank_desc_within
from basketlens.operators.reports import keep_group_maxima

WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def current_customers(shoppers: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """One current record per customer id, with ``age`` (NULL for an invalid birth date),
    ``age_group`` (``unknown`` when the age is NULL) and ``gender_norm`` (trimmed, upper case)."""
    current = latest_per_key(shoppers, ["cust_id"], "delivered_at")
    age = age_in_years(read_birth_date("cust_dob"), as_of)
    return (
        current.withColumn("age", age)
        .withColumn("age_group", age_band("age"))
        .withColumn("gender_norm", F.upper(F.trim("gender")))
    )


def dated_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with a readable date: adds ``day``, ``week_start`` and ``amount`` (NULL when unreadable)."""
    return (
        purchases.withColumn("day", read_date("date"))
        .where(F.col("day").isNotNull())
        .withColumn("week_start", week_start("day"))
        .withColumn("amount", read_amount("sales"))
    )


def _weekly_by_customer_attribute(purchases: DataFrame, customers: DataFrame, attr: str, out: str) -> DataFrame:
    per_customer_week = dated_purchases(purchases).groupBy("week_start", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    attrs = customers.select("cust_id", F.col(attr).alias(out))
    joined = per_customer_week.join(attrs, per_customer_week["customer_id"] == attrs["cust_id"], "left")
    return joined.groupBy("week_start", out).agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.count("customer_id").alias("buyers"),
        F.sum("s").alias("sales_total"),
    )


def weekly_sales_by_age_group(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, purchases and distinct buyers per calendar week and age band of the current record."""
    return _weekly_by_customer_attribute(purchases, customers, "age_group", "age_group")


def weekly_sales_by_gender(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, purchases and distinct buyers per calendar week and gender of the current record."""
    return _weekly_by_customer_attribute(purchases, customers, "gender_norm", "gender")


def normalised_store(store_id="store_id") -> F.Column:
    """Store id compared regardless of case and surrounding spaces."""
    return F.lower(F.trim(F.col(store_id) if isinstance(store_id, str) else store_id))


def weekly_sales_by_store(purchases: DataFrame) -> DataFrame:
    """Sales, purchases, distinct buyers and returns per calendar week and store."""
    per_buyer = (
        dated_purchases(purchases)
        .withColumn("store", normalised_store())
        .groupBy("week_start", "store", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("s"),
            F.count(F.when(F.col("amount") < 0, 1)).alias("ret"),
        )
    )
    return per_buyer.groupBy("week_start", "store").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.count("customer_id").alias("buyers"),
        F.sum("s").alias("sales_total"),
        F.sum("ret").cast("bigint").alias("returns"),
    )


def weekly_sales_by_year(purchases: DataFrame) -> DataFrame:
    """Purchases and sales per calendar year and Sunday-start week number."""
    dated = dated_purchases(purchases)
    return dated.groupBy(F.year("day").alias("year"), week_number("day").alias("week_number")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("sales_total")
    )


def top_customers_by_spend(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer ids with the highest total spend; ties broken by id as text."""
    per_customer = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(read_amount("sales")).alias("sales_total"), F.count(F.lit(1)).alias("purchases"))
    )
    order = [F.col("sales_total").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "sales_total", "purchases",
    )


def top_products_by_week(purchases: DataFrame, k: int = 10) -> DataFrame:
    """For every calendar week, the ``k`` products with the highest sales.

    The rank filter lets Spark keep only each task's best ``k`` products per
    week before the shuffle (a window group limit), so a week with millions
    of products sends at most ``k`` rows per task onward.
    """
    per_product = dated_purchases(purchases).groupBy("week_start", "product_id").agg(
        F.sum("amount").alias("sales_total"), F.count(F.lit(1)).alias("purchases")
    )
    w = Window.partitionBy("week_start").orderBy(F.col("sales_total").desc_nulls_last(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("week_start", F.col("rank").cast("int").alias("rank"), "product_id", "sales_total", "purchases")
    )


def store_busiest_weekday(purchases: DataFrame) -> DataFrame:
    """For each store, the weekday or weekdays with the most purchases, ties kept."""
    counts = (
        dated_purchases(purchases)
        .where(F.col("store_id").isNotNull())
        .groupBy(normalised_store().alias("store"), weekday_name("day").alias("day_of_sales_week"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return keep_group_maxima(counts, "store", "n").select("store", "day_of_sales_week", "total")


def customer_purchase_summary(purchases: DataFrame) -> DataFrame:
    """One profile row per customer id: purchases, spend, first and last day, stores, active weeks, redemptions."""
    p = purchases.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        read_amount("sales").alias("amount"),
        read_date("date").alias("day"),
        normalised_store().alias("store"),
        F.col("offer_id").isNotNull().cast("int").alias("redeemed"),
    )
    # Distinct counts of two columns would hold each purchase three times; a customer's stores and weeks are few.
    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("sales_total"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.size(F.collect_set("store")).cast("long").alias("stores"),
        F.size(F.collect_set(week_start("day"))).cast("long").alias("active_weeks"),
        F.sum("redeemed").alias("redemptions"),
    )


def age_band_distribution(customers: DataFrame) -> DataFrame:
    """Number of current customers per age and age band."""
    return customers.groupBy("age", "age_group").agg(F.count(F.lit(1)).alias("customers"))


def customer_weekly_spend_change(purchases: DataFrame) -> DataFrame:
    """Each customer's weekly spend next to that of their previous active week."""
    weekly = (
        dated_purchases(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "week_start")
        .agg(F.sum("amount").alias("sales_total"))
    )
    w = Window.partitionBy("customer_id").orderBy("week_start")
    return (
        weekly.withColumn("prev_week_start", F.lag("week_start").over(w))
        .withColumn("prev_sales_total", F.lag("sales_total").over(w))
        .withColumn("change", F.col("sales_total") - F.col("prev_sales_total"))
    )


def customer_running_spend(purchases: DataFrame) -> DataFrame:
    """Each customer's cumulative spend by purchase day."""
    daily = (
        dated_purchases(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("day").alias("purchase_day"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("day_total"))
    )
    w = Window.partitionBy("customer_id").orderBy("purchase_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("day_total").over(w))


def customer_spend_rank_by_age_group(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Current customers ranked by total spend within their age band; ties share a rank."""
    spend = (
        purchases.groupBy("customer_id")
        .agg(F.sum(read_amount("sales")).alias("sales_total"))
        .where(F.col("sales_total").isNotNull())
    )
    joined = customers.select("cust_id", "age_group").join(
        spend, customers["cust_id"] == spend["customer_id"], "inner"
    ).select("age_group", "cust_id", "sales_total")
    return rank_desc_within(joined, "age_group", "sales_total")


def sales_rollup_by_year_band_gender(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases and sales by year, band and gender with subtotals per (year, band), per year and overall."""
    per_customer_year = (
        dated_purchases(purchases)
        .groupBy(F.year("day").alias("year"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    )
    attrs = customers.select("cust_id", "age_group", F.col("gender_norm").alias("gender"))
    joined = per_customer_year.join(attrs, per_customer_year["customer_id"] == attrs["cust_id"], "left")
    rolled = joined.rollup("year", "age_group", "gender").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.sum("s").alias("sales_total"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select("year", "age_group", "gender", level.cast("int").alias("level"), "purchases", "sales_total")


def weekday_by_age_group_pivot(counts: DataFrame) -> DataFrame:
    """Weekday counts per band pivoted into one column per weekday, ``sun`` to ``sat``."""
    pivoted = counts.groupBy("age_group").pivot("day_of_sales_week", list(WEEKDAYS)).agg(F.sum("days_count"))
    return pivoted.select(
        "age_group", *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d.lower()) for d in WEEKDAYS]
    )


def cohort_retention_by_first_week(purchases: DataFrame) -> DataFrame:
    """Per cohort of customers by first purchase week: active customers in each later week."""
    active = (
        dated_purchases(purchases)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "week_start")
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("week_start").alias("cohort_week"))
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = active.join(first, "customer_id").withColumn(
        "weeks_since", (F.datediff("week_start", "cohort_week") / 7).cast("int")
    )
    retained = weeks.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return retained.join(cohorts, "cohort_week").select(
        "cohort_week", "weeks_since", "active_customers", "cohort_size"
    )


def offer_redemption_by_offer(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per offer: recipients, redemptions on purchases, recipients who redeemed it, and the redemption rate."""
    sends = offers.select("offer_id", "cust_id").distinct()
    recipients = sends.groupBy("offer_id").agg(F.count("cust_id").alias("recipients"))
    used = purchases.where(F.col("offer_id").isNotNull()).groupBy("offer_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    redemptions = used.groupBy("offer_id").agg(F.sum("n").alias("redemptions"))
    redeeming = (
        sends.where(F.col("cust_id").isNotNull())
        .join(used, (sends["offer_id"] == used["offer_id"]) & (sends["cust_id"] == used["customer_id"]), "left_semi")
        .groupBy("offer_id")
        .agg(F.count(F.lit(1)).alias("redeeming_recipients"))
    )
    out = recipients.join(redemptions, "offer_id", "left").join(redeeming, "offer_id", "left")
    return out.select(
        "offer_id",
        "recipients",
        F.coalesce("redemptions", F.lit(0)).cast("bigint").alias("redemptions"),
        F.coalesce("redeeming_recipients", F.lit(0)).cast("bigint").alias("redeeming_recipients"),
        F.when(F.col("recipients") > 0,
               F.coalesce("redeeming_recipients", F.lit(0)) / F.col("recipients")).alias("redemption_rate"),
    )


def offer_redemption_rate_by_age_group(offers: DataFrame, purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of sent offers the recipient used, per age band of the recipient's current record."""
    sends = offers.where(F.col("cust_id").isNotNull()).select("offer_id", "cust_id").distinct()
    banded = sends.join(customers.select("cust_id", "age_group"), "cust_id")
    used = (
        purchases.where(F.col("offer_id").isNotNull() & F.col("customer_id").isNotNull())
        .select(F.col("offer_id").alias("u_offer"), F.col("customer_id").alias("u_cust"))
        .distinct()
        .withColumn("redeemed", F.lit(1))
    )
    flagged = banded.join(
        used, (banded["offer_id"] == used["u_offer"]) & (banded["cust_id"] == used["u_cust"]), "left"
    )
    out = flagged.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("sends"), F.count("redeemed").alias("redeemed_sends")
    )
    return out.withColumn("redemption_rate", F.col("redeemed_sends") / F.col("sends"))


def offer_campaign_reach(offers: DataFrame) -> DataFrame:
    """Per campaign name (case and surrounding white space ignored): offers, sends, recipients, dates."""
    campaign = F.lower(F.regexp_replace("offer_name", r"^\s+|\s+$", ""))
    return (
        offers.where(F.col("offer_name").isNotNull())
        .groupBy(campaign.alias("campaign"))
        .agg(
            F.countDistinct("offer_id").alias("offers"),
            F.count(F.lit(1)).alias("sends"),
            F.countDistinct("cust_id").alias("recipients"),
            F.min(read_date("begin_date")).alias("first_begin"),
            F.max(read_date("end_date")).alias("last_end"),
        )
    )


# Days before an offer begins that serve as its recipients' baseline spend.
UPLIFT_BASELINE_DAYS = 28


def offer_spend_uplift(offers: DataFrame, purchases: DataFrame, baseline_days: int = UPLIFT_BASELINE_DAYS) -> DataFrame:
    """Per offer: recipients' weekly spend while the offer is live against the weeks before it began.

    Each distinct send with readable dates and begin <= end is one recipient
    period.  Spend during the offer is the recipient's readable amounts from
    begin to end; the baseline is the ``baseline_days`` days before begin.
    Both are turned into spend per week and averaged over the offer's sends;
    ``uplift`` is the ratio minus one, NULL without baseline spend.

    The day ranges are joined as an equi-join on (customer, week): each send
    is expanded into the weeks from its baseline start to its end, purchases
    are reduced to spend per (customer, day), and a send-week meets at most
    seven days, so no send is compared with all of its customer's purchases.
    """
    begin, end = read_date("begin_date"), read_date("end_date")
    sends = (
        offers.select("offer_id", "cust_id", begin.alias("b"), end.alias("e"))
        .where(F.col("cust_id").isNotNull() & (F.col("b") <= F.col("e")))
        .distinct()
        .withColumn("from_day", F.date_sub("b", baseline_days))
    )
    daily = (
        dated_purchases(purchases)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "day")
        .agg(F.sum("amount").alias("spend"))
        .withColumn("day_week", week_start("day"))
    )
    # A send without a week of purchases still counts among the offer's sends.
    send_weeks = live_purchase_weeks(sends, F.col("from_day"), F.col("e"), daily)
    send_weeks = send_weeks.withColumn("week", F.explode_outer("live_weeks"))
    cond = (
        (F.col("cust_id") == F.col("customer_id"))
        & (F.col("week") == F.col("day_week"))
        & F.col("day").between(F.col("from_day"), F.col("e"))
    )
    matched = send_weeks.join(daily, cond, "left")
    during = F.when(F.col("day") >= F.col("b"), F.col("spend"))
    before = F.when(F.col("day") < F.col("b"), F.col("spend"))
    per_send = matched.groupBy("offer_id", "cust_id", "b", "e").agg(
        F.coalesce(F.sum(during), F.lit(0.0)).alias("during"),
        F.coalesce(F.sum(before), F.lit(0.0)).alias("before"),
    )
    weekly = per_send.select(
        "offer_id",
        (F.col("during") * 7 / (F.datediff("e", "b") + 1)).alias("during_weekly"),
        (F.col("before") * 7 / F.lit(baseline_days)).alias("before_weekly"),
    )
    out = weekly.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.avg("during_weekly").alias("weekly_spend_during"),
        F.avg("before_weekly").alias("weekly_spend_before"),
    )
    return out.withColumn(
        "uplift",
        F.when(F.col("weekly_spend_before") > 0, F.col("weekly_spend_during") / F.col("weekly_spend_before") - 1),
    )


# Weeks without a purchase after which a customer lapses.
LAPSE_WEEKS = 13


def customer_lapse_flags(
    purchases: DataFrame, customers: DataFrame, as_of: _dt.date | str | None = None, weeks: int = LAPSE_WEEKS
) -> DataFrame:
    """Per age band of current customers: how many never bought, how many lapsed, how many are active.

    A customer has lapsed when their last purchase day is more than ``weeks`` weeks before ``as_of`` (default today).
    Later purchase days are mistyped or not yet due and don't count.  ``lapse_rate`` is lapsed over customers who
    ever bought, NULL when none did.
    """
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    bought = dated_purchases(purchases).where(F.col("customer_id").isNotNull() & (F.col("day") <= today))
    last_day = bought.groupBy("customer_id").agg(F.max("day").alias("last_day"))
    joined = customers.select("cust_id", "age_group").join(
        last_day, customers["cust_id"] == last_day["customer_id"], "left"
    )
    cutoff = F.date_sub(today, 7 * weeks)
    lapsed = F.col("last_day").isNotNull() & (F.col("last_day") < cutoff)
    out = joined.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("last_day").isNull(), 1)).alias("never_bought"),
        F.count(F.when(lapsed, 1)).alias("lapsed"),
        F.count(F.when(F.col("last_day") >= cutoff, 1)).alias("active"),
    )
    buyers = F.col("customers") - F.col("never_bought")
    return out.withColumn("lapse_rate", F.when(buyers > 0, F.col("lapsed") / buyers))


def store_weekly_returns_by_product(purchases: DataFrame) -> DataFrame:
    """Per calendar week, store and product with returns: returns, returned amount, sales, and the share returned.

    A return is a purchase row with a negative readable amount; ``returned``
    is the returned amount as a positive number, ``sales_total`` the sum of
    positive amounts, and ``return_share`` their ratio (NULL without sales).
    """
    amount = F.col("amount")
    per_product = (
        dated_purchases(purchases)
        .withColumn("store", normalised_store())
        .groupBy("week_start", "store", "product_id")
        .agg(
            F.count(F.when(amount < 0, 1)).alias("returns"),
            F.coalesce(-F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("returned"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("sales_total"),
        )
        .where(F.col("returns") > 0)
    )
    return per_product.withColumn(
        "return_share", F.when(F.col("sales_total") > 0, F.col("returned") / F.col("sales_total"))
    )


def weekly_sales_restatements(purchases: DataFrame, weeks: int = 13) -> DataFrame:
    """Each week's purchases and sales as known one to ``weeks`` weeks after the week began.

    A record counts from its arrival until a later record of the same transaction arrives, so a correction replaces
    the old amount only then.  Only what arrived before the day itself is known.  Records are summed by week and the
    span in which they count; those few sums are then spread over the weeks that follow.
    """
    def weeks_after(moment: str) -> F.Column:
        return F.floor(F.datediff(F.to_date(moment), "week_start") / 7)

    purchases = purchases.select("transaction_id", "received_at", "date", "sales")
    records = dated_purchases(record_history(purchases, "transaction_id", "received_at"))
    spans = records.groupBy(
        "week_start",
        F.greatest(weeks_after("valid_from") + 1, F.lit(1)).alias("first"),
        F.least(weeks_after("valid_to"), F.lit(weeks)).alias("last"),  # a current record has no end
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    spread = spans.withColumn("weeks_later", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    counts = F.col("weeks_later").between(F.col("first"), F.col("last"))
    return spread.groupBy("week_start", "weeks_later").agg(
        F.coalesce(F.sum(F.when(counts, F.col("n"))), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum(F.when(counts, F.col("s"))), F.lit(0.0)).alias("sales_total"),
    )
