"""Data quality checks: malformed feed lines, invalid birth dates, unreadable purchases, unknown or
duplicated keys, and offers or purchases that the reports silently drop or multiply.

Checks that look up a big table by customer first reduce it to one row per
customer (or per customer and day), so a hot customer id such as the shared
house card never forms one oversized shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import read_birth_date, read_date, week_number, week_start
from basketlens.functions.numbers import read_amount
from basketlens.operators.enrich import listed_weeks, live_purchase_weeks, offer_week_bounds, offer_weeks_exploded
from basketlens.schemas import FEED_COLUMNS
from basketlens.sources.feeds import FEED_WIDTH, parse_feed, split_lines


def _expected_width() -> F.Column:
    expr = None
    for feed, width in FEED_WIDTH.items():
        cond = F.col("feed") == feed
        expr = F.when(cond, F.lit(width)) if expr is None else expr.when(cond, F.lit(width))
    return expr


def classify_lines(lines: DataFrame) -> DataFrame:
    """Feed lines with ``field_count``, ``expected`` width and a ``status``.

    Status is ``empty``, ``too_few_fields``, ``too_many_fields`` or ``kept``.
    Lines of feeds other than customers, offers and transactions are left out.
    """
    split = split_lines(lines.where(F.col("feed").isin(*FEED_WIDTH)))
    expected = _expected_width()
    status = (
        F.when(F.length("text") == 0, F.lit("empty"))
        .when(F.col("field_count") < expected, F.lit("too_few_fields"))
        .when(F.col("field_count") > expected, F.lit("too_many_fields"))
        .otherwise(F.lit("kept"))
    )
    return split.withColumn("expected", expected).withColumn("status", status)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every line the feed readers drop, with its field count and the reason."""
    classified = classify_lines(lines)
    return classified.where(F.col("status") != "kept").select(
        "line_id", "feed", "file_name", "line_no", "field_count", F.col("status").alias("reason")
    )


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, kept, empty, too few, too many, and kept lines that are header lines."""
    classified = classify_lines(lines)
    first_name = None
    for feed, cols in FEED_COLUMNS.items():
        cond = F.col("feed") == feed
        first_name = F.when(cond, F.lit(cols[0])) if first_name is None else first_name.when(cond, F.lit(cols[0]))
    is_header = (F.col("status") == "kept") & (F.col("fields")[0] == first_name)
    return classified.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "kept", 1)).alias("kept"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("status") == "too_few_fields", 1)).alias("too_few"),
        F.count(F.when(F.col("status") == "too_many_fields", 1)).alias("too_many"),
        F.count(F.when(is_header, 1)).alias("header_lines"),
    )


def invalid_birth_dates(customer_lines: DataFrame) -> DataFrame:
    """Well-formed customer lines whose birth date is missing or not a valid date."""
    customers = parse_feed(customer_lines.where(F.col("feed") == "customers"), "customers", keep=("file_name", "line_no"))
    return customers.where(read_birth_date("cust_dob").isNull()).select(
        "file_name", "line_no", "cust_id", "cust_dob"
    )


def bad_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase records whose date or amount cannot be read, flagged by which check failed."""
    bad_date = read_date("date").isNull()
    bad_amount = read_amount("sales").isNull()
    return (
        purchases.select("transaction_id", "received_at", "date", "sales", bad_date.alias("bad_date"),
                         bad_amount.alias("bad_amount"))
        .where(F.col("bad_date") | F.col("bad_amount"))
    )


def unknown_customer_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id that matches no customer record (NULL included): purchases and their sales."""
    per_customer = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(read_amount("sales")).alias("sales_total")
    )
    known = customers.select(F.col("cust_id")).distinct()
    return per_customer.join(known, per_customer["customer_id"] == known["cust_id"], "left_anti")


def offers_without_weeks(offers: DataFrame) -> DataFrame:
    """Offer rows that expand to no weeks, with the reason and whether the offer crosses New Year."""
    bounded = offer_week_bounds(offers)
    b, e = F.col("begin_week_number"), F.col("end_week_number")
    begin, end = read_date("begin_date"), read_date("end_date")
    reason = F.when(b.isNull() | e.isNull(), F.lit("bad_date")).when(b > e, F.lit("begin_after_end"))
    crosses = F.coalesce(F.year(end) > F.year(begin), F.lit(False))
    return bounded.select(
        "offer_id", "cust_id", "begin_date", "end_date", "begin_week_number", "end_week_number",
        reason.alias("reason"), crosses.alias("crosses_new_year"),
    ).where(F.col("reason").isNotNull())


def overlapping_offer_weeks(offers: DataFrame, weeks: DataFrame) -> DataFrame:
    """Customer weeks with more than one live offer row, where report 1 multiplies sales and visits.

    A week listed several times counts once per listing, as in the offer
    expansion, but by its listing count rather than by repeated rows.
    """
    expanded = offer_weeks_exploded(offers.where(F.col("cust_id").isNotNull()))
    listed = expanded.join(F.broadcast(listed_weeks(weeks)), "week_number")
    return (
        listed.groupBy("week_number", "cust_id")
        .agg(F.sum("copies").alias("live_offer_rows"), F.countDistinct("offer_id").alias("distinct_offers"))
        .where(F.col("live_offer_rows") > 1)
        .select(
            F.col("week_number").cast("int").alias("week_number"), "cust_id",
            F.col("live_offer_rows").cast("bigint").alias("live_offer_rows"), "distinct_offers",
        )
    )


def redeemed_without_receipt(purchases: DataFrame, offers: DataFrame, weeks: DataFrame) -> DataFrame:
    """Purchases redeeming an offer the buyer was not sent for that week.

    Only whether a (week, customer, offer) was sent matters, so the offers
    are expanded over their weeks without repeating listed weeks, kept to
    the listed weeks, and reduced to distinct triples before the anti-join.
    """
    week = week_number(read_date("date"))
    used = purchases.where(F.col("offer_id").isNotNull()).withColumn("sales_week_number", week).where(
        F.col("sales_week_number").isNotNull()
    )
    expanded = offer_weeks_exploded(offers.where(F.col("cust_id").isNotNull() & F.col("offer_id").isNotNull()))
    sent = (
        expanded.join(F.broadcast(listed_weeks(weeks)), "week_number", "left_semi")
        .select("week_number", "cust_id", F.col("offer_id").alias("sent_offer_id"))
        .distinct()
    )
    cond = (
        (used["sales_week_number"] == sent["week_number"])
        & (used["customer_id"] == sent["cust_id"])
        & (used["offer_id"] == sent["sent_offer_id"])
    )
    return used.join(sent, cond, "left_anti").select(
        "transaction_id", "customer_id", "offer_id", "sales_week_number", "received_at"
    )


def duplicate_customer_ids(shoppers: DataFrame) -> DataFrame:
    """Customer ids delivered with more than one distinct (name, birth date, gender)."""
    version = F.struct("cust_name", "cust_dob", "gender")
    return (
        shoppers.groupBy("cust_id")
        .agg(
            F.countDistinct(version).alias("versions"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("delivered_at").alias("first_delivered"),
            F.max("delivered_at").alias("last_delivered"),
        )
        .where(F.col("versions") > 1)
    )


def duplicate_transaction_ids(purchases: DataFrame) -> DataFrame:
    """Transaction ids received more than once: identical re-sends versus corrections.

    Counted in two steps: first per (id, content), which collapses re-sends,
    then per id.
    """
    content = ["customer_id", "product_id", "store_id", "offer_id", "sales", "date"]
    per_content = purchases.groupBy("transaction_id", *content).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return (
        per_content.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("distinct_contents"),
            F.countDistinct("sales").alias("distinct_amounts"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
        .where(F.col("records") > 1)
        .select(
            "transaction_id", F.col("records").cast("bigint").alias("records"), "distinct_contents",
            "distinct_amounts", "first_received", "last_received",
        )
    )


def customers_without_purchases(current_customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Current customers with no purchase record at all (ids compared as text)."""
    buyers = purchases.select("customer_id").distinct()
    return current_customers.join(
        buyers, current_customers["cust_id"] == buyers["customer_id"], "left_anti"
    ).select("cust_id", "delivered_at")


def offers_without_purchases(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Offer sends whose recipient bought nothing while the offer was live.

    A range join made an equi-join by bucketing on the week: each send is
    expanded into the weeks its live period touches, purchases are reduced to
    distinct (customer, week, day), and the two meet on (customer, week) with
    the day checked against the live period.  A send-week meets at most seven
    purchase days, so the join never pairs a send with all of its customer's
    purchases, and a customer with very many sends is split across tasks by
    adaptive execution's skew-join handling.
    """
    begin, end = read_date("begin_date"), read_date("end_date")
    key = ["offer_id", "cust_id", "begin_date", "end_date"]
    sends = (
        offers.select(*key)
        .where(F.col("cust_id").isNotNull())
        .distinct()
        .withColumn("b", begin)
        .withColumn("e", end)
        .where(F.col("b") <= F.col("e"))
    )
    days = (
        purchases.select(F.col("customer_id").alias("buyer"), read_date("date").alias("day"))
        .where(F.col("day").isNotNull() & F.col("buyer").isNotNull())
        .distinct()
        .withColumn("day_week", week_start("day"))
    )
    send_weeks = live_purchase_weeks(sends, F.col("b"), F.col("e"), days).withColumn("week", F.explode("live_weeks"))
    hit = (F.col("cust_id") == F.col("buyer")) & (F.col("week") == F.col("day_week")) & F.col("day").between(
        F.col("b"), F.col("e")
    )
    bought = send_weeks.join(days, hit, "left_semi").select(*key).distinct()
    return sends.join(bought, key, "left_anti").select(
        *key, (F.datediff("e", "b") + 1).cast("int").alias("live_days")
    )
