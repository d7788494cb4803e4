"""Jobs for the three reports, their building blocks, previews and report variants."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import read_date, week_start
from basketlens.operators import enrich, reports
from basketlens.operators.dedupe import latest_per_key
from basketlens.plans import inputs
from basketlens.plans.inputs import DEFAULT_AS_OF
from basketlens.schemas import CUSTOMER_WEEKLY_COLUMNS


def _report_parts(spark: SparkSession, tables_dir: str, as_of, transactions: DataFrame | None = None):
    customers = enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    offer_weeks = enrich.offer_weeks_per_customer_from_offers(
        inputs.offers(spark, tables_dir), inputs.weeks(spark, tables_dir)
    )
    tx = transactions if transactions is not None else inputs.transactions(spark, tables_dir)
    purchases = reports.purchases_per_customer_week(enrich.enrich_transactions(tx))
    return purchases, offer_weeks, reports.customers_per_band(customers)


def customer_weekly_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 1: weekly spend, offers received and redeemed, and visits per customer."""
    return reports.customer_weekly_from_parts(*_report_parts(spark, tables_dir, as_of))


def overall_weekly_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 2: report 1 summed per week number."""
    return reports.overall_weekly_status(customer_weekly_status(spark, tables_dir, as_of))


def weekday_counts_by_age_group(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchase counts per weekday and age band for known customers."""
    customers = enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    tx = enrich.enrich_transactions(inputs.transactions(spark, tables_dir))
    return reports.weekday_counts(tx, customers)


def busiest_weekday_by_age_group(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 3: per age band, the weekday or weekdays with the most purchases."""
    return reports.busiest_weekday(weekday_counts_by_age_group(spark, tables_dir, as_of))


def expand_offer_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer row once per listed week between its begin and end weeks."""
    return enrich.expand_offer_weeks(inputs.offers(spark, tables_dir), inputs.weeks(spark, tables_dir))


def enrich_customers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer row with age and age band; fails on an invalid birth date."""
    return enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase row with its Sunday-start week number and weekday name."""
    return enrich.enrich_transactions(inputs.transactions(spark, tables_dir))


def band_transactions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchases of known customers with the buyer's age band."""
    customers = enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    tx = enrich.enrich_transactions(inputs.transactions(spark, tables_dir))
    return enrich.band_transactions(tx, customers)


def read_week_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered week list with ``number`` read as an integer ``week_number``."""
    return inputs.weeks(spark, tables_dir)


def preview_customer_weekly_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First 20 rows of report 1 in report order, with their position."""
    return reports.preview_rows(
        customer_weekly_status(spark, tables_dir, as_of), reports.customer_weekly_order(), 20
    )


def preview_overall_weekly_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First 20 rows of report 2 by week number, with their position."""
    return reports.preview_rows(
        overall_weekly_status(spark, tables_dir, as_of),
        [F.col("sales_week_number")],
        20,
    )


def customer_weekly_status_single_count(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Report 1 where each purchase counts once and offers received are counted per customer week."""
    purchases, offer_weeks, customers = _report_parts(spark, tables_dir, as_of)
    p, o, c = purchases.alias("p"), offer_weeks.alias("o"), customers.alias("c")
    joined = p.join(
        o,
        (F.col("p.week") == F.col("o.week_number")) & (F.col("p.customer_id") == F.col("o.cust_id")),
        "left",
    ).join(c, F.col("p.customer_id") == F.col("c.cust_id"), "left")
    copies = F.coalesce(F.col("c.copies"), F.lit(1))
    return joined.select(
        F.col("p.week").cast("int").alias("sales_week_number"),
        F.col("p.customer_id").alias("customer_id"),
        F.col("c.age").cast("int").alias("age"),
        F.col("c.age_group").alias("age_group"),
        (F.col("p.s") * copies).cast("double").alias("sales_sum"),
        (F.coalesce(F.col("o.received"), F.lit(0)) * copies).cast("bigint").alias("offer_received_count"),
        (F.col("p.r") * copies).cast("bigint").alias("offer_redeemed_count"),
        (F.col("p.v") * copies).cast("bigint").alias("no_of_visit"),
    )


def year_aware_customer_weekly_status(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Report 1 keyed by each week's Sunday, so years stay apart and offers over New Year still count.

    An offer with readable dates and begin <= end is live in every week from
    the week of its begin date to the week of its end date; the weeks are
    generated per offer in seven-day steps, within the span of the purchases.
    """
    offers = inputs.offers(spark, tables_dir).where(F.col("cust_id").isNotNull())
    days = inputs.transactions(spark, tables_dir).select(read_date("date").alias("day"))
    live = enrich.live_purchase_weeks(offers, read_date("begin_date"), read_date("end_date"), days)
    offer_weeks = (
        live.select("cust_id", "offer_id", F.explode("live_weeks").alias("week_start"))
        .groupBy("week_start", "cust_id")
        .agg(F.count(F.lit(1)).alias("live_rows"), F.count("offer_id").alias("received"))
        .withColumnRenamed("week_start", "week_number")
    )
    purchases = reports.purchases_per_customer_week(
        inputs.transactions(spark, tables_dir), week_start(read_date("date"))
    )
    customers = reports.customers_per_band(
        enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    )
    report = reports.customer_weekly_from_parts(purchases, offer_weeks, customers)
    return report.withColumnRenamed("sales_week_number", "week_start")


def reconcile_customer_weekly_status(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, rel_tol: float = 1e-9
) -> DataFrame:
    """Rows of report 1 on raw purchases that report 1 on deduplicated purchases does not have.

    Rows match when every column is equal (NULL equal to NULL) and the sales
    sums agree within ``rel_tol``.  Both reports are unique on their key, so
    the comparison is one anti-join on the key rather than a full-row set
    difference.
    """
    purchases, offer_weeks, customers = _report_parts(spark, tables_dir, as_of)
    raw = reports.customer_weekly_from_parts(purchases, offer_weeks, customers)
    current = latest_per_key(inputs.purchases(spark, tables_dir), ["transaction_id"], "received_at")
    deduped_purchases = reports.purchases_per_customer_week(
        enrich.enrich_transactions(current.select(*inputs.TRANSACTION_COLUMNS))
    )
    deduped = reports.customer_weekly_from_parts(deduped_purchases, offer_weeks, customers)
    a, b = raw.alias("a"), deduped.alias("b")
    same = None
    for col in CUSTOMER_WEEKLY_COLUMNS:
        if col == "sales_sum":
            continue
        cond = F.col(f"a.{col}").eqNullSafe(F.col(f"b.{col}"))
        same = cond if same is None else same & cond
    sa, sb = F.col("a.sales_sum"), F.col("b.sales_sum")
    close = (sa.isNull() & sb.isNull()) | (
        (F.abs(sa - sb) <= F.lit(rel_tol) * F.greatest(F.abs(sa), F.abs(sb)))
    )
    return a.join(b, same & close, "left_anti").select(*[F.col(f"a.{c}") for c in CUSTOMER_WEEKLY_COLUMNS])


def offer_week_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer row with the week numbers of its begin and end dates."""
    return enrich.offer_week_bounds(inputs.offers(spark, tables_dir))


def join_active_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level join behind report 1: every purchase next to each offer live for its customer that week."""
    tx = enrich.enrich_transactions(inputs.transactions(spark, tables_dir))
    return enrich.join_active_offers(tx, expand_offer_weeks(spark, tables_dir))


def join_demographics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The row-level offer join with each buyer's age and band; report 1 sums exactly these rows.

    Purchases meet their buyers first, as there are far fewer purchases than pairs of a purchase and a live offer.
    """
    customers = enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    tx = enrich.enrich_transactions(inputs.transactions(spark, tables_dir))
    with_buyer = enrich.join_demographics(tx, customers)
    return enrich.join_active_offers(with_buyer, expand_offer_weeks(spark, tables_dir), keep=("age", "age_group"))


def peak_weekday_count(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per age band, the purchase count of its busiest weekday."""
    return reports.peak_weekday_count(weekday_counts_by_age_group(spark, tables_dir, as_of))


def sort_customer_weekly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 1 in full report order."""
    return reports.sort_customer_weekly(customer_weekly_status(spark, tables_dir, as_of))


def sort_overall_weekly(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 2 in report order."""
    return reports.sort_overall_weekly(overall_weekly_status(spark, tables_dir, as_of))
