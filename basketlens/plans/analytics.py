"""Analytics jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import analytics as A
from basketlens.operators import enrich, reports
from basketlens.plans import inputs
from basketlens.plans.inputs import DEFAULT_AS_OF


def _current(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.current_customers(inputs.shoppers(spark, tables_dir), as_of)


def offer_redemption_by_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: recipients, redemptions and the share of recipients who used it."""
    return A.offer_redemption_by_offer(inputs.offers(spark, tables_dir), inputs.purchases(spark, tables_dir))


def offer_redemption_rate_by_age_group(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of sent offers used, per age band of the recipient."""
    return A.offer_redemption_rate_by_age_group(
        inputs.offers(spark, tables_dir), inputs.purchases(spark, tables_dir), _current(spark, tables_dir, as_of)
    )


def weekly_sales_by_age_group(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales, purchases and buyers per calendar week and age band."""
    return A.weekly_sales_by_age_group(inputs.purchases(spark, tables_dir), _current(spark, tables_dir, as_of))


def weekly_sales_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, purchases, buyers and returns per calendar week and store."""
    return A.weekly_sales_by_store(inputs.purchases(spark, tables_dir))


def weekly_sales_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, purchases and buyers per calendar week and gender."""
    return A.weekly_sales_by_gender(inputs.purchases(spark, tables_dir), _current(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customer ids with the highest total spend."""
    return A.top_customers_by_spend(inputs.purchases(spark, tables_dir), 100)


def top_products_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of every calendar week."""
    return A.top_products_by_week(inputs.purchases(spark, tables_dir), 10)


def store_busiest_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the weekday or weekdays with the most purchases."""
    return A.store_busiest_weekday(inputs.purchases(spark, tables_dir))


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One purchase profile per customer id."""
    return A.customer_purchase_summary(inputs.purchases(spark, tables_dir))


def age_band_distribution(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current customers per age and age band."""
    return A.age_band_distribution(_current(spark, tables_dir, as_of))


def weekly_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and sales per calendar year and week number."""
    return A.weekly_sales_by_year(inputs.purchases(spark, tables_dir))


def customer_weekly_spend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly spend per customer against their previous active week."""
    return A.customer_weekly_spend_change(inputs.purchases(spark, tables_dir))


def customer_running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative spend per customer by purchase day."""
    return A.customer_running_spend(inputs.purchases(spark, tables_dir))


def customer_spend_rank_by_age_group(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current customers ranked by total spend within their age band."""
    return A.customer_spend_rank_by_age_group(inputs.purchases(spark, tables_dir), _current(spark, tables_dir, as_of))


def sales_rollup_by_year_band_gender(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchases and sales by year, band and gender with subtotals and a grand total."""
    return A.sales_rollup_by_year_band_gender(inputs.purchases(spark, tables_dir), _current(spark, tables_dir, as_of))


def weekday_by_age_group_pivot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 3's weekday counts with one column per weekday."""
    customers = enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    tx = enrich.enrich_transactions(inputs.transactions(spark, tables_dir))
    return A.weekday_by_age_group_pivot(reports.weekday_counts(tx, customers))


def cohort_retention_by_first_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of customer cohorts by first purchase week."""
    return A.cohort_retention_by_first_week(inputs.purchases(spark, tables_dir))


def offer_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach of each campaign name."""
    return A.offer_campaign_reach(inputs.offers(spark, tables_dir))


def offer_spend_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer, recipients' weekly spend while it is live against the four weeks before it."""
    return A.offer_spend_uplift(inputs.offers(spark, tables_dir), inputs.purchases(spark, tables_dir))


def customer_lapse_flags(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per age band, current customers who never bought, lapsed (no purchase in the last 13 weeks) or are active."""
    return A.customer_lapse_flags(inputs.purchases(spark, tables_dir), _current(spark, tables_dir, as_of), as_of)


def store_weekly_returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns per calendar week, store and product, with the share of sales returned."""
    return A.store_weekly_returns_by_product(inputs.purchases(spark, tables_dir))


def weekly_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's sales as known one to thirteen weeks after it began, as late records and corrections came in."""
    return A.weekly_sales_restatements(inputs.purchases(spark, tables_dir))
