"""Data quality jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import quality
from basketlens.operators.dedupe import latest_per_key
from basketlens.plans import inputs
from basketlens.session import new_output_dir
from basketlens.sources.tables import write_table


def quarantine_bad_purchases(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Purchase records with an unreadable date or amount, written to a quarantine table."""
    out = output_dir or new_output_dir(spark, "bad_purchases")
    return write_table(quality.bad_purchases(inputs.purchases(spark, tables_dir)), out)


def unknown_customer_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per customer id that matches no customer record."""
    return quality.unknown_customer_purchases(inputs.purchases(spark, tables_dir), inputs.shoppers(spark, tables_dir))


def offers_without_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer rows that expand to no weeks, and why."""
    return quality.offers_without_weeks(inputs.offers(spark, tables_dir))


def overlapping_offer_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer weeks with more than one live offer row."""
    return quality.overlapping_offer_weeks(inputs.offers(spark, tables_dir), inputs.weeks(spark, tables_dir))


def redeemed_without_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases redeeming an offer the buyer was not sent for that week."""
    return quality.redeemed_without_receipt(
        inputs.purchases(spark, tables_dir), inputs.offers(spark, tables_dir), inputs.weeks(spark, tables_dir)
    )


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids delivered with conflicting records."""
    return quality.duplicate_customer_ids(inputs.shoppers(spark, tables_dir))


def duplicate_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids received more than once, re-sends versus corrections."""
    return quality.duplicate_transaction_ids(inputs.purchases(spark, tables_dir))


def customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers who never made a purchase."""
    current = latest_per_key(inputs.shoppers(spark, tables_dir), ["cust_id"], "delivered_at")
    return quality.customers_without_purchases(current, inputs.purchases(spark, tables_dir))


def offers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer sends whose recipient bought nothing while the offer was live."""
    return quality.offers_without_purchases(inputs.offers(spark, tables_dir), inputs.purchases(spark, tables_dir))
