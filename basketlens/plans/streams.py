"""Streaming jobs run over the delivered tables until they have caught up.

Each job streams ``purchases.parquet`` (or what it names) from the tables folder, with its
checkpoint and result tables in a new folder under the session's shared
folder, and returns the result once the stream has processed every record
present.  Pointing the same job at a folder that receives new files, with a
processing-time trigger, keeps the result current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import enrich, reports
from basketlens.plans import inputs
from basketlens.plans.inputs import DEFAULT_AS_OF
from basketlens.session import new_output_dir
from basketlens.sources.tables import read_table
from basketlens.streaming import cards, conversions
from basketlens.streaming import purchases as S
from basketlens.streaming.sinks import run_until_caught_up
from basketlens.streaming.sources import parquet_stream


def _stream(spark: SparkSession, tables_dir: str, table: str = "purchases", **limits) -> DataFrame:
    schema = read_table(spark, tables_dir, table).schema
    return parquet_stream(spark, os.path.join(tables_dir, f"{table}.parquet"), schema, **limits)


def _run(spark, tables_dir, name, start, folder=None):
    running = start(spark, _stream(spark, tables_dir), folder or new_output_dir(spark, name))
    run_until_caught_up(running.query)
    return running


def stream_purchases_to_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The current record per transaction id, kept by a stream of purchase records."""
    return _run(spark, tables_dir, "stream_purchases", S.start_purchase_table, folder).table.current()


def _weekly_reports(spark: SparkSession, tables_dir: str, folder: str | None, as_of) -> S.RunningReports:
    customers = reports.customers_per_band(enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of))
    offers = enrich.offer_weeks_per_customer_from_offers(inputs.offers(spark, tables_dir), inputs.weeks(spark, tables_dir))
    running = S.start_weekly_reports(
        spark, _stream(spark, tables_dir), folder or new_output_dir(spark, "stream_weekly_reports"), offers, customers
    )
    run_until_caught_up(running.query)
    running.release()
    return running


def stream_customer_weekly_status(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 1 kept up to date from the purchase stream, as a table each micro-batch updates."""
    return _weekly_reports(spark, tables_dir, folder, as_of).report1()


def stream_overall_weekly_status(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 2 kept up to date from the purchase stream, as a table each micro-batch updates."""
    return _weekly_reports(spark, tables_dir, folder, as_of).report2()


def stream_busiest_weekday(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report 3 kept up to date from the purchase stream, as a table each micro-batch rewrites."""
    customers = enrich.enrich_customers(inputs.customers(spark, tables_dir), as_of)
    running = S.start_busiest_weekday_report(
        spark, _stream(spark, tables_dir), folder or new_output_dir(spark, "stream_busiest_weekday"), customers
    )
    run_until_caught_up(running.query)
    running.release()
    return running.report3()


def stream_daily_store_sales_on_time(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily store sales from records that arrive within two days after their purchase day ends."""
    running = _run(spark, tables_dir, "stream_store_sales", S.start_daily_store_sales, folder)
    return S.daily_store_sales_view(running.table)


def stream_late_purchase_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Records per arrival day and lateness bucket."""
    return _run(spark, tables_dir, "stream_lateness", S.start_lateness_counts, folder).state()


def stream_customer_shopping_streaks(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Runs of purchase days at most three days apart, per customer."""
    running = _run(spark, tables_dir, "stream_streaks", S.start_customer_days, folder)
    return S.shopping_streaks(running.state())


def stream_offer_redemptions_daily(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Daily redemptions, distinct customers and sales per offer."""
    running = _run(spark, tables_dir, "stream_redemptions", S.start_offer_redemptions, folder)
    return S.offer_redemptions_view(running.state())


def stream_weekly_active_customers(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct buying customers per week start, exact."""
    running = _run(spark, tables_dir, "stream_weekly_buyers", S.start_weekly_buyers, folder)
    return S.weekly_active_view(running.state())


def stream_card_misuse_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Receipts of cards that were used in another store within the hour before."""
    # The files of a finished table need not follow the time of sale, and receipts that come much too late don't count:
    # all that is there now has to be one micro-batch.
    receipts = _stream(spark, tables_dir, "receipts", max_bytes_per_trigger=None)
    running = cards.start_card_alerts(spark, receipts, folder or new_output_dir(spark, "stream_card_alerts"))
    run_until_caught_up(running.query)
    return running.state()


def stream_offer_conversions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Sent offers their recipients used: when first, how soon and how often."""
    running = conversions.start_offer_uses(
        spark,
        _stream(spark, tables_dir, "offer_sends"),
        _stream(spark, tables_dir),
        folder or new_output_dir(spark, "stream_offer_conversions"),
    )
    run_until_caught_up(running.query)
    return conversions.conversions(running.state())
