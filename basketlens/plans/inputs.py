"""Loading the delivered tables as the report inputs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from basketlens.schemas import CUSTOMER_COLUMNS, OFFER_COLUMNS, TRANSACTION_COLUMNS
from basketlens.sources.tables import read_table
from basketlens.sources.weeks import week_numbers

# Ages are taken as of the last day the delivered purchases cover.
DEFAULT_AS_OF = _dt.date(2022, 12, 31)


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer delivery, repeats included, in the customer schema."""
    return read_table(spark, tables_dir, "shoppers").select(*CUSTOMER_COLUMNS)


def offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_sends").select(*OFFER_COLUMNS)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received purchase record in the delivered seven-column schema."""
    return read_table(spark, tables_dir, "purchases").select(*TRANSACTION_COLUMNS)


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records with their arrival time ``received_at``."""
    return read_table(spark, tables_dir, "purchases")


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer deliveries with their delivery time ``delivered_at``."""
    return read_table(spark, tables_dir, "shoppers")


def weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_numbers(read_table(spark, tables_dir, "week_list"), "week_list")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")
