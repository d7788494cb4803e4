"""Jobs over the delivered CSV feeds: loading, quarantine, acceptance and the whole report job.

The feeds arrive as headerless CSV files.  Here they are read from
``feed_lines`` (one row per delivered line with its file name and line
number); ``basketlens.sources.feeds`` reads the same feeds straight from text
files with identical rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import read_birth_date
from basketlens.operators import enrich, quality, reports
from basketlens.operators.dedupe import latest_per_key
from basketlens.plans import inputs
from basketlens.plans.inputs import DEFAULT_AS_OF
from basketlens.schemas import CUSTOMER_COLUMNS, OFFER_COLUMNS, TRANSACTION_COLUMNS
from basketlens.session import new_output_dir
from basketlens.sources.feeds import parse_feed, read_customers_csv, read_offers_csv, read_transactions_csv
from basketlens.sources.tables import write_table
from basketlens.sources.weeks import read_week_list_csv

_KEEP = ("file_name", "line_no")


def _feed(spark: SparkSession, tables_dir: str, feed: str, keep=_KEEP) -> DataFrame:
    lines = inputs.feed_lines(spark, tables_dir).where(F.col("feed") == feed)
    return parse_feed(lines, feed, keep=keep)


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer feed read as headerless four-column CSV, malformed lines dropped."""
    return _feed(spark, tables_dir, "customers", keep=())


def read_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer feed read as headerless five-column CSV, malformed lines dropped."""
    return _feed(spark, tables_dir, "offers", keep=())


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase feed read as headerless seven-column CSV, malformed lines dropped."""
    return _feed(spark, tables_dir, "transactions", keep=())


def load_customer_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Well-formed customer lines as a customer table, written and returned."""
    out = output_dir or new_output_dir(spark, "customers")
    return write_table(_feed(spark, tables_dir, "customers"), out)


def load_offer_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Well-formed offer lines as an offer table, written and returned."""
    out = output_dir or new_output_dir(spark, "offers")
    return write_table(_feed(spark, tables_dir, "offers"), out)


def load_transaction_feed(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Well-formed purchase lines as a purchase table, written and returned."""
    out = output_dir or new_output_dir(spark, "transactions")
    return write_table(_feed(spark, tables_dir, "transactions"), out)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every delivered line the readers drop, with the reason, written to a quarantine table."""
    out = output_dir or new_output_dir(spark, "malformed_lines")
    return write_table(quality.malformed_lines(inputs.feed_lines(spark, tables_dir)), out)


def validate_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed customer lines whose birth date would stop the reports."""
    return quality.invalid_birth_dates(inputs.feed_lines(spark, tables_dir))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, lines kept and dropped, to accept or reject a delivery."""
    return quality.feed_file_summary(inputs.feed_lines(spark, tables_dir))


def write_reports(
    customers: DataFrame,
    offers: DataFrame,
    transactions: DataFrame,
    weeks: DataFrame,
    output_dir: str,
    as_of=DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """Build reports 1 to 3 from raw inputs and write each as a table under ``output_dir``.

    Report 2 is computed from the written report 1, so report 1's joins run
    once.  Any invalid birth date fails the job before a table is committed.
    Returns the written tables by name.
    """
    enriched_customers = enrich.enrich_customers(customers, as_of)
    enriched_tx = enrich.enrich_transactions(transactions)
    report1 = reports.customer_weekly_from_parts(
        reports.purchases_per_customer_week(enriched_tx),
        enrich.offer_weeks_per_customer_from_offers(offers, weeks),
        reports.customers_per_band(enriched_customers),
    )
    written = {"customer_weekly_status": write_table(report1, os.path.join(output_dir, "customer_weekly_status"))}
    written["overall_weekly_status"] = write_table(
        reports.overall_weekly_status(written["customer_weekly_status"]),
        os.path.join(output_dir, "overall_weekly_status"),
    )
    written["busiest_weekday"] = write_table(
        reports.busiest_weekday(reports.weekday_counts(enriched_tx, enriched_customers)),
        os.path.join(output_dir, "busiest_weekday"),
    )
    return written


def _load_feeds(customers: DataFrame, offers: DataFrame, transactions: DataFrame, output_dir: str):
    """Write the parsed feeds as tables under ``output_dir/feeds`` and continue from the written tables.

    Every line is split once; the reports then read typed tables instead of
    re-parsing the delivered text for each report.
    """
    folder = os.path.join(output_dir, "feeds")
    return (
        write_table(customers, os.path.join(folder, "customers")),
        write_table(offers, os.path.join(folder, "offers")),
        write_table(transactions, os.path.join(folder, "transactions")),
    )


def _require_birth_dates(customers: DataFrame) -> None:
    """Stop before anything is written if any customer row, with or without an id, has no valid birth date."""
    bad = customers.where(read_birth_date("cust_dob").isNull()).select("cust_dob").first()
    if bad is not None:
        raise ValueError(f"invalid birth date: {'NULL' if bad.cust_dob is None else bad.cust_dob}")


def reports_from_csv_files(
    spark: SparkSession,
    customers_path: str,
    offers_path: str,
    transactions_path: str,
    weeks_path: str,
    output_dir: str,
    as_of=None,
) -> dict[str, DataFrame]:
    """The whole job on delivered files: three headerless CSV feeds and the week list with its header.

    Ages are those in the year of ``as_of``, today by default.
    """
    delivered = read_customers_csv(spark, customers_path)
    _require_birth_dates(delivered)
    customers, offers, transactions = _load_feeds(
        delivered,
        read_offers_csv(spark, offers_path),
        read_transactions_csv(spark, transactions_path),
        output_dir,
    )
    return write_reports(customers, offers, transactions, read_week_list_csv(spark, weeks_path), output_dir, as_of)


def csv_to_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole job on the delivered lines: reports 1 to 3 written as tables; returns report 2.

    Header lines of the customer feed are data, so a delivery with one fails
    the job, as does any other invalid birth date.
    """
    out = output_dir or new_output_dir(spark, "reports")
    delivered = _feed(spark, tables_dir, "customers", keep=())
    _require_birth_dates(delivered)
    customers, offers, transactions = _load_feeds(
        delivered,
        _feed(spark, tables_dir, "offers", keep=()),
        _feed(spark, tables_dir, "transactions", keep=()),
        out,
    )
    written = write_reports(customers, offers, transactions, inputs.weeks(spark, tables_dir), out, as_of)
    return written["overall_weekly_status"]


def csv_to_reports_quarantined(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The whole job, with customer lines whose birth date is invalid set aside instead of failing.

    Rejected lines are written with their file name and line number; their
    purchases then count as an unknown customer's.  Returns report 2.
    """
    out = output_dir or new_output_dir(spark, "reports_quarantined")
    customers, offers, transactions = _load_feeds(
        _feed(spark, tables_dir, "customers"),
        _feed(spark, tables_dir, "offers", keep=()),
        _feed(spark, tables_dir, "transactions", keep=()),
        out,
    )
    valid = read_birth_date("cust_dob").isNotNull()
    write_table(customers.where(~valid), os.path.join(out, "rejected_customer_lines"))
    written = write_reports(
        customers.where(valid).drop(*_KEEP), offers, transactions, inputs.weeks(spark, tables_dir), out, as_of
    )
    return written["overall_weekly_status"]


def _merge_lines(stored: DataFrame, stored_at: str, lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One record per id, the first of ``columns``: the last delivered line, else the newest stored record."""
    position = "struct<delivered: boolean, at: timestamp_ntz, file_name: string, line_no: bigint, line_id: bigint>"
    none = F.lit(None)
    old = F.struct(F.lit(False), F.col(stored_at), none, none, none).cast(position).alias("position")
    new = F.struct(F.lit(True), none, "file_name", "line_no", "line_id").cast(position).alias("position")
    records = stored.select(*columns, old).unionByName(lines.select(*columns, new))
    return latest_per_key(records, [columns[0]], "position").select(*columns)


def merge_delivery_and_report(
    lines: DataFrame,
    shoppers: DataFrame,
    offers: DataFrame,
    purchases: DataFrame,
    weeks: DataFrame,
    output_dir: str,
    as_of=None,
) -> dict[str, DataFrame]:
    """Merge a night's delivered lines into the stored tables and rebuild reports 1 to 3 from them.

    A delivered line replaces the stored record with its id; the last line by file name and line number wins, so
    delivering a file again changes nothing.  Customers without an id or a valid birth date and purchase lines without
    an id are rejected; rejected lines are written with the reason.  Merged tables, rejected lines and reports are
    written under ``output_dir``.  Ages are those in the year of ``as_of``, today by default.
    """
    keep = ("line_id", "feed", *_KEEP)
    customer_lines, offer_lines, purchase_lines = (
        parse_feed(lines.where(F.col("feed") == feed), feed, keep=keep) for feed in ("customers", "offers", "transactions")
    )
    no_id, valid_birth_date = F.lit("no_id"), read_birth_date("cust_dob").isNotNull()
    accepted = F.col("cust_id").isNotNull() & valid_birth_date
    rejected = [
        quality.malformed_lines(lines).select(*keep, "reason"),
        customer_lines.where(~accepted).select(
            *keep, F.when(F.col("cust_id").isNull(), no_id).otherwise("invalid_birth_date").alias("reason")
        ),
        purchase_lines.where("transaction_id is null").select(*keep, no_id.alias("reason")),
    ]
    write_table(rejected[0].union(rejected[1]).union(rejected[2]), os.path.join(output_dir, "rejected_lines"))

    customers = _merge_lines(shoppers.where(accepted), "delivered_at", customer_lines.where(accepted), CUSTOMER_COLUMNS)
    transactions = _merge_lines(
        purchases, "received_at", purchase_lines.where("transaction_id is not null"), TRANSACTION_COLUMNS
    )
    offers = offers.select(*OFFER_COLUMNS).union(offer_lines.select(*OFFER_COLUMNS)).distinct()
    return write_reports(
        write_table(customers, os.path.join(output_dir, "customers")),
        write_table(offers, os.path.join(output_dir, "offers")),
        write_table(transactions, os.path.join(output_dir, "transactions")),
        weeks,
        output_dir,
        as_of,
    )


def nightly_delivery_to_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The nightly run: delivered lines merged into the tables, reports 1 to 3 rebuilt; returns report 1."""
    written = merge_delivery_and_report(
        inputs.feed_lines(spark, tables_dir),
        inputs.shoppers(spark, tables_dir),
        inputs.offers(spark, tables_dir),
        inputs.purchases(spark, tables_dir),
        inputs.weeks(spark, tables_dir),
        output_dir or new_output_dir(spark, "nightly"),
        as_of,
    )
    return written["customer_weekly_status"]
