"""Jobs that keep tables current as deliveries repeat, correct or arrive late.

* ``dedupe_purchases``: one current record per transaction id.
* ``upsert_customer_master``: customer deliveries merged into a master table.
* ``customer_master_history``: every delivered version with its validity period.
* ``incremental_purchase_load``: daily arrival batches merged into a purchase
  table, resumable after a stop without double counting.
* ``write_customer_weekly_partitioned``: report 1 as a table partitioned by
  week number, where a rerun replaces whole week partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.dedupe import latest_per_key, record_history
from basketlens.plans import inputs
from basketlens.plans.inputs import DEFAULT_AS_OF
from basketlens.plans.reports import customer_weekly_status
from basketlens.session import new_output_dir
from basketlens.sources.keyed_table import KeyedTable
from basketlens.sources.tables import write_table

_DAY = "_arrival_day"


def dedupe_purchases(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per transaction id, the latest received; written as the deduplicated purchase table."""
    out = output_dir or new_output_dir(spark, "purchases_deduped")
    current = latest_per_key(inputs.purchases(spark, tables_dir), ["transaction_id"], "received_at")
    return write_table(current, out)


def customer_master(spark: SparkSession, path: str, schema) -> KeyedTable:
    """The customer master at ``path``: one current record per ``cust_id``, the latest delivery winning."""
    return KeyedTable(spark, path, ["cust_id"], "delivered_at", schema)


def upsert_customer_master(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the customer deliveries into the customer master and return the master.

    Every delivered row is merged: one newer than the stored record replaces
    it, an older or repeated one changes nothing, and the master does not
    depend on the order of deliveries.
    """
    deliveries = inputs.shoppers(spark, tables_dir)
    master = customer_master(spark, output_dir or new_output_dir(spark, "customer_master"), deliveries.schema)
    merge_delivery(master, deliveries)
    return master.current()


def customer_master_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """History table of customer records: each delivered version with the period it was current.

    Deliveries are merged into a table of versions keyed by
    (cust_id, delivered_at), so a repeated delivery adds nothing.  The history
    is then derived from all versions: a new version closes the one before it
    (its ``valid_to``) and becomes the current one.  The history is written
    as a table under ``output_dir``.
    """
    out = output_dir or new_output_dir(spark, "customer_history")
    deliveries = inputs.shoppers(spark, tables_dir).select("cust_id", "delivered_at", "cust_name", "cust_dob", "gender")
    versions = KeyedTable(spark, os.path.join(out, "versions"), ["cust_id", "delivered_at"], "delivered_at",
                          deliveries.schema)
    merge_delivery(versions, deliveries)
    history = record_history(versions.current(), "cust_id", "delivered_at")
    return write_table(history, os.path.join(out, "history"))


def merge_delivery(table: KeyedTable, rows: DataFrame, compact_after: int | None = 30) -> None:
    """Merge every row of a delivery into ``table`` as one step, whatever the dates of its rows.

    The newest row per key wins, so a repeated row changes nothing and the order of deliveries doesn't matter.
    """
    table.write(latest_per_key(rows, table.keys, table.order_col), table.next_tag())
    table.compact_if_needed(compact_after)


def load_purchase_days(
    spark: SparkSession, purchases: DataFrame, table_path: str, compact_after: int | None = 30, days_at_once: int = 366
) -> KeyedTable:
    """Merge purchases into the purchase table at ``table_path``, by arrival day in ascending order.

    The table is keyed by transaction id; a new id is inserted and a stored one is replaced only by a later arrival.
    Up to ``days_at_once`` days are written as one step, which is in the table once its write has committed.  Only then
    are the days recorded, each with a fingerprint of its rows, in the table ``days`` beside the steps.  A restart
    goes on with the first day not recorded.  A day that was merged but not recorded, or now has other rows than
    before, is merged again, which changes nothing but what is new.
    """
    table = KeyedTable(spark, table_path, ["transaction_id"], "received_at", purchases.schema)
    log, log_schema = os.path.join(table.path, "days"), f"{_DAY} string, n_rows long, content long"
    dated = purchases.withColumn(_DAY, F.date_format("received_at", "yyyy-MM-dd"))
    days = dated.where(f"{_DAY} is not null").groupBy(_DAY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.bit_xor(F.xxhash64(*purchases.columns)).alias("content")
    )
    if table.exists("days"):
        days = days.join(spark.read.schema(log_schema).parquet(log), days.columns, "left_anti")
    pending = sorted(days.collect())  # one row per calendar day
    for at in range(0, len(pending), days_at_once):
        some = pending[at : at + days_at_once]
        rows = dated.where(F.col(_DAY).isin([day[0] for day in some]))
        table.write(latest_per_key(rows.drop(_DAY), table.keys, table.order_col), table.next_tag())
        spark.createDataFrame(some, log_schema).coalesce(1).write.mode("append").parquet(log)
    table.compact_if_needed(compact_after)
    return table


def incremental_purchase_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load purchases in daily arrival batches into a purchase table keyed by transaction id."""
    table_path = output_dir or new_output_dir(spark, "purchases_incremental")
    return load_purchase_days(spark, inputs.purchases(spark, tables_dir), table_path).current()


def write_customer_weekly_partitioned(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Report 1 written partitioned by week number; a rerun replaces the weeks it produces."""
    out = output_dir or new_output_dir(spark, "customer_weekly_by_week")
    report = customer_weekly_status(spark, tables_dir, as_of)
    return write_table(report, os.path.join(out, "customer_weekly_status"), partition_by=["sales_week_number"])
