"""Sent offers matched to the purchases that use them, as both stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import read_date
from basketlens.sources.keyed_table import KeyedTable
from basketlens.streaming.purchases import RunningStream
from basketlens.streaming.sinks import BATCH_COL, start_into_table, with_batch_column

SEND = ["offer_id", "cust_id", "begin_day", "end_day"]


def start_offer_uses(
    spark: SparkSession, sends: DataFrame, purchases: DataFrame, folder: str, processing_time: str | None = None
) -> RunningStream:
    """Keep a table of the purchases that use a sent offer: the send, ``used`` (the day) and ``transaction_id``.

    Spark's state holds both sides, so either may come first and however late.  It grows with the sends and with the
    purchases that name an offer; nothing else is kept.
    """
    begin, end = read_date("begin_date"), read_date("end_date")
    sent = sends.select("offer_id", "cust_id", begin.alias("begin_day"), end.alias("end_day"))
    sent = sent.where("cust_id is not null and begin_day <= end_day")
    used = purchases.select(F.col("offer_id").alias("of"), "customer_id", read_date("date").alias("used"), "transaction_id")
    used = used.where("of is not null and customer_id is not null and used is not null")
    matches = sent.join(used, F.expr("offer_id = of and cust_id = customer_id and used between begin_day and end_day"))
    matches = matches.select(*SEND, "used", "transaction_id")
    keys = [*SEND, "used", "transaction_id"]
    table = KeyedTable(spark, os.path.join(folder, "table"), keys, BATCH_COL, with_batch_column(matches.schema))
    query = start_into_table(
        matches, table, os.path.join(folder, "checkpoint"), output_mode="append",
        transform=lambda rows: rows.distinct(), processing_time=processing_time,
    )
    return RunningStream(query, table)


def conversions(uses: DataFrame) -> DataFrame:
    """Per send that was used: its first day of use, the days until then, and the number of purchases."""
    found = uses.groupBy(*SEND).agg(F.min("used").alias("first_used"), F.countDistinct("transaction_id").alias("uses"))
    return found.select(*SEND, "first_used", F.datediff("first_used", "begin_day").alias("days_to_use"), "uses")
