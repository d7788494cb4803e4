"""Streaming jobs: results after catching up equal the batch results, across stops, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import enrich, reports
from basketlens.operators.dedupe import latest_per_key
from basketlens.plans import reports as report_jobs
from basketlens.sources.keyed_table import KeyedTable
from basketlens.streaming import purchases as S
from basketlens.streaming.sinks import run_until_caught_up
from basketlens.streaming.sources import parquet_stream

CUTS = [dt.datetime(2020, 9, 1), dt.datetime(2021, 9, 1)]


def _rows(df):
    rows = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture()
def purchase_files(spark, small_tables, tmp_path):
    """Purchases split by arrival time into three files, delivered one after another."""
    purchases = spark.read.parquet(f"{small_tables}/purchases.parquet")
    bounds = [None, *CUTS, None]
    parts = []
    for i in range(3):
        part = purchases
        if bounds[i] is not None:
            part = part.where(F.col("received_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("received_at") < F.lit(bounds[i + 1]))
        parts.append(part)
    return purchases, parts, str(tmp_path / "incoming")


def _deliver(parts, folder, upto):
    for i in range(upto):
        target = os.path.join(folder, f"batch-{i}")
        if not os.path.exists(target):
            parts[i].coalesce(1).write.parquet(target)


def _stream(spark, folder, schema):
    return parquet_stream(spark, folder + "/*", schema, max_files_per_trigger=1)


def test_purchase_table_survives_a_restart(spark, purchase_files, tmp_path):
    purchases, parts, incoming = purchase_files
    state = str(tmp_path / "state")
    _deliver(parts, incoming, 2)
    run_until_caught_up(S.start_purchase_table(spark, _stream(spark, incoming, purchases.schema), state).query)
    _deliver(parts, incoming, 3)
    running = S.start_purchase_table(spark, _stream(spark, incoming, purchases.schema), state)
    run_until_caught_up(running.query)
    assert len(running.table.committed_tags()) == 3
    assert _rows(running.table.current()) == _rows(latest_per_key(purchases, ["transaction_id"], "received_at"))


def _static_parts(spark, small_tables):
    customers = reports.customers_per_band(
        enrich.enrich_customers(spark.read.parquet(f"{small_tables}/shoppers.parquet").select(
            "cust_id", "cust_name", "cust_dob", "gender"), "2022-12-31"))
    offers = enrich.offer_weeks_per_customer_from_offers(
        spark.read.parquet(f"{small_tables}/offer_sends.parquet"),
        spark.read.parquet(f"{small_tables}/week_list.parquet").select(F.col("number").alias("week_number")),
    )
    return offers, customers


def test_weekly_reports_survive_a_replayed_batch(spark, purchase_files, small_tables, tmp_path):
    purchases, parts, incoming = purchase_files
    folder = str(tmp_path / "state")
    offers, customers = _static_parts(spark, small_tables)
    _deliver(parts, incoming, 3)
    first = S.start_weekly_reports(spark, _stream(spark, incoming, purchases.schema), folder, offers, customers)
    run_until_caught_up(first.query)
    commits = os.path.join(folder, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Lose the record that the last batch finished, as a crash right after its write would.
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    again = S.start_weekly_reports(spark, _stream(spark, incoming, purchases.schema), folder, offers, customers)
    run_until_caught_up(again.query)

    batch = report_jobs.customer_weekly_status(spark, small_tables)
    assert _rows(again.report1()) == _rows(batch)
    assert _rows(again.report2()) == _rows(reports.overall_weekly_status(batch))


def test_shopping_streaks_ignore_arrival_order(spark):
    days = spark.createDataFrame(
        [("c", dt.date(2020, 1, d), 1, 1.0) for d in (1, 4, 8, 9, 20)]
        + [("k", dt.date(2020, 1, 1), 2, None)],
        "customer_id string, day date, purchases bigint, sales_total double",
    )
    got = _rows(S.shopping_streaks(days))
    assert got == [
        ("c", dt.date(2020, 1, 1), dt.date(2020, 1, 4), 2, 2.0),
        ("c", dt.date(2020, 1, 8), dt.date(2020, 1, 9), 2, 2.0),
        ("c", dt.date(2020, 1, 20), dt.date(2020, 1, 20), 1, 1.0),
        ("k", dt.date(2020, 1, 1), dt.date(2020, 1, 1), 2, None),
    ]


def test_lateness_buckets(spark):
    rows = [
        ("2020-01-01", dt.datetime(2020, 1, 2, 23, 59)),
        ("2020-01-01", dt.datetime(2020, 1, 3, 0, 0)),
        ("2020-01-01", dt.datetime(2019, 12, 30)),
        ("2020-01-01", dt.datetime(2020, 1, 31)),
        ("junk", dt.datetime(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "date string, received_at timestamp_ntz")
    got = [r[0] for r in df.select(S.lateness_bucket()).collect()]
    assert got == ["same_or_next_day", "up_to_week", "same_or_next_day", "later", "undated"]


def test_report_tables_follow_the_stream_across_restarts(spark, purchase_files, small_tables, tmp_path):
    purchases, parts, incoming = purchase_files
    folder = str(tmp_path / "reports")
    offers, customers = _static_parts(spark, small_tables)
    _deliver(parts, incoming, 1)
    first = S.start_weekly_reports(spark, _stream(spark, incoming, purchases.schema), folder, offers, customers,
                                   compact_every=1)
    run_until_caught_up(first.query)
    _deliver(parts, incoming, 3)
    again = S.start_weekly_reports(spark, _stream(spark, incoming, purchases.schema), folder, offers, customers,
                                   compact_every=1)
    run_until_caught_up(again.query)
    assert again.customer_weekly.base_tag() is not None
    batch = report_jobs.customer_weekly_status(spark, small_tables)
    assert _rows(again.report1()) == _rows(batch)
    assert _rows(again.report2()) == _rows(reports.overall_weekly_status(batch))


def test_busiest_weekday_table_follows_the_stream_across_restarts(spark, purchase_files, small_tables, tmp_path):
    purchases, parts, incoming = purchase_files
    folder = str(tmp_path / "busiest")
    customers = enrich.enrich_customers(
        spark.read.parquet(f"{small_tables}/shoppers.parquet").select("cust_id", "cust_name", "cust_dob", "gender"),
        "2022-12-31",
    )
    _deliver(parts, incoming, 2)
    first = S.start_busiest_weekday_report(spark, _stream(spark, incoming, purchases.schema), folder, customers)
    run_until_caught_up(first.query)
    _deliver(parts, incoming, 3)
    again = S.start_busiest_weekday_report(spark, _stream(spark, incoming, purchases.schema), folder, customers)
    run_until_caught_up(again.query)
    again.release()
    assert _rows(again.report3()) == _rows(report_jobs.busiest_weekday_by_age_group(spark, small_tables))


def test_backlog_comes_in_limited_batches_and_leaves_few_folders(spark, purchase_files, small_tables, tmp_path):
    purchases, _, incoming = purchase_files
    purchases.repartition(9).write.parquet(os.path.join(incoming, "backlog"))
    customers = enrich.enrich_customers(
        spark.read.parquet(f"{small_tables}/shoppers.parquet").select("cust_id", "cust_name", "cust_dob", "gender"),
        "2022-12-31",
    )
    stream = parquet_stream(spark, incoming + "/*", purchases.schema, max_bytes_per_trigger=1)
    running = S.start_busiest_weekday_report(spark, stream, str(tmp_path / "busiest"), customers, compact_every=1)
    run_until_caught_up(running.query)
    running.release()
    assert running.weekday_counts.committed_tags()[-1] == f"{8:012d}"
    folders = [name for name in os.listdir(running.weekday_counts.path) if not name.startswith(".")]
    assert len(folders) <= 6
    assert _rows(running.report3()) == _rows(report_jobs.busiest_weekday_by_age_group(spark, small_tables))


def test_table_removes_only_folders_of_its_own_run(spark, tmp_path):
    def table():
        schema = spark.createDataFrame([], "k int, step int").schema
        return KeyedTable(spark, str(tmp_path / "t"), ["k"], "step", schema, sort_by="k")

    earlier, later = table(), table()
    for step in range(8):
        run = earlier if step < 2 else later
        run.write(spark.createDataFrame([(step % 3, step)], "k int, step int"), f"{step:04d}")
        run.compact_if_needed(1)
    assert _rows(later.current()) == [(0, 6), (1, 7), (2, 5)]
    assert {"part-0000", "part-0001", "base-0001"} <= set(os.listdir(later.path))
    assert "part-0002" not in os.listdir(later.path)
