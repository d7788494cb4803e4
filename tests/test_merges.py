"""Merges of repeated, corrected and late deliveries: idempotence, order independence and resumption."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketlens.operators.dedupe import latest_per_key, merge_latest, record_history
from basketlens.plans import merges


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _latest_in_pandas(pdf, key, ts):
    return pdf.sort_values(ts).drop_duplicates(key, keep="last")


def test_latest_per_key_matches_pandas(spark, odd_tables):
    purchases = spark.read.parquet(f"{odd_tables}/purchases.parquet")
    got = latest_per_key(purchases, ["transaction_id"], "received_at").toPandas()
    expected = _latest_in_pandas(purchases.toPandas(), "transaction_id", "received_at")
    key = lambda df: df.sort_values("transaction_id").reset_index(drop=True).astype(str)
    pd.testing.assert_frame_equal(key(got[expected.columns]), key(expected))


def test_merge_is_order_independent_and_idempotent(spark, odd_tables):
    shoppers = spark.read.parquet(f"{odd_tables}/shoppers.parquet")
    early = shoppers.where(F.col("delivered_at") < F.lit(dt.datetime(2021, 1, 1)))
    late = shoppers.where(F.col("delivered_at") >= F.lit(dt.datetime(2021, 1, 1)))
    forward = merge_latest(merge_latest(None, early, ["cust_id"], "delivered_at"), late, ["cust_id"], "delivered_at")
    backward = merge_latest(merge_latest(None, late, ["cust_id"], "delivered_at"), early, ["cust_id"], "delivered_at")
    again = merge_latest(forward, late, ["cust_id"], "delivered_at")
    assert _rows(forward) == _rows(backward) == _rows(again)
    assert forward.count() == shoppers.select("cust_id").distinct().count()


def test_upsert_job_rerun_changes_nothing(spark, small_tables, tmp_path):
    folder = str(tmp_path / "master")
    first = _rows(merges.upsert_customer_master(spark, small_tables, folder))
    second = _rows(merges.upsert_customer_master(spark, small_tables, folder))
    assert first == second


@pytest.mark.parametrize("stop_at", range(8))
def test_incremental_load_resumes_after_a_stop(spark, tmp_path, monkeypatch, stop_at):
    """Stopped before or after each write of a step or of its days, the load goes on to the same table."""
    purchases = _purchases(spark, [("1", "5.00", 1, 9), ("2", "7.00", 2, 9), ("1", "6.00", 3, 9), ("3", "1.00", 3, 9)])
    path, writes = str(tmp_path / "resumed"), []
    parquet = DataFrameWriter.parquet

    def stopping(self, *args, **options):
        writes.append(args)
        if len(writes) == stop_at // 2 + 1 and stop_at % 2 == 0:
            raise KeyboardInterrupt
        parquet(self, *args, **options)
        if len(writes) == stop_at // 2 + 1:
            raise KeyboardInterrupt

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(KeyboardInterrupt):
        merges.load_purchase_days(spark, purchases, path, days_at_once=2)
    monkeypatch.undo()
    tags = merges.load_purchase_days(spark, purchases, path, days_at_once=2).committed_tags()
    again = merges.load_purchase_days(spark, purchases, path, days_at_once=2)
    assert again.committed_tags() == tags  # nothing was left to load
    assert _rows(again.current().select("transaction_id", "sales")) == [("1", "6.00"), ("2", "7.00"), ("3", "1.00")]


def _purchases(spark, rows):
    return spark.createDataFrame(
        [(i, amount, dt.datetime(2021, 3, day, hour)) for i, amount, day, hour in rows],
        "transaction_id string, sales string, received_at timestamp_ntz",
    )


def test_second_purchase_delivery_may_hold_same_day_older_and_corrected_rows(spark, tmp_path):
    first = _purchases(spark, [("1", "5.00", 2, 9), ("2", "7.00", 3, 9)])
    second = _purchases(spark, [("3", "1.00", 3, 18), ("4", "2.00", 1, 9), ("1", "5.50", 3, 10), ("2", "9.00", 2, 8)])
    for compact_after in (30, 1):
        path = str(tmp_path / f"purchases{compact_after}")
        merges.load_purchase_days(spark, first, path, compact_after)
        got = merges.load_purchase_days(spark, second, path, compact_after).current()
        assert _rows(got) == _rows(latest_per_key(first.union(second), ["transaction_id"], "received_at"))
        assert got.count() == 4


def test_second_customer_delivery_may_hold_same_day_older_and_corrected_rows(spark, tmp_path):
    def deliver(name, rows):
        table = spark.createDataFrame(
            [(i, f"name {i}", dob, "F", dt.datetime(2021, 3, day, hour)) for i, dob, day, hour in rows],
            "cust_id string, cust_name string, cust_dob string, gender string, delivered_at timestamp_ntz",
        )
        table.write.parquet(str(tmp_path / name / "shoppers.parquet"))
        return table

    first = deliver("first", [("1", "1990-01-01", 2, 9), ("2", "1991-01-01", 3, 9)])
    second = deliver("second", [("3", "1992-01-01", 3, 18), ("4", "1993-01-01", 1, 9), ("1", "1990-02-01", 3, 9)])
    first.union(second).write.parquet(str(tmp_path / "both" / "shoppers.parquet"))
    for job in (merges.upsert_customer_master, merges.customer_master_history):
        out = str(tmp_path / job.__name__)
        job(spark, str(tmp_path / "first"), out)
        again = _rows(job(spark, str(tmp_path / "second"), out))
        assert again == _rows(job(spark, str(tmp_path / "both"), out + "_at_once"))


def test_partitioned_report_rerun_replaces_partitions(spark, small_tables, tmp_path):
    folder = str(tmp_path / "weekly")
    first = _rows(merges.write_customer_weekly_partitioned(spark, small_tables, folder))
    second = _rows(merges.write_customer_weekly_partitioned(spark, small_tables, folder))
    assert first == second
    assert os.path.isdir(os.path.join(folder, "customer_weekly_status", "sales_week_number=7"))


def test_history_chains_versions(spark, odd_tables):
    shoppers = spark.read.parquet(f"{odd_tables}/shoppers.parquet")
    history = record_history(shoppers, "cust_id", "delivered_at").toPandas()
    for _, group in history.groupby("cust_id"):
        group = group.sort_values("valid_from")
        assert group["is_current"].sum() == 1 and bool(group["is_current"].iloc[-1])
        assert list(group["valid_to"].iloc[:-1]) == list(group["valid_from"].iloc[1:])
    assert len(history) == shoppers.select("cust_id", "delivered_at").distinct().count()


def test_additive_table_compaction_does_not_double_count(spark, tmp_path):
    from basketlens.sources.keyed_table import KeyedTable

    schema = spark.createDataFrame([], "k string, n bigint, step bigint").schema

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"), F.max("step").alias("step"))

    table = KeyedTable(spark, str(tmp_path / "sum"), ["k"], "step", schema, combine=total)
    for step in range(5):
        table.write(spark.createDataFrame([("a", 1, step), ("b", step, step)], schema), f"{step:04d}")
        if step == 2:
            assert table.compact() == "0002"
    # Replaying a step that the base already holds changes nothing.
    table.write(spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], schema), "0001")
    assert _rows(table.current()) == [("a", 5, 4), ("b", 10, 4)]
    table.compact()
    assert table.steps_since_base() == 0
    assert _rows(table.current()) == [("a", 5, 4), ("b", 10, 4)]
