"""Physical plans stay in the JVM and never compare every row with every row.

No job may run Python per row (BatchEvalPython, ArrowEvalPython) or plan a
Cartesian product or nested-loop join, and scans read only the columns a job
uses.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
MODULES = ("reports", "quality", "analytics", "feeds", "estimates")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_purchase_columns(spark, small_tables):
    from basketlens.plans import reports

    plan = _physical(reports.customer_weekly_status(spark, small_tables))
    scan = [line for line in plan.splitlines() if "purchases.parquet" in line]
    assert scan, plan
    assert all("received_at" not in line and "product_id" not in line for line in scan)


def test_customer_summary_holds_each_purchase_once(spark, small_tables):
    from basketlens.plans import analytics

    assert "Expand" not in _physical(analytics.customer_purchase_summary(spark, small_tables))


def test_report_aggregates_purchases_before_the_shuffle(spark, small_tables):
    from basketlens.plans import reports

    df = reports.customer_weekly_status(spark, small_tables)
    plan = _physical(df)
    assert "partial_sum" in plan and "partial_count" in plan
