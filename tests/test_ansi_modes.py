"""Jobs give the same rows with ANSI SQL mode on and off: every cast of delivered text is a checked try_cast."""

from __future__ import annotations

import pytest

from basketlens.plans import analytics, feeds, quality, reports

JOBS = [
    reports.customer_weekly_status,
    reports.overall_weekly_status,
    reports.busiest_weekday_by_age_group,
    reports.expand_offer_weeks,
    reports.read_week_list,
    feeds.read_transactions,
    quality.quarantine_bad_purchases,
    analytics.weekly_sales_by_store,
    analytics.sales_rollup_by_year_band_gender,
]


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_and_without_ansi(spark, odd_tables, job):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = _rows(job(spark, odd_tables))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = _rows(job(spark, odd_tables))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
