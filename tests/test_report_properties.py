"""On random small inputs, the pre-aggregated reports equal the reports computed on the row-level joins.

Inputs are made up by the test: repeated and unknown customer ids, NULLs,
unreadable dates and amounts, offers over New Year, and week lists with
missing or repeated weeks.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.operators import enrich, reports
from basketlens.schemas import CUSTOMER_SCHEMA, OFFER_SCHEMA, TRANSACTION_SCHEMA

IDS = st.sampled_from(["1", "2", "3", "02", "99", None])
DATES = st.sampled_from(
    ["2020-02-02", "2020-02-13", "2020-02-15", "2020-2-9", "2020-12-20", "2021-01-09", "2021-02-13",
     "2020-03-07", "junk", "", None]
)
DOBS = st.sampled_from(["1999-12-31", "2000-12-31", "1995-01-01", "1989-6-2", "2001-05-05 00:00:00"])
AMOUNTS = st.sampled_from(["10.50", " 4 ", "-3.25", "abc", None])
OFFERS = st.sampled_from(["A", "B", "C", None])

customers_st = st.lists(st.tuples(IDS.filter(lambda x: x is not None), st.just("n"), DOBS, st.just("F")),
                        min_size=0, max_size=6)
offers_st = st.lists(st.tuples(OFFERS.filter(lambda x: x is not None), st.just("x"), IDS, DATES, DATES),
                     min_size=0, max_size=6)
tx_st = st.lists(st.tuples(st.just("t"), IDS, st.just("p"), st.just("s"), OFFERS, AMOUNTS, DATES),
                 min_size=1, max_size=10)
weeks_st = st.lists(st.sampled_from([2, 6, 7, 10, 52, 53]), min_size=0, max_size=8)


def _rows(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers=customers_st, offers=offers_st, tx=tx_st, weeks=weeks_st)
def test_reports_equal_their_row_level_definition(spark, customers, offers, tx, weeks):
    cust = enrich.enrich_customers(spark.createDataFrame(customers, CUSTOMER_SCHEMA), "2020-06-08")
    offer_rows = spark.createDataFrame(offers, OFFER_SCHEMA)
    week_rows = spark.createDataFrame([(w,) for w in weeks], "week_number int")
    transactions = enrich.enrich_transactions(spark.createDataFrame(tx, TRANSACTION_SCHEMA))
    offer_weeks = enrich.expand_offer_weeks(offer_rows, week_rows)

    fast = reports.customer_weekly_status(cust, offer_weeks, transactions)
    from_offers = reports.customer_weekly_from_parts(
        reports.purchases_per_customer_week(transactions),
        enrich.offer_weeks_per_customer_from_offers(offer_rows, week_rows),
        reports.customers_per_band(cust),
    )
    joined = enrich.join_demographics(enrich.join_active_offers(transactions, offer_weeks), cust)
    plain = joined.groupBy("sales_week_number", "customer_id", "age", "age_group").agg(
        F.sum("sales").alias("sales_sum"), F.count("offer_received").alias("offer_received_count"),
        F.count("offer_redeemed").alias("offer_redeemed_count"), F.count("sales_week_number").alias("no_of_visit"),
    )
    assert _rows(fast) == _rows(plain) == _rows(from_offers)

    banded = enrich.band_transactions(transactions, cust)
    assert _rows(reports.busiest_weekday(reports.weekday_counts(transactions, cust))) == _rows(
        reports.busiest_weekday_from_banded(banded)
    )
