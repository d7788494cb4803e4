"""The reports on small hand-made inputs with hand-worked answers.

Customers, offers and purchases here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.operators import enrich, reports
from basketlens.operators.reports import customer_weekly_order, preview_rows, sort_customer_weekly
from basketlens.plans import reports as plans
from basketlens.schemas import CUSTOMER_SCHEMA, OFFER_SCHEMA, TRANSACTION_SCHEMA

ALL_WEEKS = [(str(w),) for w in range(1, 54)]


def _weeks(spark):
    return enrich.listed_weeks(spark.createDataFrame(ALL_WEEKS, "number string").select(
        F.col("number").cast("int").alias("week_number")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_age_31_and_invalid_birth_date(spark):
    customers = spark.createDataFrame([("1", "a", "1989-04-26", "M")], CUSTOMER_SCHEMA)
    assert enrich.enrich_customers(customers, "2020-06-01").select("age").first()[0] == 31
    bad = spark.createDataFrame([("2", "b", "24-06-1992", "F")], CUSTOMER_SCHEMA)
    with pytest.raises(Exception, match="invalid birth date"):
        enrich.enrich_customers(bad, "2020-06-01").select("age").collect()


def test_offer_expansion_golden_rows(spark):
    offers = spark.createDataFrame(
        [("C1", "spring_deal", "31", "2021-05-05", "2021-05-18"), ("C1", "spring_deal", "32", "2021-05-05", "2021-05-18")],
        OFFER_SCHEMA,
    )
    weeks = spark.createDataFrame(ALL_WEEKS, "number string").select(F.col("number").alias("week_number"))
    got = _rows(enrich.expand_offer_weeks(offers, weeks).select("week_number", "cust_id", "begin_week_number",
                                                                "end_week_number"))
    assert got == [(week, customer, 19, 21) for week in (19, 20, 21) for customer in ("31", "32")]


def test_repeated_and_missing_weeks_in_the_week_list(spark):
    offers = spark.createDataFrame([("1", "x", "5", "2021-05-05", "2021-05-18")], OFFER_SCHEMA)
    weeks = spark.createDataFrame([(19,), (19,), (22,)], "week_number int")
    assert _rows(enrich.expand_offer_weeks(offers, weeks).select("week_number")) == [(19,), (19,)]


def _two_weeks_in_may(spark):
    """Two Sunday-start weeks of 2022: week 19 (1 to 7 May) with two live offers, week 20 with returned goods."""
    customers = enrich.enrich_customers(
        spark.createDataFrame(
            [("7", "Ida", "2004-10-02", "F"), ("70", "Jon", "1999-01-31", "M"), ("700", "Kai", "1980-05-05", None)], CUSTOMER_SCHEMA
        ),
        "2022-05-31",
    )
    sales = {
        "7": [("2022-05-02", "3.00", None), ("2022-05-02", "4.50", "G1"), ("2022-05-06", "2.50", None)],
        "70": [("2022-05-08", "10.00", None), ("2022-05-14", "-4.00", None)],
        "700": [("2022-05-14", "1.00", None)],
    }
    purchases = [
        (f"{customer}-{n}", customer, "bread", "corner shop", offer, amount, day)
        for customer, own in sales.items()
        for n, (day, amount, offer) in enumerate(own)
    ]
    offers = [
        ("G1", "picnic", "7", "2022-05-05", "2022-05-09"),
        ("G2", "labour day", "7", "2022-05-01", "2022-05-02"),
        ("G3", "too late", "70", "2022-05-15", "2022-05-20"),
    ]
    offer_weeks = enrich.expand_offer_weeks(spark.createDataFrame(offers, OFFER_SCHEMA), _weeks(spark))
    return customers, offer_weeks, enrich.enrich_transactions(spark.createDataFrame(purchases, TRANSACTION_SCHEMA))


def test_reports_on_two_weeks_in_may(spark):
    customers, offer_weeks, tx = _two_weeks_in_may(spark)
    weekly = reports.customer_weekly_status(customers, offer_weeks, tx)
    # Three purchases worth 10 under two offers count double; a return lowers the sum and is a visit.
    assert [tuple(r) for r in sort_customer_weekly(weekly).collect()] == [
        (19, "7", 18, "20_age_group", 20.0, 6, 2, 6),
        (20, "70", 23, "25_age_group", 6.0, 0, 0, 2),
        (20, "700", 42, "unknown", 1.0, 0, 0, 1),
    ]
    overall = reports.sort_overall_weekly(reports.overall_weekly_status(weekly))
    assert [tuple(r) for r in overall.collect()] == [(19, 1, 6, 2, 20.0, 6), (20, 2, 0, 0, 7.0, 3)]
    busiest = [("Mon", "20_age_group", 2), ("Sat", "25_age_group", 1), ("Sat", "unknown", 1), ("Sun", "25_age_group", 1)]
    assert _rows(reports.busiest_weekday_from_banded(enrich.band_transactions(tx, customers))) == busiest
    assert _rows(reports.busiest_weekday(reports.weekday_counts(tx, customers))) == busiest


def _edge_inputs(spark):
    customers = spark.createDataFrame(
        [("1", "a", "1999-12-31", "M"), ("2", "b", "2000-12-31", "F"), ("10", "c", "1995-01-01", "M")],
        CUSTOMER_SCHEMA,
    )
    offers = spark.createDataFrame(
        [("A", "a", "2", "2020-02-03", "2020-02-13"), ("B", "b", "2", "2020-02-09", "2020-02-10"),
         ("C", "c", "10", "2020-12-20", "2021-01-09"), ("D", "d", "1", "2020-03-01", "2020-03-07"),
         ("E", "e", "1", "junk", "2020-02-15")],
        OFFER_SCHEMA,
    )
    transactions = spark.createDataFrame(
        [("t1", "2", "p", "s", "A", "100.00", "2020-02-13"), ("t2", "2", "p", "s", None, "50.00", "2020-02-15"),
         ("t3", "10", "p", "s", "C", "30.00", "2020-12-26"), ("t4", "10", "p", "s", None, "20.00", "2020-02-15"),
         ("t5", "10", "p", "s", None, "5.00", "2021-02-13"), ("t6", "99", "p", "s", None, "7.00", "2020-02-15"),
         ("t7", "1", "p", "s", None, "abc", "2020-02-15"), ("t8", "1", "p", "s", None, "9.00", "junk")],
        TRANSACTION_SCHEMA,
    )
    return customers, offers, transactions


def test_reports_on_edge_cases(spark):
    customers, offers, transactions = _edge_inputs(spark)
    enriched = enrich.enrich_customers(customers, "2020-06-08")
    tx = enrich.enrich_transactions(transactions)
    offer_weeks = enrich.expand_offer_weeks(offers, _weeks(spark))
    weekly = reports.customer_weekly_status(enriched, offer_weeks, tx)
    # Overlapping offers double sales and visits; years merge in week 7; the New Year offer vanishes.
    assert [tuple(r) for r in sort_customer_weekly(weekly).collect()] == [
        (None, "1", 21, "unknown", 9.0, 0, 0, 0),
        (7, "1", 21, "unknown", None, 0, 0, 1),
        (7, "2", 20, "20_age_group", 300.0, 4, 2, 4),
        (7, "10", 25, "25_age_group", 25.0, 0, 0, 2),
        (7, "99", None, None, 7.0, 0, 0, 1),
        (52, "10", 25, "25_age_group", 30.0, 0, 1, 1),
    ]
    overall = reports.sort_overall_weekly(reports.overall_weekly_status(weekly))
    assert [tuple(r) for r in overall.collect()] == [
        (None, 1, 0, 0, 9.0, 0), (7, 4, 4, 2, 332.0, 8), (52, 1, 0, 1, 30.0, 1),
    ]
    busiest = reports.busiest_weekday(reports.weekday_counts(tx, enriched))
    assert _rows(busiest) == [
        ("Sat", "20_age_group", 1), ("Sat", "25_age_group", 3), ("Sat", "unknown", 1), ("Thu", "20_age_group", 1),
    ]


def test_pre_aggregated_report_equals_the_plain_join(spark):
    customers, offers, transactions = _edge_inputs(spark)
    # A customer delivered twice with the same age, and one with two ages, multiply their rows.
    extra = spark.createDataFrame([("2", "b2", "2000-01-01", "F"), ("10", "c", "1995-01-01", "M")], CUSTOMER_SCHEMA)
    enriched = enrich.enrich_customers(customers.unionByName(extra), "2020-06-08")
    tx = enrich.enrich_transactions(transactions)
    offer_weeks = enrich.expand_offer_weeks(offers, _weeks(spark))
    fast = reports.customer_weekly_status(enriched, offer_weeks, tx)
    joined = enrich.join_demographics(enrich.join_active_offers(tx, offer_weeks), enriched)
    plain = joined.groupBy("sales_week_number", "customer_id", "age", "age_group").agg(
        F.sum("sales").alias("sales_sum"), F.count("offer_received").alias("offer_received_count"),
        F.count("offer_redeemed").alias("offer_redeemed_count"), F.count("sales_week_number").alias("no_of_visit"),
    )
    assert _rows(fast) == _rows(plain)


def test_preview_takes_the_first_rows_in_report_order(spark):
    customers, offer_weeks, tx = _two_weeks_in_may(spark)
    weekly = reports.customer_weekly_status(customers, offer_weeks, tx)
    top = preview_rows(weekly, customer_weekly_order(), 2).collect()
    assert [(r["rank"], r["sales_week_number"], r["customer_id"]) for r in top] == [(1, 19, "7"), (2, 20, "70")]


def test_customer_ids_sort_as_integers(spark):
    df = spark.createDataFrame(
        [(7, "10"), (7, "2"), (7, " 3"), (7, None), (7, "99999999999"), (None, "1")],
        "sales_week_number int, customer_id string",
    ).withColumn("age", F.lit(None).cast("int")).withColumn("age_group", F.lit(None).cast("string"))
    order = [(r[0], r[1]) for r in sort_customer_weekly(df).collect()]
    assert order == [(None, "1"), (7, None), (7, " 3"), (7, "99999999999"), (7, "2"), (7, "10")]


def test_order_keys_are_read_once_per_row(spark):
    customers, offer_weeks, tx = _two_weeks_in_may(spark)
    weekly = reports.customer_weekly_status(customers, offer_weeks, tx)
    for df in (sort_customer_weekly(weekly), preview_rows(weekly, customer_weekly_order(), 2)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        sorts = [line for line in plan.splitlines() if "Sort [" in line]
        assert sorts and not any("RLIKE" in line for line in sorts)


def test_crowded_weeks_are_divided_without_changing_the_join(spark):
    offers = [(7, f"o{i}", "1") for i in range(5)] + [(7, "o1", "2"), (8, None, "1")]
    offer_weeks = spark.createDataFrame(offers, "week_number int, offer_id string, cust_id string")
    bought = [(7, str(i % 9), "1", None, f"t{i}") for i in range(40)] + [(7, "1", "2", "o1", "a"), (None, "2", "1", None, "b"), (9, "3", None, None, "c")]
    tx = spark.createDataFrame(bought, "sales_week_number int, sales string, customer_id string, offer_id string, transaction_id string")
    joined = enrich.join_active_offers(tx, offer_weeks, keep=("transaction_id",), most=2)
    expected = [
        (week, float(sales), customer, received, redeemed, transaction)
        for week, sales, customer, redeemed, transaction in bought
        for received in [o for w, o, c in offers if (w, c) == (week, customer)] or [None]
    ]
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(expected, key=str)


def test_buyers_are_joined_before_purchases_are_multiplied(spark, small_tables):
    plan = plans.join_demographics(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "sales_week_number" in joins[0] and not any("offer_received" in line for line in joins)
    assert "part" in joins[0]


def test_purchases_of_a_shared_card_are_not_sorted_to_find_its_band(spark):
    customers, _, tx = _two_weeks_in_may(spark)
    for join in (enrich.band_transactions, enrich.join_demographics):
        plan = join(tx, customers)._jdf.queryExecution().sparkPlan().toString()
        assert "ShuffledHashJoin" in plan and "BuildRight" in plan


def test_missing_input_is_a_clear_error(spark):
    customers, offer_weeks, tx = _two_weeks_in_may(spark)
    with pytest.raises(ValueError):
        reports.customer_weekly_status(customers, None, tx)
    with pytest.raises(ValueError):
        reports.overall_weekly_status(None)


def test_overlap_counts_a_week_listed_twice_twice(spark):
    from basketlens.operators.quality import overlapping_offer_weeks

    offers = spark.createDataFrame(
        [("A", "a", "2", "2020-02-02", "2020-02-08"), ("B", "b", "3", "2020-02-02", "2020-02-15")], OFFER_SCHEMA
    )
    weeks = spark.createDataFrame([(6,), (6,), (7,)], "week_number int")
    expanded = _rows(enrich.expand_offer_weeks(offers, weeks).groupBy("week_number", "cust_id").count())
    overlaps = _rows(overlapping_offer_weeks(offers, weeks))
    assert overlaps == [(6, "2", 2, 1), (6, "3", 2, 1)]
    assert [(w, c, n) for w, c, n, _ in overlaps] == [r for r in expanded if r[2] > 1]


def test_offers_left_open_count_the_weeks_with_purchases_only(spark):
    from basketlens.operators.analytics import offer_spend_uplift
    from basketlens.operators.quality import offers_without_purchases

    # Made up: one buyer on 2021-03-09, one recipient who never buys, and offers that run on for ever.
    offers = spark.createDataFrame(
        [("P", "p", "21", "2021-03-01", "9999-12-31"), ("P", "p", "22", "2021-03-01", "9999-12-31"),
         ("Q", "q", "21", "2021-04-01", "9999-12-31")],
        OFFER_SCHEMA,
    )
    purchases = spark.createDataFrame([("801", "21", "610", "store_11", "P", "12.5", "2021-03-09")], TRANSACTION_SCHEMA)
    weeks = enrich.live_purchase_weeks(
        offers, F.col("begin_date").cast("date"), F.col("end_date").cast("date"),
        purchases.select(F.col("date").cast("date").alias("day")),
    )
    assert [r[0] for r in weeks.select(F.size(F.coalesce("live_weeks", F.array().cast("array<date>")))).collect()] == [1, 1, 0]
    assert _rows(offers_without_purchases(offers, purchases).select("offer_id", "cust_id")) == [("P", "22"), ("Q", "21")]
    assert _rows(offer_spend_uplift(offers, purchases).select("offer_id", "sends")) == [("P", 2), ("Q", 1)]
