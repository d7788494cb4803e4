"""The nightly merge on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt

from basketlens.plans.feeds import merge_delivery_and_report

LINES = [
    ("customers", "c_1", 1, "1,Ann New,1995-01-02,F"),
    ("customers", "c_1", 2, "1,Ann Newest,1994-01-02,F"),
    ("customers", "c_0", 9, "1,Ann Old,1993-01-02,F"),
    ("customers", "c_1", 3, "2,Bo,02-01-1995,M"),
    ("customers", "c_1", 4, ",Nobody,1995-01-02,M"),
    ("customers", "c_1", 5, "3,too few"),
    ("offers", "o_1", 1, "7,sale,1,2022-03-06,2022-03-12"),
    ("offers", "o_1", 2, "7,sale,1,2022-03-06,2022-03-12"),
    ("transactions", "t_1", 1, "10,1,5,s,7,2.50,2022-03-07"),
    ("transactions", "t_1", 2, "11,2,5,s,,4.00,2022-03-07"),
    ("transactions", "t_1", 3, ",1,5,s,,100,2022-03-07"),
]


def test_delivered_lines_replace_stored_records(spark, tmp_path):
    def day(n):
        return dt.datetime(2022, 3, n)

    def run(lines, name):
        lines = [(n, *line) for n, line in enumerate(lines)]
        written = merge_delivery_and_report(
            spark.createDataFrame(lines, "line_id long, feed string, file_name string, line_no int, line string"),
            shoppers, offers, purchases, weeks, str(tmp_path / name), dt.date(2022, 12, 31),
        )
        return sorted(map(tuple, written["customer_weekly_status"].collect()), key=str)

    shoppers = spark.createDataFrame(
        [("1", "Ann", "1980-01-02", "F", day(30)), ("2", "Bo", "2000-05-05", "M", day(1)), ("2", "Bo", "bad", "M", day(2))],
        "cust_id string, cust_name string, cust_dob string, gender string, delivered_at timestamp_ntz",
    )
    offers = spark.createDataFrame(
        [("7", "sale", "1", "2022-03-06", "2022-03-12")],
        "offer_id string, offer_name string, cust_id string, begin_date string, end_date string",
    )
    purchases = spark.createDataFrame(
        [("10", "1", "5", "s", None, "99", "2022-03-07", day(9)), ("12", "1", "5", "s", None, "1.00", "2022-03-08", day(9))],
        "transaction_id string, customer_id string, product_id string, store_id string, offer_id string, sales string, "
        "date string, received_at timestamp_ntz",
    )
    weeks = spark.createDataFrame([(n,) for n in range(1, 54)], "week_number int")
    report = run(LINES, "once")
    assert report == [(11, "1", 28, "30_age_group", 3.5, 2, 1, 2), (11, "2", 22, "25_age_group", 4.0, 0, 0, 1)]
    assert run(LINES + LINES, "twice") == report
    rejected = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(str(tmp_path / "once/rejected_lines")).collect()}
    assert rejected == {
        ("c_1", 3, "invalid_birth_date"), ("c_1", 4, "no_id"), ("c_1", 5, "too_few_fields"), ("t_1", 3, "no_id"),
    }
