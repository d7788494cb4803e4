"""Column functions: calendar, weekdays, birth dates, ages, bands, amounts and CSV fields."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens.functions import (
    age_band,
    age_in_years,
    checked_age,
    read_amount,
    read_birth_date,
    read_date,
    read_int,
    read_int_strict,
    week_number,
    week_start,
    weekday_name,
)


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# Date, weekday and Sunday-start week number; ISO week numbers differ on several of these days.
CALENDAR = [
    ("2019-12-29", "Sun", 1),
    ("2020-01-04", "Sat", 1),
    ("2020-01-05", "Sun", 2),
    ("2020-02-02", "Sun", 6),
    ("2020-12-26", "Sat", 52),
    ("2020-12-27", "Sun", 1),
    ("2021-02-13", "Sat", 7),
    ("2022-12-31", "Sat", 53),
]


def test_week_numbers_and_weekdays(spark):
    days = [c[0] for c in CALENDAR]
    weeks = _one_col(spark, days, lambda c: week_number(read_date(c)))
    names = _one_col(spark, days, lambda c: weekday_name(read_date(c)))
    assert weeks == [c[2] for c in CALENDAR]
    assert names == [c[1] for c in CALENDAR]


def test_week_number_matches_saturday_rule_over_many_years(spark):
    start = dt.date(1990, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 365 * 40, 3)]
    got = _one_col(spark, days, week_number, "date")
    for day, week in zip(days, got):
        saturday = day + dt.timedelta(days=(5 - day.weekday()) % 7)
        assert week == -(-saturday.timetuple().tm_yday // 7), day


def test_week_start_is_the_sunday_on_or_before(spark):
    got = _one_col(spark, ["2020-12-27", "2021-01-02", "2022-12-31"], lambda c: week_start(read_date(c)))
    assert got == [dt.date(2020, 12, 27), dt.date(2020, 12, 27), dt.date(2022, 12, 25)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-02-15", dt.date(2020, 2, 15)),
        ("2020-2-5", dt.date(2020, 2, 5)),
        (" 2020-02-15 ", dt.date(2020, 2, 15)),
        ("2020-02-15 07:52:22", dt.date(2020, 2, 15)),
        ("2020-02-15T07:52", dt.date(2020, 2, 15)),
        ("2020-02-30", None),
        ("2020/02/15", None),
        ("15-02-2020", None),
        ("0000-00-00", None),
        ("2020-02-15x", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_read_date(spark, text, expected):
    assert _one_col(spark, [text], read_date) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1989-06-22", dt.date(1989, 6, 22)),
        ("1989-6-2", dt.date(1989, 6, 2)),
        ("1989-06-22 junk", dt.date(1989, 6, 22)),
        (" 1989-06-22", dt.date(1989, 6, 22)),
        ("24-06-1992", None),
        ("1989-02-30", None),
        ("1989", None),
        ("89-06-22", None),
        ("1989-06-221", None),
        (None, None),
    ],
)
def test_read_birth_date(spark, text, expected):
    assert _one_col(spark, [text], read_birth_date) == [expected]


def test_age_ignores_month_and_day(spark):
    got = _one_col(spark, ["1989-04-26", "1989-12-31"], lambda c: age_in_years(read_birth_date(c), "2020-01-01"))
    assert got == [31, 31]


def test_checked_age_fails_on_invalid_birth_date(spark):
    df = spark.createDataFrame([("1989-04-26",), ("24-06-1992",)], "dob string")
    with pytest.raises(Exception, match="invalid birth date"):
        df.select(checked_age("dob", "2020-06-01")).collect()


@pytest.mark.parametrize(
    "age,band",
    [(15, "20_age_group"), (20, "20_age_group"), (22, "25_age_group"), (25, "25_age_group"),
     (26, "30_age_group"), (31, "30_age_group"), (-1, "unknown"), (14, "unknown"), (21, "unknown"),
     (32, "unknown"), (None, "unknown")],
)
def test_age_bands(spark, age, band):
    assert _one_col(spark, [age], age_band, "int") == [band]


@pytest.mark.parametrize(
    "text,expected",
    [("25.40", 25.4), ("25.4", 25.4), (" -3.5 ", -3.5), ("1e2", 100.0), ("7", 7.0),
     ("abc", None), ("N/A", None), ("12,50", None), ("-", None), ("", None), (None, None), ("NaN", None)],
)
def test_read_amount(spark, text, expected):
    assert _one_col(spark, [text], read_amount) == [expected]


def test_read_int_variants(spark):
    assert _one_col(spark, [" 7 ", "1.5", "x", "99999999999", None], read_int) == [7, None, None, None, None]
    assert _one_col(spark, [" 7", "7", "-2", "007"], read_int_strict) == [None, 7, -2, 7]
