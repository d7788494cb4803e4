"""Reading delivered CSV files: width checks, quoting, headers, the week list and errors.

All file contents are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from basketlens.operators import quality
from basketlens.plans import feeds
from basketlens.sources import  read_week_list_csv

CUSTOMER_LINES = [
    "id,name,dob,g",
    "1,a,1990-01-01,M",
    "2,b,1990-01-01",
    "3,c,1990-01-01,F,extra",
    "4,,1990-01-01,",
]


def _write(folder, name, lines, newline="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return folder


def test_week_list_with_header(spark, tmp_path):
    folder = _write(str(tmp_path / "w"), "w.csv", ["number", "1", " 2 ", "1.5", "x", "53"])
    got = sorted((r[0] is None, r[0]) for r in read_week_list_csv(spark, folder).collect())
    assert got == [(False, 1), (False, 2), (False, 53), (True, None), (True, None)]


def test_week_list_without_number_column_names_the_input(spark, tmp_path):
    folder = _write(str(tmp_path / "bad"), "w.csv", ["week", "1"])
    with pytest.raises(ValueError, match="number"):
        read_week_list_csv(spark, folder)


def _python_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    return [f if f != "" else None for f in next(csv.reader(io.StringIO(text), strict=False))]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_feed_lines_split_like_python_csv(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    lines = spark.read.parquet(f"{tables}/feed_lines.parquet")
    got = {
        r["line_id"]: (r["fields"], r["field_count"])
        for r in quality.classify_lines(lines).select("line_id", "fields", "field_count").collect()
    }
    for r in lines.collect():
        if r["feed"] not in ("customers", "offers", "transactions"):
            continue
        expected = _python_fields(r["line"])
        fields, count = got[r["line_id"]]
        assert count == (0 if expected is None else len(expected)), r["line"]
        if expected is not None:
            assert fields == expected, r["line"]


def test_feed_summary_adds_up(spark, small_tables):
    summary = feeds.feed_file_summary(spark, small_tables).collect()
    for r in summary:
        assert r["lines"] == r["empty"] + r["too_few"] + r["too_many"] + r["kept"]
        assert r["header_lines"] <= r["kept"]
    lines = spark.read.parquet(f"{small_tables}/feed_lines.parquet")
    assert sum(r["lines"] for r in summary) == lines.count()


def test_quarantined_job_sets_bad_birth_dates_aside(spark, small_tables, tmp_path):
    out = str(tmp_path / "reports")
    report2 = feeds.csv_to_reports_quarantined(spark, small_tables, out)
    rejected = spark.read.parquet(os.path.join(out, "rejected_customer_lines"))
    invalid = feeds.validate_birth_dates(spark, small_tables)
    assert sorted(r[:2] for r in rejected.select("file_name", "line_no").collect()) == sorted(
        r[:2] for r in invalid.select("file_name", "line_no").collect()
    )
    assert report2.count() > 0
    for name in ("customer_weekly_status", "overall_weekly_status", "busiest_weekday"):
        assert os.path.isdir(os.path.join(out, name))


def _made_up_delivery(spark, folder, customer_lines):
    rows = []
    for feed, lines in (
        ("customers", customer_lines),
        ("offers", ["A7,february_deal,2,2020-02-04,2020-02-12"]),
        ("transactions", ["T1,2,77,store_31,A7,25.00,2020-02-13", "T2,3,77,store_31,,5.00,2020-02-15"]),
    ):
        rows += [(len(rows) + i + 1, feed, f"{feed}_1.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, feed string, file_name string, line_no int, line string") \
        .write.parquet(os.path.join(folder, "feed_lines.parquet"))
    spark.createDataFrame([(str(w),) for w in range(1, 54)], "number string") \
        .write.parquet(os.path.join(folder, "week_list.parquet"))
    return folder


def test_whole_job_stops_on_an_invalid_birth_date(spark, tmp_path):
    tables = _made_up_delivery(spark, str(tmp_path / "bad"), ["2,b,2000-01-01,F", "3,c,24-06-1992,M"])
    with pytest.raises(Exception, match="invalid birth date"):
        feeds.csv_to_reports(spark, tables, str(tmp_path / "r")).collect()


def test_whole_job_stops_on_an_invalid_birth_date_of_a_line_without_an_id(spark, tmp_path):
    tables = _made_up_delivery(spark, str(tmp_path / "bad"), ["2,b,2000-01-01,F", ",c,31-12-1993,M"])
    with pytest.raises(Exception, match="invalid birth date"):
        feeds.csv_to_reports(spark, tables, str(tmp_path / "r"))
    assert not os.path.exists(tmp_path / "r")


def test_whole_job_writes_three_reports(spark, tmp_path):
    tables = _made_up_delivery(spark, str(tmp_path / "good"), ["2,b,2000-01-01,F", "3,c,1990-01-01,M"])
    out = str(tmp_path / "r")
    report2 = feeds.csv_to_reports(spark, tables, out, as_of="2020-06-08")
    assert [tuple(r) for r in report2.orderBy("sales_week_number").collect()] == [(7, 2, 1, 1, 30.0, 2)]
    busiest = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "busiest_weekday")).collect())
    assert busiest == [("Sat", "30_age_group", 1), ("Thu", "20_age_group", 1)]
