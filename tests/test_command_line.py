"""The command line runs the whole report job on delivered CSV files.

The delivered files are made up for the test.
"""

from __future__ import annotations

import os

from basketlens.__main__ import main


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_reports_from_csv_files(spark, tmp_path, capsys):
    _write(str(tmp_path / "in/customers/c.csv"), ["2,b,2000-12-31,F", "10,c,1995-01-01,M", "2,b,1"])
    _write(str(tmp_path / "in/offers/o.csv"), ["A,a,2,2020-02-02,2020-02-14", "B,b,2,2020-02-09,2020-02-10"])
    _write(str(tmp_path / "in/transactions/t.csv"), [
        "t1,2,p,s,A,100.00,2020-02-13", "t2,2,p,s,,50.00,2020-02-15", "t4,10,p,s,,20.00,2020-02-15",
    ])
    _write(str(tmp_path / "in/weeks.csv"), ["number"] + [str(w) for w in range(1, 54)])
    out = str(tmp_path / "out")
    code = main([
        "reports", "--customers", str(tmp_path / "in/customers"), "--offers", str(tmp_path / "in/offers"),
        "--transactions", str(tmp_path / "in/transactions"), "--weeks", str(tmp_path / "in/weeks.csv"),
        "--out", out, "--as-of", "2020-06-08",
    ])
    assert code == 0
    overall = spark.read.parquet(os.path.join(out, "overall_weekly_status")).collect()
    # Customer 2 has two live offers in week 7, so each of its two purchases counts twice.
    assert [tuple(r) for r in overall] == [(7, 2, 4, 2, 320.0, 5)]
    assert "busiest_weekday" in capsys.readouterr().out


def test_single_job_to_a_table(spark, small_tables, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["job", "feed_file_summary", "--tables", small_tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
