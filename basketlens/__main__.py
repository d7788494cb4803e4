"""Command line: run the report job on delivered CSV files, or any job on a folder of Parquet tables.

    python -m basketlens reports --customers in/customers/ --offers in/offers/ \\
        --transactions in/transactions/ --weeks in/weeks.csv --out out/reports --as-of 2022-12-31
    python -m basketlens job customer_weekly_status --tables tables/ --out out/report1

Both work under ``spark-submit`` too; the session takes its settings from
the submit command, with the jobs' recommended settings as defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from basketlens.plans import analytics, baskets, estimates, feeds, merges, quality, reports, streams
from basketlens.session import recommended_conf
from basketlens.sources.tables import write_table

JOB_MODULES = (reports, feeds, quality, merges, streams, analytics, baskets, estimates)


def _jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _session(app: str) -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("reports", help="reports 1 to 3 from delivered CSV files")
    for flag in ("--customers", "--offers", "--transactions", "--weeks", "--out"):
        run.add_argument(flag, required=True)
    run.add_argument("--as-of", help="day for which ages are worked out; today by default")
    job = sub.add_parser("job", help="one job over a folder of Parquet tables, written as a Parquet table")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = _session(f"basketlens-{args.command}")
    if args.command == "reports":
        written = feeds.reports_from_csv_files(
            spark, args.customers, args.offers, args.transactions, args.weeks, args.out, args.as_of
        )
        for name, table in written.items():
            print(f"{name}: {table.count()} rows")
    else:
        result = write_table(_jobs()[args.name](spark, args.tables), args.out)
        print(f"{args.name}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
