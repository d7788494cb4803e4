"""The list of week numbers that reports may use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.numbers import read_int


def week_numbers(weeks: DataFrame, source: str = "week list") -> DataFrame:
    """``week_number INT`` from the ``number`` column; text that is not a whole integer becomes NULL."""
    if weeks is None:
        raise ValueError(f"{source}: no input")
    if "number" not in weeks.columns:
        raise ValueError(f"{source}: column 'number' is missing")
    return weeks.select(read_int("number").alias("week_number"))


def read_week_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the week list delivered as CSV with a header line naming its ``number`` column."""
    try:
        raw = spark.read.option("header", "true").csv(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(f"week list not found: {path}") from err
        raise
    return week_numbers(raw, path)
