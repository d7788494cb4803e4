"""Jobs that count different people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import audience
from basketlens.plans import inputs
from basketlens.session import new_output_dir
from basketlens.sources.keyed_table import KeyedTable


def add_to_buyer_weeks(spark: SparkSession, purchases: DataFrame, path: str) -> KeyedTable:
    """Add new purchases to the stored weeks of every customer at ``path``, without reading older purchases."""
    weeks = audience.buyer_weeks(purchases)
    table = KeyedTable(spark, path, ["customer_id", "block"], "bits", weeks.schema, combine=audience.merge_buyer_weeks)
    table.write(weeks, table.next_tag())
    table.compact_if_needed(30)
    return table


def customers_over_any_weeks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exact number of different buyers over any range of weeks, from the stored weeks of every customer."""
    path = output_dir or new_output_dir(spark, "buyer_weeks")
    return audience.customers_over_any_weeks(add_to_buyer_weeks(spark, inputs.purchases(spark, tables_dir), path).current())


def offer_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers were sent both of any two campaigns."""
    return audience.offer_audience_overlap(inputs.offers(spark, tables_dir))
