"""Jobs that find out which customer records belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import identity
from basketlens.operators.dedupe import latest_per_key
from basketlens.plans import inputs


def customer_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One person id for all customer ids of a person, found in the current record of every customer."""
    return identity.customer_identity_links(latest_per_key(inputs.shoppers(spark, tables_dir), ["cust_id"], "delivered_at"))
