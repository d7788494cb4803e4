"""Jobs that hand tables to others."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.pseudonyms import pseudonym, pseudonymous_customers
from basketlens.plans import inputs
from basketlens.session import new_output_dir
from basketlens.sources.tables import read_table, write_table


def pseudonymised_export(
    spark: SparkSession, tables_dir: str, key: bytes | None = None, output_dir: str | None = None
) -> DataFrame:
    """Write the customer, offer and purchase tables with pseudonyms for customer ids, and return the purchases.

    The same ``key`` gives the same pseudonyms again; without one, a new key is drawn and forgotten, so this export can't
    be connected with any other.  The reports come out the same on the exported tables, except for the ids.
    """
    key, out = key or secrets.token_bytes(32), output_dir or new_output_dir(spark, "pseudonymised")
    write_table(pseudonymous_customers(inputs.shoppers(spark, tables_dir), key), os.path.join(out, "shoppers.parquet"))
    sends = read_table(spark, tables_dir, "offer_sends")
    write_table(sends.withColumn("cust_id", pseudonym(F.col("cust_id"), key)), os.path.join(out, "offer_sends.parquet"))
    bought = inputs.purchases(spark, tables_dir)
    bought = bought.withColumn("customer_id", pseudonym(F.col("customer_id"), key))
    return write_table(bought, os.path.join(out, "purchases.parquet"))
