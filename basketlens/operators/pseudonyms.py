"""Pseudonyms that only the holder of a key can connect with the ids they stand for."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import read_birth_date


def pseudonym(ids: Column, key: bytes) -> Column:
    """A keyed digest (HMAC-SHA-256) of each id as text; a null id stays null.

    The key travels with the function's code.  As a literal in a column expression it would show up in plans and logs.
    """

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array([i and hmac.digest(key, i[1:].encode(), "sha256").hex() for i in column.to_pylist()], pa.string())

    return digest(F.concat(F.lit("#"), ids))  # so that an empty id isn't taken for a null


def pseudonymous_customers(customers: DataFrame, key: bytes) -> DataFrame:
    """Customers without names, born on 1 January of their year; the birth date is null where it is invalid."""
    born = F.concat(F.date_format(read_birth_date("cust_dob"), "yyyy"), F.lit("-01-01"))
    return customers.withColumns({"cust_id": pseudonym(F.col("cust_id"), key), "cust_dob": born}).drop("cust_name")
