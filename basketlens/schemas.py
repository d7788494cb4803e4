"""Fixed input schemas and report column orders.

Every delivered field is a nullable string; identifiers are compared as text,
so ``"02"`` and ``"2"`` are different customers.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


CUSTOMER_COLUMNS = ("cust_id", "cust_name", "cust_dob", "gender")
OFFER_COLUMNS = ("offer_id", "offer_name", "cust_id", "begin_date", "end_date")
TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "product_id", "store_id", "offer_id", "sales", "date")

CUSTOMER_SCHEMA = _strings(*CUSTOMER_COLUMNS)
OFFER_SCHEMA = _strings(*OFFER_COLUMNS)
TRANSACTION_SCHEMA = _strings(*TRANSACTION_COLUMNS)
WEEK_SCHEMA = _strings("number")

# Delivered feeds and the number of fields a well-formed line of each has.
FEED_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "offers": OFFER_COLUMNS,
    "transactions": TRANSACTION_COLUMNS,
}

CUSTOMER_WEEKLY_COLUMNS = (
    "sales_week_number", "customer_id", "age", "age_group", "sales_sum",
    "offer_received_count", "offer_redeemed_count", "no_of_visit",
)
OVERALL_WEEKLY_COLUMNS = (
    "sales_week_number", "customer_count", "total_offer_received", "total_offer_redeemed",
    "total_amount", "no_of_visit",
)
BUSIEST_WEEKDAY_COLUMNS = ("day_of_sales_week", "age_group", "total")
