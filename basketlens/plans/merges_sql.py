"""Reference SQL for the merge jobs, for DuckDB over views named after the delivered tables."""

from basketlens.plans.reports_sql import CUSTOMER_WEEKLY_STATUS_SQL

DEDUPE_PURCHASES_SQL = """
SELECT * FROM purchases
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
"""

UPSERT_CUSTOMER_MASTER_SQL = """
SELECT * FROM shoppers
QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY delivered_at DESC) = 1
"""

CUSTOMER_MASTER_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM shoppers QUALIFY row_number() OVER (PARTITION BY cust_id, delivered_at) = 1
)
SELECT cust_id, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY cust_id ORDER BY delivered_at) AS valid_to,
       lead(delivered_at) OVER (PARTITION BY cust_id ORDER BY delivered_at) IS NULL AS is_current,
       cust_name, cust_dob, gender
FROM versions
"""

INCREMENTAL_PURCHASE_LOAD_SQL = DEDUPE_PURCHASES_SQL

WRITE_CUSTOMER_WEEKLY_PARTITIONED_SQL = CUSTOMER_WEEKLY_STATUS_SQL
