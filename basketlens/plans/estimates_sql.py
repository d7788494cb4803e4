"""Reference SQL for the estimate jobs whose results are exact, for DuckDB over the delivered tables."""

from basketlens.plans.analytics_sql import CURRENT_CUSTOMERS
from basketlens.plans.reports_sql import AMOUNT_OF

APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS count_est FROM purchases GROUP BY product_id
HAVING COUNT(*) * 200 >= (SELECT COUNT(*) FROM purchases)
"""

APPROX_SALES_QUANTILES_BY_AGE_GROUP_SQL = f"""
WITH {CURRENT_CUSTOMERS},
amounts AS (
  SELECT customer_id, {AMOUNT_OF.format('sales')} AS amount FROM purchases
),
per_band AS (
  SELECT c.age_group, a.amount, COUNT(*) AS n
  FROM amounts a LEFT JOIN current_customers c ON a.customer_id = c.cust_id
  WHERE a.amount IS NOT NULL GROUP BY ALL
),
cumulative AS (
  SELECT *, SUM(n) OVER (PARTITION BY age_group ORDER BY amount ROWS UNBOUNDED PRECEDING) AS cum,
         SUM(n) OVER (PARTITION BY age_group) AS total
  FROM per_band
)
SELECT age_group, CAST(MAX(total) AS BIGINT) AS amounts,
       MIN(amount) FILTER (WHERE cum * 2 >= total) AS p50,
       MIN(amount) FILTER (WHERE cum * 10 >= 9 * total) AS p90,
       MIN(amount) FILTER (WHERE cum * 100 >= 99 * total) AS p99
FROM cumulative GROUP BY age_group
"""
