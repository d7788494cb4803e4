"""Reference SQL for the basket jobs, for DuckDB over views named after the delivered tables."""

from basketlens.plans.analytics_sql import CURRENT_CUSTOMERS, DATED
from basketlens.plans.reports_sql import AMOUNT_OF

CUSTOMER_BASKET_MIX_SQL = f"""
WITH {DATED},
spend AS (
  SELECT d.customer_id, CAST(date_trunc('quarter', d.day) AS DATE) AS quarter_start,
         lower(trim(g.product_group)) AS product_group, SUM(d.amount) AS spend
  FROM dated d LEFT JOIN products g ON d.product_id = g.product_id
  WHERE d.customer_id IS NOT NULL AND d.amount > 0 GROUP BY ALL
),
totals AS (SELECT customer_id, quarter_start, SUM(spend) AS total FROM spend GROUP BY ALL),
shares AS (SELECT s.*, s.spend / t.total AS share FROM spend s JOIN totals t USING (customer_id, quarter_start)),
earlier AS (
  SELECT t.customer_id, t.quarter_start, MAX(e.quarter_start) AS previous
  FROM totals t LEFT JOIN totals e ON e.customer_id = t.customer_id AND e.quarter_start < t.quarter_start
  GROUP BY ALL
)
SELECT s.customer_id, s.quarter_start, s.product_group, s.spend, s.share,
       CASE WHEN e.previous IS NOT NULL THEN COALESCE(p.share, 0.0) END AS previous_share
FROM shares s JOIN earlier e ON e.customer_id = s.customer_id AND e.quarter_start = s.quarter_start
LEFT JOIN shares p ON p.customer_id = s.customer_id AND p.quarter_start = e.previous
                  AND p.product_group IS NOT DISTINCT FROM s.product_group
"""

WEEKLY_BASKET_SIZE_BY_AGE_GROUP_SQL = f"""
WITH {CURRENT_CUSTOMERS},
visits AS (
  SELECT receipt_id, customer_id, items, CAST(sold_at AS DATE) AS day FROM receipts
  QUALIFY row_number() OVER (PARTITION BY receipt_id) = 1
),
lines AS (SELECT receipt_id, unnest(items) AS item FROM visits),
sums AS (
  SELECT receipt_id, SUM(item.quantity) FILTER (WHERE item.quantity > 0) AS items,
         SUM({AMOUNT_OF.format('item.amount')}) AS spend
  FROM lines GROUP BY receipt_id
),
per AS (
  SELECT CAST(v.day - CAST(dayofweek(v.day) AS INTEGER) AS DATE) AS week_start, c.age_group, COUNT(*) AS visits,
         CAST(COALESCE(SUM(s.items), 0) AS BIGINT) AS items, COALESCE(SUM(s.spend), 0.0) AS spend_total
  FROM visits v LEFT JOIN sums s USING (receipt_id) LEFT JOIN current_customers c ON v.customer_id = c.cust_id
  GROUP BY ALL
)
SELECT week_start, age_group, visits, items, items / visits AS items_per_visit, spend_total,
       spend_total / visits AS spend_per_visit
FROM per
"""
