"""Reference SQL for the streaming jobs: what each stream's result equals once it has caught up."""

from basketlens.plans.merges_sql import DEDUPE_PURCHASES_SQL
from basketlens.plans.reports_sql import (
    AMOUNT_OF,
    BUSIEST_WEEKDAY_BY_AGE_GROUP_SQL,
    CUSTOMER_WEEKLY_STATUS_SQL,
    DATE_OF,
    OVERALL_WEEKLY_STATUS_SQL,
)

STREAM_PURCHASES_TO_TABLE_SQL = DEDUPE_PURCHASES_SQL
STREAM_CUSTOMER_WEEKLY_STATUS_SQL = CUSTOMER_WEEKLY_STATUS_SQL
STREAM_OVERALL_WEEKLY_STATUS_SQL = OVERALL_WEEKLY_STATUS_SQL
STREAM_BUSIEST_WEEKDAY_SQL = BUSIEST_WEEKDAY_BY_AGE_GROUP_SQL

STREAM_DAILY_STORE_SALES_ON_TIME_SQL = f"""
WITH d AS (SELECT *, {DATE_OF.format('date')} AS purchase_day FROM purchases)
SELECT purchase_day, store_id, COUNT(*) AS purchases, SUM({AMOUNT_OF.format('sales')}) AS sales_total
FROM d WHERE purchase_day IS NOT NULL AND received_at < CAST(purchase_day AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY ALL
"""

STREAM_LATE_PURCHASE_REPORT_SQL = f"""
WITH d AS (SELECT *, {DATE_OF.format('date')} AS day FROM purchases),
b AS (
  SELECT CAST(received_at AS DATE) AS arrival_day,
         CASE WHEN day IS NULL THEN 'undated'
              WHEN received_at - CAST(day AS TIMESTAMP) < INTERVAL 2 DAY THEN 'same_or_next_day'
              WHEN received_at - CAST(day AS TIMESTAMP) < INTERVAL 7 DAY THEN 'up_to_week'
              WHEN received_at - CAST(day AS TIMESTAMP) < INTERVAL 30 DAY THEN 'up_to_month'
              ELSE 'later' END AS bucket
  FROM d
)
SELECT arrival_day, bucket, COUNT(*) AS records FROM b GROUP BY ALL
"""

STREAM_CUSTOMER_SHOPPING_STREAKS_SQL = f"""
WITH d AS (
  SELECT customer_id, {DATE_OF.format('date')} AS day, {AMOUNT_OF.format('sales')} AS amount FROM purchases
  WHERE customer_id IS NOT NULL AND {DATE_OF.format('date')} IS NOT NULL
),
days AS (SELECT customer_id, day, COUNT(*) AS n, SUM(amount) AS s FROM d GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) <= 3 THEN 0 ELSE 1 END AS new_streak
  FROM days
),
numbered AS (
  SELECT *, SUM(new_streak) OVER (PARTITION BY customer_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS streak
  FROM marked
)
SELECT customer_id, MIN(day) AS first_day, MAX(day) AS last_day, CAST(SUM(n) AS BIGINT) AS purchases,
       SUM(s) AS sales_total
FROM numbered GROUP BY customer_id, streak
"""

STREAM_OFFER_REDEMPTIONS_DAILY_SQL = f"""
WITH d AS (
  SELECT *, {DATE_OF.format('date')} AS purchase_day FROM purchases WHERE offer_id IS NOT NULL
)
SELECT purchase_day, offer_id, COUNT(*) AS redemptions, COUNT(DISTINCT customer_id) AS customers,
       SUM({AMOUNT_OF.format('sales')}) AS sales_total
FROM d WHERE purchase_day IS NOT NULL GROUP BY ALL
"""

STREAM_WEEKLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH d AS (
  SELECT customer_id, {DATE_OF.format('date')} AS day FROM purchases WHERE customer_id IS NOT NULL
)
SELECT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start, COUNT(DISTINCT customer_id)
       AS active_customers, COUNT(*) AS purchases
FROM d WHERE day IS NOT NULL GROUP BY 1
"""

STREAM_CARD_MISUSE_ALERTS_SQL = """
WITH r AS (
  SELECT DISTINCT receipt_id, customer_id, lower(trim(store_id)) AS store, sold_at FROM receipts
  WHERE customer_id <> '1' AND store_id IS NOT NULL
)
SELECT a.receipt_id, a.customer_id, a.store, a.sold_at, COUNT(DISTINCT b.store) AS stores
FROM r a JOIN r b ON b.customer_id = a.customer_id AND b.sold_at BETWEEN a.sold_at - INTERVAL 1 HOUR AND a.sold_at
GROUP BY ALL HAVING COUNT(DISTINCT b.store) > 1
"""

STREAM_OFFER_CONVERSIONS_SQL = f"""
WITH s AS (
  SELECT DISTINCT offer_id, cust_id, {DATE_OF.format('begin_date')} AS begin_day, {DATE_OF.format('end_date')} AS end_day
  FROM offer_sends WHERE cust_id IS NOT NULL
),
p AS (SELECT *, {DATE_OF.format('date')} AS day FROM purchases)
SELECT s.offer_id, s.cust_id, begin_day, end_day, MIN(day) AS first_used,
       CAST(MIN(day - begin_day) AS INTEGER) AS days_to_use, COUNT(DISTINCT transaction_id) AS uses
FROM s JOIN p ON p.offer_id = s.offer_id AND p.customer_id = s.cust_id AND day BETWEEN begin_day AND end_day
GROUP BY ALL
"""
