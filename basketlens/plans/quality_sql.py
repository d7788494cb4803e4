"""Reference SQL for the data quality jobs, for DuckDB over views named after the delivered tables."""

from basketlens.plans.reports_sql import AMOUNT_OF, DATE_OF, OFFER_WEEKS, WEEK_OF

QUARANTINE_BAD_PURCHASES_SQL = f"""
SELECT transaction_id, received_at, date, sales, bad_date, bad_amount FROM (
  SELECT *, {DATE_OF.format('date')} IS NULL AS bad_date, {AMOUNT_OF.format('sales')} IS NULL AS bad_amount
  FROM purchases
) WHERE bad_date OR bad_amount
"""

UNKNOWN_CUSTOMER_PURCHASES_SQL = f"""
SELECT customer_id, COUNT(*) AS purchases, SUM({AMOUNT_OF.format('sales')}) AS sales_total
FROM purchases p
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.cust_id = p.customer_id)
GROUP BY customer_id
"""

OFFERS_WITHOUT_WEEKS_SQL = f"""
SELECT * FROM (
  SELECT offer_id, cust_id, begin_date, end_date,
         {WEEK_OF.format(DATE_OF.format('begin_date'))} AS begin_week_number,
         {WEEK_OF.format(DATE_OF.format('end_date'))} AS end_week_number,
         CASE WHEN {DATE_OF.format('begin_date')} IS NULL OR {DATE_OF.format('end_date')} IS NULL THEN 'bad_date'
              WHEN {WEEK_OF.format(DATE_OF.format('begin_date'))} > {WEEK_OF.format(DATE_OF.format('end_date'))}
              THEN 'begin_after_end' END AS reason,
         COALESCE(year({DATE_OF.format('end_date')}) > year({DATE_OF.format('begin_date')}), false) AS crosses_new_year
  FROM offer_sends
) WHERE reason IS NOT NULL
"""

OVERLAPPING_OFFER_WEEKS_SQL = f"""
WITH {OFFER_WEEKS}
SELECT week_number, cust_id, COUNT(*) AS live_offer_rows, COUNT(DISTINCT offer_id) AS distinct_offers
FROM offer_weeks WHERE cust_id IS NOT NULL
GROUP BY week_number, cust_id HAVING COUNT(*) > 1
"""

REDEEMED_WITHOUT_RECEIPT_SQL = f"""
WITH {OFFER_WEEKS},
used AS (
  SELECT transaction_id, customer_id, offer_id, {WEEK_OF.format(DATE_OF.format('date'))} AS sales_week_number,
         received_at
  FROM purchases WHERE offer_id IS NOT NULL
)
SELECT * FROM used u
WHERE sales_week_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM offer_weeks o
  WHERE o.week_number = u.sales_week_number AND o.cust_id = u.customer_id AND o.offer_id = u.offer_id
)
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT cust_id, COUNT(DISTINCT (cust_name, cust_dob, gender)) AS versions, COUNT(*) AS deliveries,
       MIN(delivered_at) AS first_delivered, MAX(delivered_at) AS last_delivered
FROM shoppers GROUP BY cust_id HAVING COUNT(DISTINCT (cust_name, cust_dob, gender)) > 1
"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, COUNT(*) AS records,
       COUNT(DISTINCT (customer_id, product_id, store_id, offer_id, sales, date)) AS distinct_contents,
       COUNT(DISTINCT sales) AS distinct_amounts,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM purchases GROUP BY transaction_id HAVING COUNT(*) > 1
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = """
WITH current AS (
  SELECT cust_id, delivered_at FROM shoppers QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY delivered_at DESC) = 1
)
SELECT cust_id, delivered_at FROM current c
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = c.cust_id)
"""

OFFERS_WITHOUT_PURCHASES_SQL = f"""
WITH sends AS (
  SELECT DISTINCT offer_id, cust_id, begin_date, end_date FROM offer_sends WHERE cust_id IS NOT NULL
),
dated AS (
  SELECT *, {DATE_OF.format('begin_date')} AS b, {DATE_OF.format('end_date')} AS e FROM sends
),
days AS (
  SELECT customer_id, {DATE_OF.format('date')} AS d FROM purchases
)
SELECT offer_id, cust_id, begin_date, end_date, CAST(e - b + 1 AS INTEGER) AS live_days
FROM dated s
WHERE b <= e AND NOT EXISTS (
  SELECT 1 FROM days p WHERE p.customer_id = s.cust_id AND p.d BETWEEN s.b AND s.e
)
"""
