"""Reference SQL for the analytics jobs, for DuckDB over views named after the delivered tables."""

from basketlens.plans.reports_sql import AGE_BAND_OF, AMOUNT_OF, BIRTH_DATE_OF, DATE_OF, WEEK_OF

CURRENT_CUSTOMERS = f"""
current_customers AS (
  SELECT cust_id, CAST(2022 - year({BIRTH_DATE_OF.format('cust_dob')}) AS INTEGER) AS age,
         {AGE_BAND_OF.format('CAST(2022 - year(' + BIRTH_DATE_OF.format('cust_dob') + ') AS INTEGER)')} AS age_group,
         upper(trim(gender)) AS gender, delivered_at
  FROM shoppers
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY delivered_at DESC) = 1
)"""

DATED = f"""
dated AS (
  SELECT p.*, {DATE_OF.format('date')} AS day, {AMOUNT_OF.format('sales')} AS amount
  FROM purchases p WHERE {DATE_OF.format('date')} IS NOT NULL
),
weekly AS (
  SELECT *, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start FROM dated
)"""

OFFER_REDEMPTION_BY_OFFER_SQL = """
WITH recipients AS (
  SELECT offer_id, COUNT(DISTINCT cust_id) AS recipients FROM offer_sends GROUP BY offer_id
),
redemptions AS (
  SELECT offer_id, COUNT(*) AS redemptions FROM purchases WHERE offer_id IS NOT NULL GROUP BY offer_id
),
redeeming AS (
  SELECT s.offer_id, COUNT(*) AS redeeming_recipients
  FROM (SELECT DISTINCT offer_id, cust_id FROM offer_sends WHERE cust_id IS NOT NULL) s
  WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.offer_id = s.offer_id AND p.customer_id = s.cust_id)
  GROUP BY s.offer_id
)
SELECT r.offer_id, r.recipients, COALESCE(d.redemptions, 0) AS redemptions,
       COALESCE(g.redeeming_recipients, 0) AS redeeming_recipients,
       CASE WHEN r.recipients > 0 THEN COALESCE(g.redeeming_recipients, 0) / r.recipients END AS redemption_rate
FROM recipients r LEFT JOIN redemptions d USING (offer_id) LEFT JOIN redeeming g USING (offer_id)
"""

OFFER_REDEMPTION_RATE_BY_AGE_GROUP_SQL = f"""
WITH {CURRENT_CUSTOMERS},
sends AS (SELECT DISTINCT offer_id, cust_id FROM offer_sends WHERE cust_id IS NOT NULL),
flagged AS (
  SELECT c.age_group,
         EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.cust_id AND p.offer_id = s.offer_id) AS redeemed
  FROM sends s JOIN current_customers c USING (cust_id)
)
SELECT age_group, COUNT(*) AS sends, COUNT(*) FILTER (WHERE redeemed) AS redeemed_sends,
       COUNT(*) FILTER (WHERE redeemed) / COUNT(*) AS redemption_rate
FROM flagged GROUP BY age_group
"""

WEEKLY_SALES_BY_AGE_GROUP_SQL = f"""
WITH {CURRENT_CUSTOMERS}, {DATED}
SELECT w.week_start, c.age_group, COUNT(*) AS purchases, COUNT(DISTINCT w.customer_id) AS buyers,
       SUM(w.amount) AS sales_total
FROM weekly w LEFT JOIN current_customers c ON w.customer_id = c.cust_id
GROUP BY ALL
"""

WEEKLY_SALES_BY_GENDER_SQL = f"""
WITH {CURRENT_CUSTOMERS}, {DATED}
SELECT w.week_start, c.gender, COUNT(*) AS purchases, COUNT(DISTINCT w.customer_id) AS buyers,
       SUM(w.amount) AS sales_total
FROM weekly w LEFT JOIN current_customers c ON w.customer_id = c.cust_id
GROUP BY ALL
"""

WEEKLY_SALES_BY_STORE_SQL = f"""
WITH {DATED}
SELECT week_start, lower(trim(store_id)) AS store, COUNT(*) AS purchases, COUNT(DISTINCT customer_id) AS buyers,
       SUM(amount) AS sales_total, COUNT(*) FILTER (WHERE amount < 0) AS returns
FROM weekly GROUP BY ALL
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH per AS (
  SELECT customer_id, SUM({AMOUNT_OF.format('sales')}) AS sales_total, COUNT(*) AS purchases
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY sales_total DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, sales_total, purchases
FROM per ORDER BY rank LIMIT 100
"""

TOP_PRODUCTS_BY_WEEK_SQL = f"""
WITH {DATED},
per AS (
  SELECT week_start, product_id, SUM(amount) AS sales_total, COUNT(*) AS purchases FROM weekly GROUP BY ALL
)
SELECT * FROM (
  SELECT week_start,
         CAST(row_number() OVER (PARTITION BY week_start ORDER BY sales_total DESC NULLS LAST, product_id)
              AS INTEGER) AS rank,
         product_id, sales_total, purchases
  FROM per
) WHERE rank <= 10
"""

STORE_BUSIEST_WEEKDAY_SQL = f"""
WITH {DATED},
counts AS (
  SELECT lower(trim(store_id)) AS store, strftime(day, '%a') AS day_of_sales_week, COUNT(*) AS n
  FROM dated WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT store, day_of_sales_week, n AS total FROM counts
QUALIFY n = MAX(n) OVER (PARTITION BY store)
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH p AS (
  SELECT *, {DATE_OF.format('date')} AS day FROM purchases WHERE customer_id IS NOT NULL
)
SELECT customer_id, COUNT(*) AS purchases, SUM({AMOUNT_OF.format('sales')}) AS sales_total,
       MIN(day) AS first_day, MAX(day) AS last_day, COUNT(DISTINCT lower(trim(store_id))) AS stores,
       COUNT(DISTINCT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE)) AS active_weeks,
       COUNT(offer_id) AS redemptions
FROM p GROUP BY customer_id
"""

AGE_BAND_DISTRIBUTION_SQL = f"""
WITH {CURRENT_CUSTOMERS}
SELECT age, age_group, COUNT(*) AS customers FROM current_customers GROUP BY ALL
"""

WEEKLY_SALES_BY_YEAR_SQL = f"""
WITH {DATED}
SELECT CAST(year(day) AS INTEGER) AS year, {WEEK_OF.format('day')} AS week_number, COUNT(*) AS purchases,
       SUM(amount) AS sales_total
FROM dated GROUP BY ALL
"""

CUSTOMER_WEEKLY_SPEND_CHANGE_SQL = f"""
WITH {DATED},
per AS (
  SELECT customer_id, week_start, SUM(amount) AS sales_total FROM weekly WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, week_start, sales_total,
       lag(week_start) OVER (PARTITION BY customer_id ORDER BY week_start) AS prev_week_start,
       lag(sales_total) OVER (PARTITION BY customer_id ORDER BY week_start) AS prev_sales_total,
       sales_total - lag(sales_total) OVER (PARTITION BY customer_id ORDER BY week_start) AS change
FROM per
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
WITH {DATED},
per AS (
  SELECT customer_id, day AS purchase_day, COUNT(*) AS purchases, COALESCE(SUM(amount), 0.0) AS day_total
  FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, SUM(day_total) OVER (PARTITION BY customer_id ORDER BY purchase_day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM per
"""

CUSTOMER_SPEND_RANK_BY_AGE_GROUP_SQL = f"""
WITH {CURRENT_CUSTOMERS},
spend AS (
  SELECT customer_id, SUM({AMOUNT_OF.format('sales')}) AS sales_total FROM purchases GROUP BY customer_id
)
SELECT c.age_group, c.cust_id, s.sales_total,
       CAST(rank() OVER (PARTITION BY c.age_group ORDER BY s.sales_total DESC) AS INTEGER) AS rank
FROM current_customers c JOIN spend s ON s.customer_id = c.cust_id
WHERE s.sales_total IS NOT NULL
"""

SALES_ROLLUP_BY_YEAR_BAND_GENDER_SQL = f"""
WITH {CURRENT_CUSTOMERS}, {DATED},
j AS (
  SELECT CAST(year(d.day) AS INTEGER) AS year, c.age_group, c.gender, d.amount
  FROM dated d LEFT JOIN current_customers c ON d.customer_id = c.cust_id
)
SELECT year, age_group, gender,
       CAST(CASE grouping(year, age_group, gender) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS level,
       COUNT(*) AS purchases, SUM(amount) AS sales_total
FROM j GROUP BY ROLLUP (year, age_group, gender)
"""

COHORT_RETENTION_BY_FIRST_WEEK_SQL = f"""
WITH {DATED},
active AS (SELECT DISTINCT customer_id, week_start FROM weekly WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, MIN(week_start) AS cohort_week FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM first GROUP BY cohort_week)
SELECT f.cohort_week, CAST((a.week_start - f.cohort_week) // 7 AS INTEGER) AS weeks_since,
       COUNT(*) AS active_customers, ANY_VALUE(s.cohort_size) AS cohort_size
FROM active a JOIN first f USING (customer_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2
"""

OFFER_CAMPAIGN_REACH_SQL = f"""
SELECT lower(regexp_replace(offer_name, '^\\s+|\\s+$', '', 'g')) AS campaign,
       COUNT(DISTINCT offer_id) AS offers, COUNT(*) AS sends, COUNT(DISTINCT cust_id) AS recipients,
       MIN({DATE_OF.format('begin_date')}) AS first_begin, MAX({DATE_OF.format('end_date')}) AS last_end
FROM offer_sends WHERE offer_name IS NOT NULL GROUP BY 1
"""


WEEKDAY_BY_AGE_GROUP_PIVOT_SQL = """
WITH counts AS ({counts})
SELECT age_group,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Sun'), 0) AS sun,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Mon'), 0) AS mon,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Tue'), 0) AS tue,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Wed'), 0) AS wed,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Thu'), 0) AS thu,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Fri'), 0) AS fri,
       COALESCE(SUM(days_count) FILTER (WHERE day_of_sales_week = 'Sat'), 0) AS sat
FROM counts GROUP BY age_group
"""


def _pivot_sql() -> str:
    from basketlens.plans.reports_sql import WEEKDAY_COUNTS_BY_AGE_GROUP_SQL

    return WEEKDAY_BY_AGE_GROUP_PIVOT_SQL.format(counts=WEEKDAY_COUNTS_BY_AGE_GROUP_SQL)


WEEKDAY_BY_AGE_GROUP_PIVOT_SQL = _pivot_sql()

OFFER_SPEND_UPLIFT_SQL = f"""
WITH sends AS (
  SELECT DISTINCT offer_id, cust_id, {DATE_OF.format('begin_date')} AS b, {DATE_OF.format('end_date')} AS e
  FROM offer_sends WHERE cust_id IS NOT NULL
),
live AS (SELECT * FROM sends WHERE b <= e),
spend AS (
  SELECT customer_id, {DATE_OF.format('date')} AS day, {AMOUNT_OF.format('sales')} AS amount
  FROM purchases WHERE customer_id IS NOT NULL
),
per_send AS (
  SELECT s.offer_id, s.cust_id, s.b, s.e,
         COALESCE(SUM(p.amount) FILTER (WHERE p.day BETWEEN s.b AND s.e), 0.0) AS during,
         COALESCE(SUM(p.amount) FILTER (WHERE p.day BETWEEN s.b - INTERVAL 28 DAY AND s.b - INTERVAL 1 DAY), 0.0)
           AS before
  FROM live s LEFT JOIN spend p ON p.customer_id = s.cust_id AND p.day BETWEEN s.b - INTERVAL 28 DAY AND s.e
  GROUP BY ALL
),
weekly AS (
  SELECT offer_id, during * 7 / (e - b + 1) AS during_weekly, before * 7 / 28 AS before_weekly FROM per_send
),
per_offer AS (
  SELECT offer_id, COUNT(*) AS sends, AVG(during_weekly) AS weekly_spend_during,
         AVG(before_weekly) AS weekly_spend_before
  FROM weekly GROUP BY offer_id
)
SELECT *, CASE WHEN weekly_spend_before > 0 THEN weekly_spend_during / weekly_spend_before - 1 END AS uplift
FROM per_offer
"""

CUSTOMER_LAPSE_FLAGS_SQL = f"""
WITH {CURRENT_CUSTOMERS}, {DATED},
last_days AS (
  SELECT customer_id, MAX(day) AS last_day FROM dated
  WHERE customer_id IS NOT NULL AND day <= DATE '2022-12-31' GROUP BY customer_id
),
flagged AS (
  SELECT c.age_group, l.last_day, DATE '2022-12-31' - 91 AS cutoff
  FROM current_customers c LEFT JOIN last_days l ON c.cust_id = l.customer_id
),
counted AS (
  SELECT age_group, COUNT(*) AS customers, COUNT(*) FILTER (WHERE last_day IS NULL) AS never_bought,
         COUNT(*) FILTER (WHERE last_day < cutoff) AS lapsed, COUNT(*) FILTER (WHERE last_day >= cutoff) AS active
  FROM flagged GROUP BY age_group
)
SELECT *, CASE WHEN customers - never_bought > 0 THEN lapsed / (customers - never_bought) END AS lapse_rate
FROM counted
"""

STORE_WEEKLY_RETURNS_BY_PRODUCT_SQL = f"""
WITH {DATED},
per AS (
  SELECT week_start, lower(trim(store_id)) AS store, product_id,
         COUNT(*) FILTER (WHERE amount < 0) AS returns,
         COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0.0) AS returned,
         COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0.0) AS sales_total
  FROM weekly GROUP BY ALL
)
SELECT *, CASE WHEN sales_total > 0 THEN returned / sales_total END AS return_share
FROM per WHERE returns > 0
"""

WEEKLY_SALES_RESTATEMENTS_SQL = f"""
WITH {DATED},
grid AS (
  SELECT week_start, k AS weeks_later, week_start + 7 * k AS known_on
  FROM (SELECT DISTINCT week_start FROM weekly), (SELECT CAST(unnest(range(1, 14)) AS INTEGER) AS k)
),
known AS (
  SELECT d.known_on, p.transaction_id, p.received_at
  FROM (SELECT DISTINCT known_on FROM grid) d JOIN purchases p ON p.received_at < d.known_on
  QUALIFY row_number() OVER (PARTITION BY d.known_on, p.transaction_id ORDER BY p.received_at DESC) = 1
),
records AS (SELECT DISTINCT transaction_id, received_at, week_start, amount FROM weekly),
counting AS (
  SELECT k.known_on, r.week_start, r.amount FROM known k JOIN records r USING (transaction_id, received_at)
)
SELECT g.week_start, g.weeks_later, COUNT(c.week_start) AS purchases, COALESCE(SUM(c.amount), 0.0) AS sales_total
FROM grid g LEFT JOIN counting c ON c.known_on = g.known_on AND c.week_start = g.week_start
GROUP BY ALL
"""
