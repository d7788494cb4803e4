"""Reference SQL for the report jobs, written in the plain join form for DuckDB.

Each constant computes the same rows as the job of the same name over views
named after the delivered tables (``shoppers``, ``offer_sends``,
``purchases``, ``week_list``).  They join row by row, exactly as the reports
are defined, so they check the pre-aggregated Spark plans independently.
"""

# Date text to DATE: four-digit year, one- or two-digit month and day, then nothing, space or T.
DATE_OF = "TRY_CAST(regexp_extract({0}, '^\\s*(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(?:[\\sT]|$)', 1) AS DATE)"
# Birth date text to DATE: the day must not be followed by another digit.
BIRTH_DATE_OF = "TRY_CAST(regexp_extract({0}, '^\\s*(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(?:\\D|$)', 1) AS DATE)"
# Sunday-start week number: day of the year of the Saturday on or after the day, divided by 7, rounded up.
WEEK_OF = "CAST((dayofyear(({0}) + CAST(6 - dayofweek({0}) AS INTEGER)) + 6) // 7 AS INTEGER)"
AMOUNT_OF = (
    "CASE WHEN regexp_matches(trim({0}), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$') "
    "THEN TRY_CAST(trim({0}) AS DOUBLE) END"
)
AGE_BAND_OF = (
    "CASE WHEN {0} BETWEEN 15 AND 20 THEN '20_age_group' WHEN {0} BETWEEN 22 AND 25 THEN '25_age_group' "
    "WHEN {0} BETWEEN 26 AND 31 THEN '30_age_group' ELSE 'unknown' END"
)

ENRICHED_CUSTOMERS = f"""
customers AS (
  SELECT cust_id, cust_name, cust_dob, gender,
         CASE WHEN {BIRTH_DATE_OF.format('cust_dob')} IS NULL THEN error('invalid birth date')
              ELSE CAST(2022 - year({BIRTH_DATE_OF.format('cust_dob')}) AS INTEGER) END AS age
  FROM shoppers
),
enriched_customers AS (
  SELECT *, {AGE_BAND_OF.format('age')} AS age_group FROM customers
)"""

ENRICHED_TRANSACTIONS = f"""
tx_dates AS (
  SELECT transaction_id, customer_id, product_id, store_id, offer_id, sales, date,
         {DATE_OF.format('date')} AS d
  FROM purchases
),
enriched_transactions AS (
  SELECT transaction_id, customer_id, product_id, store_id, offer_id, sales, date,
         {WEEK_OF.format('d')} AS sales_week_number, strftime(d, '%a') AS day_of_sales_week
  FROM tx_dates
)"""

OFFER_WEEKS = f"""
weeks AS (
  SELECT CASE WHEN regexp_matches(trim(number), '^[+-]?\\d+$') THEN TRY_CAST(trim(number) AS INTEGER) END
         AS week_number
  FROM week_list
),
offer_bounds AS (
  SELECT offer_id, offer_name, cust_id, begin_date, end_date,
         {WEEK_OF.format(DATE_OF.format('begin_date'))} AS begin_week_number,
         {WEEK_OF.format(DATE_OF.format('end_date'))} AS end_week_number
  FROM offer_sends
),
offer_weeks AS (
  SELECT w.week_number, o.*
  FROM offer_bounds o JOIN weeks w ON w.week_number BETWEEN o.begin_week_number AND o.end_week_number
)"""

CUSTOMER_WEEKLY = f"""
customer_weekly AS (
  SELECT t.sales_week_number, t.customer_id, c.age, c.age_group,
         SUM({AMOUNT_OF.format('t.sales')}) AS sales_sum,
         CAST(COUNT(o.offer_id) AS BIGINT) AS offer_received_count,
         CAST(COUNT(t.offer_id) AS BIGINT) AS offer_redeemed_count,
         CAST(COUNT(t.sales_week_number) AS BIGINT) AS no_of_visit
  FROM enriched_transactions t
  LEFT JOIN offer_weeks o ON t.sales_week_number = o.week_number AND t.customer_id = o.cust_id
  LEFT JOIN enriched_customers c ON t.customer_id = c.cust_id
  GROUP BY ALL
)"""

CUSTOMER_WEEKLY_STATUS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {CUSTOMER_WEEKLY}
SELECT * FROM customer_weekly
"""

OVERALL_WEEKLY = """
overall_weekly AS (
  SELECT sales_week_number, CAST(COUNT(customer_id) AS INTEGER) AS customer_count,
         CAST(SUM(offer_received_count) AS BIGINT) AS total_offer_received,
         CAST(SUM(offer_redeemed_count) AS BIGINT) AS total_offer_redeemed,
         SUM(sales_sum) AS total_amount, CAST(SUM(no_of_visit) AS BIGINT) AS no_of_visit
  FROM customer_weekly GROUP BY sales_week_number
)"""

OVERALL_WEEKLY_STATUS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {CUSTOMER_WEEKLY}, {OVERALL_WEEKLY}
SELECT * FROM overall_weekly
"""

WEEKDAY_COUNTS = """
banded AS (
  SELECT t.*, c.age_group FROM enriched_transactions t JOIN enriched_customers c ON t.customer_id = c.cust_id
),
weekday_counts AS (
  SELECT day_of_sales_week, age_group, CAST(COUNT(day_of_sales_week) AS BIGINT) AS days_count
  FROM banded GROUP BY day_of_sales_week, age_group
)"""

WEEKDAY_COUNTS_BY_AGE_GROUP_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {WEEKDAY_COUNTS}
SELECT * FROM weekday_counts
"""

BUSIEST_WEEKDAY_BY_AGE_GROUP_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {WEEKDAY_COUNTS},
peak AS (SELECT age_group, MAX(days_count) AS total FROM weekday_counts GROUP BY age_group)
SELECT w.day_of_sales_week, w.age_group, p.total
FROM weekday_counts w JOIN peak p ON w.age_group = p.age_group AND w.days_count = p.total
"""

EXPAND_OFFER_WEEKS_SQL = f"""
WITH {OFFER_WEEKS}
SELECT week_number, offer_id, offer_name, cust_id, begin_date, end_date, begin_week_number, end_week_number
FROM offer_weeks
"""

ENRICH_CUSTOMERS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}
SELECT cust_id, cust_name, cust_dob, gender, age, age_group FROM enriched_customers
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH {ENRICHED_TRANSACTIONS}
SELECT * FROM enriched_transactions
"""

BAND_TRANSACTIONS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}
SELECT t.*, c.age_group FROM enriched_transactions t JOIN enriched_customers c ON t.customer_id = c.cust_id
"""

READ_WEEK_LIST_SQL = """
SELECT CASE WHEN regexp_matches(trim(number), '^[+-]?\\d+$') THEN TRY_CAST(trim(number) AS INTEGER) END
       AS week_number
FROM week_list
"""

PREVIEW_CUSTOMER_WEEKLY_STATUS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {CUSTOMER_WEEKLY}
SELECT CAST(row_number() OVER (ORDER BY sales_week_number NULLS FIRST,
         CASE WHEN regexp_matches(customer_id, '^[+-]?\\d+$') THEN TRY_CAST(customer_id AS INTEGER) END NULLS FIRST,
         customer_id NULLS FIRST, age NULLS FIRST, age_group NULLS FIRST) AS INTEGER) AS rank, *
FROM customer_weekly
ORDER BY rank LIMIT 20
"""

PREVIEW_OVERALL_WEEKLY_STATUS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {CUSTOMER_WEEKLY}, {OVERALL_WEEKLY}
SELECT CAST(row_number() OVER (ORDER BY sales_week_number NULLS FIRST) AS INTEGER) AS rank, *
FROM overall_weekly ORDER BY rank LIMIT 20
"""

CUSTOMER_WEEKLY_STATUS_SINGLE_COUNT_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS},
per_week AS (
  SELECT sales_week_number, customer_id, SUM({AMOUNT_OF.format('sales')}) AS s,
         COUNT(offer_id) AS r, COUNT(sales_week_number) AS v
  FROM enriched_transactions GROUP BY sales_week_number, customer_id
),
received AS (
  SELECT week_number, cust_id, COUNT(offer_id) AS k FROM offer_weeks GROUP BY week_number, cust_id
)
SELECT p.sales_week_number, p.customer_id, c.age, c.age_group,
       SUM(p.s) AS sales_sum, CAST(SUM(COALESCE(o.k, 0)) AS BIGINT) AS offer_received_count,
       CAST(SUM(p.r) AS BIGINT) AS offer_redeemed_count, CAST(SUM(p.v) AS BIGINT) AS no_of_visit
FROM per_week p
LEFT JOIN received o ON p.sales_week_number = o.week_number AND p.customer_id = o.cust_id
LEFT JOIN enriched_customers c ON p.customer_id = c.cust_id
GROUP BY ALL
"""

YEAR_AWARE_CUSTOMER_WEEKLY_STATUS_SQL = f"""
WITH {ENRICHED_CUSTOMERS},
tx AS (
  SELECT customer_id, offer_id, sales, {DATE_OF.format('date')} AS d FROM purchases
),
txw AS (
  SELECT *, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start FROM tx
),
offers AS (
  SELECT offer_id, cust_id, {DATE_OF.format('begin_date')} AS b, {DATE_OF.format('end_date')} AS e FROM offer_sends
),
live AS (
  SELECT offer_id, cust_id, CAST(b - CAST(dayofweek(b) AS INTEGER) AS DATE) AS wb,
         CAST(e - CAST(dayofweek(e) AS INTEGER) AS DATE) AS we
  FROM offers WHERE b <= e
)
SELECT t.week_start, t.customer_id, c.age, c.age_group,
       SUM({AMOUNT_OF.format('t.sales')}) AS sales_sum,
       CAST(COUNT(o.offer_id) AS BIGINT) AS offer_received_count,
       CAST(COUNT(t.offer_id) AS BIGINT) AS offer_redeemed_count,
       CAST(COUNT(t.week_start) AS BIGINT) AS no_of_visit
FROM txw t
LEFT JOIN live o ON t.customer_id = o.cust_id AND t.week_start BETWEEN o.wb AND o.we
LEFT JOIN enriched_customers c ON t.customer_id = c.cust_id
GROUP BY ALL
"""

# Report 1 on purchases reduced to the latest record per transaction id, under its own CTE names.
_DEDUPED = """
deduped_purchases AS (
  SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
),"""
_DEDUPED_WEEKLY = (
    ENRICHED_TRANSACTIONS.replace("FROM purchases", "FROM deduped_purchases")
    .replace("tx_dates", "dd_tx_dates")
    .replace("enriched_transactions", "dd_enriched_transactions")
    + ","
    + CUSTOMER_WEEKLY.replace("customer_weekly AS", "dd_customer_weekly AS").replace(
        "FROM enriched_transactions", "FROM dd_enriched_transactions"
    )
)

RECONCILE_CUSTOMER_WEEKLY_STATUS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {CUSTOMER_WEEKLY}, {_DEDUPED} {_DEDUPED_WEEKLY}
SELECT DISTINCT a.* FROM customer_weekly a
WHERE NOT EXISTS (
  SELECT 1 FROM dd_customer_weekly b
  WHERE a.sales_week_number IS NOT DISTINCT FROM b.sales_week_number
    AND a.customer_id IS NOT DISTINCT FROM b.customer_id
    AND a.age IS NOT DISTINCT FROM b.age AND a.age_group IS NOT DISTINCT FROM b.age_group
    AND a.offer_received_count = b.offer_received_count AND a.offer_redeemed_count = b.offer_redeemed_count
    AND a.no_of_visit = b.no_of_visit
    AND ((a.sales_sum IS NULL AND b.sales_sum IS NULL)
         OR abs(a.sales_sum - b.sales_sum) <= 1e-9 * greatest(abs(a.sales_sum), abs(b.sales_sum)))
)
"""

OFFER_WEEK_BOUNDS_SQL = f"""
WITH {OFFER_WEEKS}
SELECT * FROM offer_bounds
"""

ACTIVE_OFFER_ROWS = f"""
active_offer_rows AS (
  SELECT t.sales_week_number, {AMOUNT_OF.format('t.sales')} AS sales, t.customer_id,
         o.offer_id AS offer_received, t.offer_id AS offer_redeemed
  FROM enriched_transactions t
  LEFT JOIN offer_weeks o ON t.sales_week_number = o.week_number AND t.customer_id = o.cust_id
)"""

JOIN_ACTIVE_OFFERS_SQL = f"""
WITH {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {ACTIVE_OFFER_ROWS}
SELECT * FROM active_offer_rows
"""

JOIN_DEMOGRAPHICS_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, {ACTIVE_OFFER_ROWS}
SELECT a.*, c.age, c.age_group
FROM active_offer_rows a LEFT JOIN enriched_customers c ON a.customer_id = c.cust_id
"""

PEAK_WEEKDAY_COUNT_SQL = f"""
WITH {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {WEEKDAY_COUNTS}
SELECT age_group, MAX(days_count) AS total FROM weekday_counts GROUP BY age_group
"""

SORT_CUSTOMER_WEEKLY_SQL = CUSTOMER_WEEKLY_STATUS_SQL
SORT_OVERALL_WEEKLY_SQL = OVERALL_WEEKLY_STATUS_SQL
