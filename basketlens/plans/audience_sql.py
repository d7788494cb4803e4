"""Reference SQL for the jobs that count different people."""

from basketlens.plans.reports_sql import DATE_OF

CUSTOMERS_OVER_ANY_WEEKS_SQL = f"""
WITH d AS (SELECT customer_id, {DATE_OF.format('date')} AS day FROM purchases WHERE customer_id IS NOT NULL),
w AS (SELECT DISTINCT customer_id, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week FROM d WHERE day IS NOT NULL),
c AS (SELECT DISTINCT week FROM w)
SELECT a.week AS first_week, b.week AS last_week, COUNT(DISTINCT w.customer_id) AS customers
FROM c a JOIN c b ON a.week <= b.week JOIN w ON w.week BETWEEN a.week AND b.week
GROUP BY ALL
"""

OFFER_AUDIENCE_OVERLAP_SQL = r"""
WITH s AS (
  SELECT DISTINCT lower(regexp_replace(offer_name, '^\s+|\s+$', '', 'g')) AS campaign, cust_id
  FROM offer_sends WHERE offer_name IS NOT NULL AND cust_id IS NOT NULL
),
n AS (SELECT campaign, COUNT(*) AS recipients FROM s GROUP BY campaign)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, na.recipients, nb.recipients, COUNT(*) AS shared_recipients
FROM s a JOIN s b ON a.cust_id = b.cust_id AND a.campaign < b.campaign
JOIN n na ON na.campaign = a.campaign JOIN n nb ON nb.campaign = b.campaign
GROUP BY ALL
"""
