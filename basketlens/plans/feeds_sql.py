"""Reference SQL for the feed jobs, for DuckDB over a ``feed_lines`` view.

Fields are split with one regular expression per line: each field follows a
comma (one is prepended), and is a double-quoted text with doubled quotes
inside, a quote left open to the end of the line, or a run of non-comma
characters.
"""

# Line text without one trailing carriage return.
LINE_TEXT = "CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END"
# Raw fields of the line text, quotes still on.
RAW_FIELDS = "regexp_extract_all(',' || {0}, ',(\"(?:[^\"]|\"\")*\"|\"(?:[^\"]|\"\")*$|[^,]*)', 1)"
# A field without enclosing quotes and with doubled quotes undone; empty is NULL.
UNQUOTE = (
    "list_transform({0}, lambda f: nullif(CASE WHEN length(f) >= 2 AND prefix(f, '\"') AND suffix(f, '\"') "
    "THEN replace(f[2:length(f) - 1], '\"\"', '\"') WHEN prefix(f, '\"') THEN replace(f[2:], '\"\"', '\"') "
    "ELSE f END, ''))"
)

SPLIT_LINES = f"""
texts AS (
  SELECT line_id, feed, file_name, line_no, {LINE_TEXT} AS text FROM feed_lines
),
split AS (
  SELECT *, CASE WHEN length(text) > 0 THEN {UNQUOTE.format(RAW_FIELDS.format('text'))} END AS fields
  FROM texts
),
counted AS (
  SELECT *, CAST(COALESCE(len(fields), 0) AS INTEGER) AS field_count,
         CASE feed WHEN 'customers' THEN 4 WHEN 'offers' THEN 5 WHEN 'transactions' THEN 7 END AS expected
  FROM split
)"""

LOAD_CUSTOMER_FEED_SQL = f"""
WITH {SPLIT_LINES}
SELECT file_name, line_no, fields[1] AS cust_id, fields[2] AS cust_name, fields[3] AS cust_dob, fields[4] AS gender
FROM counted WHERE feed = 'customers' AND field_count = 4
"""

LOAD_OFFER_FEED_SQL = f"""
WITH {SPLIT_LINES}
SELECT file_name, line_no, fields[1] AS offer_id, fields[2] AS offer_name, fields[3] AS cust_id,
       fields[4] AS begin_date, fields[5] AS end_date
FROM counted WHERE feed = 'offers' AND field_count = 5
"""

LOAD_TRANSACTION_FEED_SQL = f"""
WITH {SPLIT_LINES}
SELECT file_name, line_no, fields[1] AS transaction_id, fields[2] AS customer_id, fields[3] AS product_id,
       fields[4] AS store_id, fields[5] AS offer_id, fields[6] AS sales, fields[7] AS date
FROM counted WHERE feed = 'transactions' AND field_count = 7
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {SPLIT_LINES}
SELECT line_id, feed, file_name, line_no, field_count,
       CASE WHEN length(text) = 0 THEN 'empty' WHEN field_count < expected THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason
FROM counted WHERE expected IS NOT NULL AND (length(text) = 0 OR field_count <> expected)
"""

VALIDATE_BIRTH_DATES_SQL = f"""
WITH {SPLIT_LINES}
SELECT file_name, line_no, fields[1] AS cust_id, fields[3] AS cust_dob
FROM counted
WHERE feed = 'customers' AND field_count = 4
  AND TRY_CAST(regexp_extract(fields[3], '^\\s*(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(?:\\D|$)', 1) AS DATE) IS NULL
"""

FEED_FILE_SUMMARY_SQL = f"""
WITH {SPLIT_LINES},
classified AS (
  SELECT *, CASE WHEN length(text) = 0 THEN 'empty' WHEN field_count < expected THEN 'too_few'
                 WHEN field_count > expected THEN 'too_many' ELSE 'kept' END AS status
  FROM counted WHERE expected IS NOT NULL
)
SELECT feed, file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE status = 'kept') AS kept,
       COUNT(*) FILTER (WHERE status = 'empty') AS empty, COUNT(*) FILTER (WHERE status = 'too_few') AS too_few,
       COUNT(*) FILTER (WHERE status = 'too_many') AS too_many,
       COUNT(*) FILTER (WHERE status = 'kept' AND fields[1] =
         CASE feed WHEN 'customers' THEN 'cust_id' WHEN 'offers' THEN 'offer_id' ELSE 'transaction_id' END)
         AS header_lines
FROM classified GROUP BY feed, file_name
"""

FEED_TABLES = """
shoppers AS (
  SELECT fields[1] AS cust_id, fields[2] AS cust_name, fields[3] AS cust_dob, fields[4] AS gender
  FROM counted WHERE feed = 'customers' AND field_count = 4 {customer_filter}
),
offer_sends AS (
  SELECT fields[1] AS offer_id, fields[2] AS offer_name, fields[3] AS cust_id, fields[4] AS begin_date,
         fields[5] AS end_date
  FROM counted WHERE feed = 'offers' AND field_count = 5
),
purchases AS (
  SELECT fields[1] AS transaction_id, fields[2] AS customer_id, fields[3] AS product_id, fields[4] AS store_id,
         fields[5] AS offer_id, fields[6] AS sales, fields[7] AS date
  FROM counted WHERE feed = 'transactions' AND field_count = 7
)"""


def _reports_over_feeds(customer_filter: str) -> str:
    from basketlens.plans.reports_sql import (
        CUSTOMER_WEEKLY,
        ENRICHED_CUSTOMERS,
        ENRICHED_TRANSACTIONS,
        OFFER_WEEKS,
        OVERALL_WEEKLY,
    )

    tables = FEED_TABLES.format(customer_filter=customer_filter)
    return (
        f"WITH {SPLIT_LINES}, {tables}, {ENRICHED_CUSTOMERS}, {ENRICHED_TRANSACTIONS}, {OFFER_WEEKS}, "
        f"{CUSTOMER_WEEKLY}, {OVERALL_WEEKLY}\nSELECT * FROM overall_weekly\n"
    )


# Report 2 from the delivered lines; DuckDB's error() fails it like the job on an invalid birth date.
CSV_TO_REPORTS_SQL = _reports_over_feeds("")

CSV_TO_REPORTS_QUARANTINED_SQL = _reports_over_feeds(
    "AND TRY_CAST(regexp_extract(fields[3], '^\\s*(\\d{4}-\\d{1,2}-\\d{1,2})(?:\\D|$)', 1) AS DATE) IS NOT NULL"
)

READ_CUSTOMERS_SQL = f"""
WITH {SPLIT_LINES}
SELECT fields[1] AS cust_id, fields[2] AS cust_name, fields[3] AS cust_dob, fields[4] AS gender
FROM counted WHERE feed = 'customers' AND field_count = 4
"""

READ_OFFERS_SQL = f"""
WITH {SPLIT_LINES}
SELECT fields[1] AS offer_id, fields[2] AS offer_name, fields[3] AS cust_id, fields[4] AS begin_date,
       fields[5] AS end_date
FROM counted WHERE feed = 'offers' AND field_count = 5
"""

READ_TRANSACTIONS_SQL = f"""
WITH {SPLIT_LINES}
SELECT fields[1] AS transaction_id, fields[2] AS customer_id, fields[3] AS product_id, fields[4] AS store_id,
       fields[5] AS offer_id, fields[6] AS sales, fields[7] AS date
FROM counted WHERE feed = 'transactions' AND field_count = 7
"""
