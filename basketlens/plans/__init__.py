"""Runnable jobs.  Each takes a SparkSession and the folder holding the Parquet tables.

The tables are ``shoppers`` (customer deliveries), ``offer_sends`` (offers
sent to customers), ``purchases`` (purchase records as received),
``week_list`` (reportable week numbers) and ``feed_lines`` (raw lines of the
delivered CSV files).  Each job returns a DataFrame; jobs that write tables
put them under the session's shared folder (``spark.checkpoint.dir``).
"""
