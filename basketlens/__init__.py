"""basketlens: retail customer analytics on Spark DataFrames.

From customer deliveries, offers sent to customers, purchase records and a
list of reportable week numbers, the library derives ages, age bands and
Sunday-start retail weeks, expands every offer over the weeks it is live and
builds three reports: weekly status per customer, weekly totals, and the
busiest weekday of each age band.  Around those reports sit the jobs a data
team needs to run them: CSV feed loading with quarantine of bad lines, data
quality checks, deduplication and merges of late or repeated records,
incremental and streaming loads, and customer analytics.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans the whole job and the same code runs on a
laptop or on a cluster.
"""

__version__ = "0.1.0"
