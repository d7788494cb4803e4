"""Streaming jobs over purchase records.

Every job has two halves.  The streaming half turns purchase records into
small keyed aggregates: Spark keeps the running aggregate per key in its
state store and, in update mode, each micro-batch emits the keys it changed,
which are written into a keyed table.  The read half turns the keyed table
into the finished result with ordinary batch operators, joined with static
tables where needed.  Nothing is dropped for arriving late: the keys are
chosen so that state grows with the result (customer weeks, store days), not
with the number of records, and every record counts however late it comes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.dates import read_date, week_start
from basketlens.functions.numbers import read_amount
from basketlens.operators import reports
from basketlens.operators.dedupe import latest_per_key
from basketlens.operators.enrich import enrich_transactions
from basketlens.sources.keyed_table import KeyedTable
from basketlens.streaming.sinks import BATCH_COL, batch_tag, start_into_table, with_batch_column


@dataclass
class RunningStream:
    """A started stream and the keyed table it maintains."""

    query: StreamingQuery
    table: KeyedTable

    def state(self) -> DataFrame:
        """Current row per key, without the batch column."""
        return self.table.current().drop(BATCH_COL)


def _start_aggregate(
    spark: SparkSession, aggregated: DataFrame, keys: list[str], folder: str, processing_time: str | None = None
) -> RunningStream:
    table = KeyedTable(spark, os.path.join(folder, "table"), keys, BATCH_COL, with_batch_column(aggregated.schema))
    query = start_into_table(aggregated, table, os.path.join(folder, "checkpoint"), processing_time=processing_time)
    return RunningStream(query, table)


# Purchases kept current per transaction id.

def start_purchase_table(
    spark: SparkSession, purchases: DataFrame, folder: str, processing_time: str | None = None
) -> RunningStream:
    """Keep a table holding the latest received record per transaction id.

    Each micro-batch is reduced to its latest record per id and written under
    its batch id; the table's current row per id is the one with the
    greatest ``received_at`` over all batches, so late and repeated records
    are merged in any order and a replayed batch changes nothing.
    """
    table = KeyedTable(spark, os.path.join(folder, "table"), ["transaction_id"], "received_at", purchases.schema)
    query = start_into_table(
        purchases,
        table,
        os.path.join(folder, "checkpoint"),
        output_mode="append",
        transform=lambda df: latest_per_key(df, ["transaction_id"], "received_at"),
        processing_time=processing_time,
    )
    return RunningStream(query, table)


# Report 1 and report 2.

def customer_week_aggregates(purchases: DataFrame) -> DataFrame:
    """Streaming per (week, customer): rows, sales, redeemed offers and visits."""
    return reports.purchases_per_customer_week(enrich_transactions(purchases))


def _rows_of_latest_batch(keys: list[str]):
    """Combine for tables where each batch rewrites every row of the keys it touches: keep the latest batch's rows."""

    def combine(rows: DataFrame) -> DataFrame:
        latest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
        return rows.withColumn("_latest", latest).where(F.col(BATCH_COL) == F.col("_latest")).drop("_latest")

    return combine


@dataclass
class RunningReports:
    """A started stream keeping reports 1 and 2 as tables."""

    query: StreamingQuery
    customer_weekly: KeyedTable
    overall_weekly: KeyedTable
    static: tuple = ()

    def release(self) -> None:
        """Drop the cached static tables once the stream has stopped."""
        for df in self.static:
            df.unpersist()

    def report1(self) -> DataFrame:
        return self.customer_weekly.current().drop(BATCH_COL)

    def report2(self) -> DataFrame:
        return self.overall_weekly.current().drop(BATCH_COL)


def start_weekly_reports(
    spark: SparkSession,
    purchases: DataFrame,
    folder: str,
    offers_per_week: DataFrame,
    customers_per_band: DataFrame,
    processing_time: str | None = None,
    compact_every: int | None = 50,
) -> RunningReports:
    """Keep reports 1 and 2 as tables that each micro-batch updates where its purchases changed them.

    Spark keeps the running per-(week, customer) purchase aggregates in its
    state store; each batch emits the customer weeks it changed.  Their
    report-1 rows are rebuilt against the static offer and customer tables
    (computed once and kept in memory) and replace the previous rows of
    those customer weeks; report 2 is then recomputed for the weeks touched,
    from the part of report 1 that holds them: its files are sorted by week.
    Every table is written under the batch id, so a replayed batch rewrites
    the same rows.
    """
    # Static sides of the stream-static joins: computed once, kept for every batch; a lost
    # executor recomputes them from the static tables.
    offers_static = offers_per_week.persist()
    customers_static = customers_per_band.persist()
    aggregated = customer_week_aggregates(purchases)
    report_schema = with_batch_column(
        reports.customer_weekly_from_parts(
            spark.createDataFrame([], aggregated.schema), offers_static, customers_static
        ).schema
    )
    weekly = KeyedTable(spark, os.path.join(folder, "customer_weekly_status"), ["sales_week_number", "customer_id"],
                        BATCH_COL, report_schema, combine=_rows_of_latest_batch(["sales_week_number", "customer_id"]),
                        sort_by="sales_week_number")
    overall_schema = with_batch_column(
        reports.overall_weekly_status(spark.createDataFrame([], report_schema).drop(BATCH_COL)).schema
    )
    overall = KeyedTable(spark, os.path.join(folder, "overall_weekly_status"), ["sales_week_number"], BATCH_COL,
                         overall_schema)

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        batch = F.lit(batch_id).cast("long")
        changed.persist()
        rows = reports.customer_weekly_from_parts(changed, offers_static, customers_static)
        weekly.write(rows.withColumn(BATCH_COL, batch), tag)
        touched = [row.week for row in changed.select("week").distinct().collect()]  # at most 53 numbers and NULL
        week = F.col("sales_week_number")
        affected = weekly.current().where(week.isin([w for w in touched if w is not None]) | (week.isNull() & F.lit(None in touched)))
        overall.write(reports.overall_weekly_status(affected).withColumn(BATCH_COL, batch), tag)
        changed.unpersist()
        weekly.compact_if_needed(compact_every)
        overall.compact_if_needed(compact_every)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return RunningReports(writer.start(), weekly, overall, (offers_static, customers_static))


# Report 3.

def _latest_snapshot(rows: DataFrame) -> DataFrame:
    """Combine for tables that each batch rewrites whole: the rows of the latest batch."""
    return rows.where(F.col(BATCH_COL) == rows.agg(F.max(BATCH_COL)).scalar())


@dataclass
class RunningBusiestWeekday:
    """A started stream keeping report 3 as a table."""

    query: StreamingQuery
    weekday_counts: KeyedTable
    busiest_weekday: KeyedTable
    static: tuple = ()

    def release(self) -> None:
        """Drop the cached static customers once the stream has stopped."""
        for df in self.static:
            df.unpersist()

    def report3(self) -> DataFrame:
        return self.busiest_weekday.current().drop(BATCH_COL)


def _sum_weekday_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day_of_sales_week", "age_group").agg(
        F.sum("days_count").alias("days_count"), F.max(BATCH_COL).alias(BATCH_COL)
    )


def start_busiest_weekday_report(
    spark: SparkSession,
    purchases: DataFrame,
    folder: str,
    customers: DataFrame,
    processing_time: str | None = None,
    compact_every: int | None = 50,
) -> RunningBusiestWeekday:
    """Keep report 3, the busiest weekday per age band, as a table each micro-batch rewrites.

    Each batch counts its own purchases per weekday and band against the
    static customers and writes these few rows under its batch id.  Counts
    add up over batches, so report 3 follows from their sum: no batch reads
    the purchases of another, and the stream needs no state.
    """
    customers_static = customers.select("cust_id", "age_group").persist()
    transactions = enrich_transactions(purchases)
    counts_schema = with_batch_column(
        reports.weekday_counts(spark.createDataFrame([], transactions.schema), customers_static).schema
    )
    counts = KeyedTable(spark, os.path.join(folder, "weekday_counts"), ["day_of_sales_week", "age_group"],
                        BATCH_COL, counts_schema, combine=_sum_weekday_counts)
    report_schema = with_batch_column(reports.busiest_weekday(spark.createDataFrame([], counts_schema)).schema)
    report = KeyedTable(spark, os.path.join(folder, "busiest_weekday"), ["age_group", "day_of_sales_week"],
                        BATCH_COL, report_schema, combine=_latest_snapshot)

    def write_batch(arrived: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        batch = F.lit(batch_id).cast("long")
        counts.write(reports.weekday_counts(arrived, customers_static).withColumn(BATCH_COL, batch), tag)
        report.write(reports.busiest_weekday(counts.current()).withColumn(BATCH_COL, batch), tag)
        counts.compact_if_needed(compact_every)
        report.compact_if_needed(compact_every)

    writer = (
        transactions.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return RunningBusiestWeekday(writer.start(), counts, report, (customers_static,))


# On-time daily store sales with a side table of late records.

def _sum_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("purchase_day", "store_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("sales_total").alias("sales_total"),
        F.max(BATCH_COL).alias(BATCH_COL),
    )


def start_daily_store_sales(
    spark: SparkSession,
    purchases: DataFrame,
    folder: str,
    processing_time: str | None = None,
    grace_days: int = 3,
    compact_every: int | None = 50,
) -> RunningStream:
    """Daily sales per store counting only records received before their purchase day plus ``grace_days``.

    A record's lateness is known from the record alone, so each micro-batch
    splits itself: on-time records are summed per (day, store) into additive
    partial rows, late and undated records go to the ``late`` side table.
    Both are written under the batch id, so a replayed batch overwrites its
    own output.  The result sums the partial rows; compaction sums them into
    a base every ``compact_every`` batches.
    """
    day = read_date("date")
    deadline = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(grace_days))
    marked = purchases.withColumn("purchase_day", day).withColumn(
        "on_time", F.coalesce(F.col("received_at") < deadline, F.lit(False))
    )
    partial_schema = (
        spark.createDataFrame([], "purchase_day date, store_id string, purchases bigint, sales_total double")
    ).schema
    partials = KeyedTable(spark, os.path.join(folder, "table"), ["purchase_day", "store_id"], BATCH_COL,
                          with_batch_column(partial_schema), combine=_sum_partials)
    late = KeyedTable(spark, os.path.join(folder, "late"), ["transaction_id"], "received_at", purchases.schema)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        on_time = df.where("on_time").groupBy("purchase_day", "store_id").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum(read_amount("sales")).alias("sales_total")
        )
        partials.write(on_time.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), batch_tag(batch_id))
        late.write(df.where(~F.col("on_time")).select(*purchases.columns), batch_tag(batch_id))
        df.unpersist()
        partials.compact_if_needed(compact_every)

    writer = (
        marked.writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    return RunningStream(query, partials)


def daily_store_sales_view(partials: KeyedTable) -> DataFrame:
    return partials.current().drop(BATCH_COL)


# Lateness of arrivals.

LATENESS_BUCKETS = (
    # (bucket, lateness below this many days); anything later is 'later'.
    ("same_or_next_day", 2),
    ("up_to_week", 7),
    ("up_to_month", 30),
)


def lateness_bucket(received_at="received_at", date="date") -> F.Column:
    """Bucket of how long after the start of its purchase day a record arrived; ``undated`` if unreadable."""
    day = read_date(date)
    lateness = F.col(received_at) - day.cast("timestamp_ntz")
    expr = F.when(day.isNull(), F.lit("undated"))
    for name, days in LATENESS_BUCKETS:
        expr = expr.when(lateness < F.make_dt_interval(F.lit(days)), F.lit(name))
    return expr.otherwise(F.lit("later"))


def start_lateness_counts(
    spark: SparkSession, purchases: DataFrame, folder: str, processing_time: str | None = None
) -> RunningStream:
    counts = purchases.groupBy(
        F.to_date("received_at").alias("arrival_day"), lateness_bucket().alias("bucket")
    ).agg(F.count(F.lit(1)).alias("records"))
    return _start_aggregate(spark, counts, ["arrival_day", "bucket"], folder, processing_time)


# Shopping streaks.

def start_customer_days(
    spark: SparkSession, purchases: DataFrame, folder: str, processing_time: str | None = None
) -> RunningStream:
    per_day = (
        purchases.withColumn("day", read_date("date"))
        .where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("customer_id", "day")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(read_amount("sales")).alias("sales_total"))
    )
    return _start_aggregate(spark, per_day, ["customer_id", "day"], folder, processing_time)


def shopping_streaks(customer_days: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Session windows over purchase days: maximal runs whose consecutive days are at most ``max_gap_days`` apart.

    Computed from one row per customer and day, so a window partition holds
    at most one row per calendar day of a customer, whatever the purchase
    volume, and the result does not depend on arrival order.
    """
    w = Window.partitionBy("customer_id").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(w))
    starts = customer_days.withColumn("new_streak", F.when(gap.isNull() | (gap > max_gap_days), 1).otherwise(0))
    numbered = starts.withColumn("streak", F.sum("new_streak").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", "streak").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("sales_total").alias("sales_total"),
    ).drop("streak")


# Daily offer redemptions.

def start_offer_redemptions(
    spark: SparkSession, purchases: DataFrame, folder: str, processing_time: str | None = None
) -> RunningStream:
    """Daily tumbling windows of redemptions per offer and customer."""
    used = purchases.withColumn("ts", read_date("date").cast("timestamp_ntz")).where(
        F.col("offer_id").isNotNull() & F.col("ts").isNotNull()
    )
    counts = used.groupBy(F.window("ts", "1 day").alias("w"), "offer_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(read_amount("sales")).alias("s")
    ).select(F.to_date(F.col("w.start")).alias("purchase_day"), "offer_id", "customer_id", "n", "s")
    return _start_aggregate(spark, counts, ["purchase_day", "offer_id", "customer_id"], folder, processing_time)


def offer_redemptions_view(state: DataFrame) -> DataFrame:
    return state.groupBy("purchase_day", "offer_id").agg(
        F.sum("n").cast("bigint").alias("redemptions"),
        F.count("customer_id").alias("customers"),
        F.sum("s").alias("sales_total"),
    )


# Weekly active customers.

def start_weekly_buyers(
    spark: SparkSession, purchases: DataFrame, folder: str, processing_time: str | None = None
) -> RunningStream:
    buyers = (
        purchases.withColumn("day", read_date("date"))
        .where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
        .groupBy(week_start("day").alias("week_start"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _start_aggregate(spark, buyers, ["week_start", "customer_id"], folder, processing_time)


def weekly_active_view(state: DataFrame) -> DataFrame:
    return state.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("n").cast("bigint").alias("purchases")
    )
