"""Running a stream into a keyed table, exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.sources.keyed_table import KeyedTable

BATCH_COL = "_batch"


def with_batch_column(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), False)])


def batch_tag(batch_id: int) -> str:
    return f"{batch_id:012d}"


def start_into_table(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    output_mode: str = "update",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Start ``stream`` writing each micro-batch's rows (after ``transform``) into ``table``.

    Rows get the batch id in ``_batch``; with update-mode aggregations the
    table's current row per key is the latest aggregate value.  Progress and
    any aggregation state live under ``checkpoint``.  The table is compacted
    once ``compact_every`` batches have accumulated.
    """

    def write_batch(df: DataFrame, batch_id: int) -> None:
        rows = df if transform is None else transform(df)
        table.write(rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), batch_tag(batch_id))
        table.compact_if_needed(compact_every)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
