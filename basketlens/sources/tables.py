"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as written.

    With ``partition_by``, only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so a rerun replaces whole partitions and
    never appends.  Reading the written table back cuts the lineage: later
    steps start from the files, not from a recomputation.
    """
    if partition_by:
        # Gather each partition value's rows into few tasks (split again by adaptive execution when
        # one value is large), so each table partition gets few files instead of one per task.
        df_to_write = df.hint("rebalance", *partition_by)
    else:
        df_to_write = df
    writer = df_to_write.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
