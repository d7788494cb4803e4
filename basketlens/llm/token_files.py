"""Corpora as token ids in ORC files.

A file holds documents in ascending ``doc_id`` order.  ORC stores the ids with integer run-length encoding, keeps
minima and maxima of ``doc_id`` per stripe and row group, and gets a Bloom filter on ``doc_id``: a filter on it
reads only stripes that may hold the document, and Spark reads different stripes in parallel.

The folder ``tokens`` holds these files.  Beside it, the small table ``starts`` says how many ids come before those of
each file, so that places in the whole corpus are known without moving any tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.token_ids import encoder_for
from basketlens.llm.words import document_blocks, nullable_ids

_ENCODE_BYTES = 4 << 20
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, special_as_text: bool = False
) -> None:
    """Write the token ids of every document to ORC files under the new folder ``path``.

    Each text is encoded whole, without special tokens around it, and followed by ``end_id``; a null or empty text is
    just that id.  Names of special tokens in a text become those tokens unless ``special_as_text``.  Rows are ordered
    by ``doc_id``, nulls first; rows that repeat an id are all kept, side by side.  An empty table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = encoder_for(tokenizer_file, special_as_text), TaskContext.get().partitionId(), 0
        for ids, texts in document_blocks(batches, _ENCODE_BYTES):
            tokens = [np.append(t, np.uint32(end_id)) for t in encoder.encode(texts)]
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
            yield pa.RecordBatch.from_arrays(
                [
                    nullable_ids(ids),
                    pa.array(np.full(len(ids), shard, np.int32)),
                    pa.array(written + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(bounds.astype(np.int32), np.concatenate(tokens).astype(np.int32)),
                ],
                ["doc_id", "shard", "shard_start", "n_tokens", "tokens"],
            )
            written += int(bounds[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"
    tokens = os.path.join(path, "tokens")
    ordered.mapInArrow(encode, schema).write.options(**_ORC_OPTIONS).orc(tokens)
    # One row per writing task, so the running total over all of them stays small.
    shards = docs.sparkSession.read.orc(tokens).groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = F.sum("shard_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    starts.write.parquet(os.path.join(path, "starts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens`` of every document."""
    rows = spark.read.orc(os.path.join(path, "tokens"))
    # Spark knows the size of this table from its file, and sends it to the tokens instead of shuffling them.
    starts = spark.read.parquet(os.path.join(path, "starts"))
    return rows.join(starts, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, bounds = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    ordered = tokens.select("doc_id", "start", "n_tokens", "tokens")
    return ordered.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
