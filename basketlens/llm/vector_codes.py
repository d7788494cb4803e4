"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so codebooks and codes don't depend on how Spark deals out the rows.  The nearest entry
is found by equal-average search.  Entries are sorted by the sum of their components.  By the Cauchy-Schwarz
inequality, two vectors of dimension d whose sums differ by g are at least g * g / d apart (squared), so a search that
starts at a part's own sum and moves outward can stop as soon as that bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import new_output_dir
from basketlens.sources.tables import write_table

_SUM_BITS = 30  # of a part's component sum, so that squares and their sums fit 64 bits
_HEX = np.frombuffer(b"".join(b"%02x" % i for i in range(256)), "S2")


@dataclass
class VectorCodes:
    """``codes``: ``vec_id``, ``label``, ``code`` and ``error``; ``codebooks``: part x entry x component."""

    codes: DataFrame
    codebooks: np.ndarray

    def codebooks_sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` to each of ``parts`` (rows), the lower one in a tie, and its squared distance."""
    dimension, far = parts.shape[1], np.int64(1) << 40
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = np.concatenate([[-far], entries.sum(axis=1)[order], [far]])
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    nearest = np.full(len(parts), len(entries))
    best = np.full(len(parts), (1 << 62) // dimension)
    rows = np.arange(len(parts))
    while len(rows):
        down, up = own[rows] - sums[below[rows]], sums[above[rows]] - own[rows]
        gap, lower = np.minimum(down, up), down <= up
        near = gap <= 1 << _SUM_BITS + 1  # else no entry is left on either side
        near[near] = gap[near] ** 2 <= best[rows[near]] * dimension
        rows, lower = rows[near], lower[near]
        entry = order[np.where(lower, below[rows], above[rows]) - 1]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < nearest[rows]))
        nearest[rows[better]], best[rows[better]] = entry[better], distance[better]
        below[rows] -= lower
        above[rows] += ~lower
    return nearest, best


def _integer_vectors(embeddings: DataFrame, scale: int, parts: int) -> DataFrame:
    """Whole vectors as packed integers, without those that hold a null or a number that isn't finite."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column(2):
                limit = (1 << _SUM_BITS) // max(1, len(vector) // parts)
                scaled = np.floor(np.array(vector.as_py(), np.float64) * scale)
                packed.append(np.clip(scaled, -limit, limit).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["vec_id", "label", "vector"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(pack, f"vec_id long, label {dict(embeddings.dtypes)['label']}, vector binary")


def _parts_of(column: pa.Array, parts: int) -> np.ndarray:
    """Part x vector x component."""
    vectors = np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)
    return vectors.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, size, dimension = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            for part, own in enumerate(_parts_of(batch.column(0), parts)):
                nearest = nearest_entries(own, codebooks[part])[0]
                np.add.at(sums[part], nearest, own)
                counts[part] += np.bincount(nearest, minlength=size)
        entries = np.arange(parts * size)
        columns = [entries, counts.ravel(), pa.array(list(sums.reshape(parts * size, dimension)), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "members", "sums"])

    added = vectors.select("vector").mapInArrow(add_up, "entry long, members long, sums array<long>")
    added = added.select("entry", "members", F.posexplode("sums").alias("place", "total")).where("members > 0")
    # One row for each number of the codebooks.
    totals = added.groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    following = codebooks.reshape(parts * size, dimension).copy()
    for row in totals.collect():
        following[row.entry, row.place] = row.total // row.members
    return following.reshape(codebooks.shape)


def compress_vectors(
    embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> VectorCodes:
    """Learn a codebook for each of ``parts`` equal parts of the vectors, and code every vector with them.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  Components are scaled by ``scale`` and rounded down.
    The codebooks start as the parts of the ``entries`` smallest ids and are improved in ``rounds``.  ``code`` has two
    hexadecimal digits for each part, ``error`` is the squared distance of the scaled vector to its coded form.

    Vectors that are null or empty, or hold a null or a number that isn't finite, are left out.  With fewer vectors
    than ``entries``, each has its own entry; without any, there are no codes.  Rows may repeat.  A null id comes last.
    Components so large that sums of squares could overflow (2**30 for a whole part, after scaling) count as that
    limit.  All vectors must have one length, a multiple of ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of two digits needs 1 to 256 entries")
    spark = embeddings.sparkSession
    vectors = write_table(_integer_vectors(embeddings, scale, parts), new_output_dir(spark, "integer-vectors"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    schema = f"vec_id long, label {dict(vectors.dtypes)['label']}, code string, error long"
    if not first:
        return VectorCodes(spark.createDataFrame([], schema), np.empty((parts, 0, 0), np.int64))
    codebooks = _parts_of(pa.array([bytes(r.vector) for r in first]), parts)
    for _ in range(rounds):
        codebooks = _next_codebooks(vectors, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(own, book) for own, book in zip(_parts_of(batch.column(2), parts), codebooks)]
            digits = np.ascontiguousarray(_HEX[np.stack([nearest for nearest, _ in found], axis=1)])
            codes = digits.view(f"S{2 * parts}").ravel().astype(str)
            errors = np.sum([distance for _, distance in found], axis=0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(codes, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"]
            )

    return VectorCodes(vectors.mapInArrow(encode, schema), codebooks)
