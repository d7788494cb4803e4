"""Removing passages that occur earlier in the corpus, wherever they start and however documents cut them.

Every window of a fixed number of words gets two Rabin-Karp hashes.  One picks the bucket where equal windows meet;
the other, with a byte of the first, tells the windows of a bucket apart.  With a hundred thousand buckets that makes
almost 90 bits, enough for all windows of 100 TB of text.  Tasks drop repeats among their own rows first, so
a passage in a third of all documents reaches the shuffle once per task.  The hashes meet in buckets of hash
values, packed into a few large rows; what repeats there is sent on to the documents, where overlapping windows
merge into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import (
    NO_ID,
    document_blocks,
    mix,
    nullable_ids,
    pack_bytes,
    unpack_bytes,
    window_hashes,
    word_hashes,
)

_BLOCK_BYTES = 12 << 20
_OTHER_WORDS = np.uint64(0xD6E8FEB86659FD93)


def _later_windows(
    hashes: np.ndarray, more: np.ndarray, ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Rows that come first with their hash, by id and start, and rows whose hash another place had earlier.

    ``more`` holds further bits of each hash.
    """
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    single, group = order[~repeated], order[repeated]
    group = group[np.lexsort((starts[group], ids[group], more[group], hashes[group]))]
    if not len(group):
        return single, group
    changes = (hashes[group][1:] != hashes[group][:-1]) | (more[group][1:] != more[group][:-1])
    leads = np.concatenate([[True], changes])
    lead = group[np.flatnonzero(leads)[np.cumsum(leads) - 1]]
    later = (ids[group] != ids[lead]) | (starts[group] != starts[lead])
    return np.concatenate([single, group[leads]]), group[later]


def _pack_windows(ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Ids and starts of windows, by ascending id: as differences, which take a byte or two each."""
    return pack_bytes(np.diff(ids, prepend=0)) + pack_bytes(starts.astype(np.uint32))


def _unpack_windows(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    count = len(packed) // 12
    return np.cumsum(unpack_bytes(packed[: 8 * count], np.int64)), unpack_bytes(packed[8 * count :], np.uint32)


def _by_bucket(buckets: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers of each bucket by ascending id and start."""
    order = np.lexsort((starts, ids, buckets))
    edges = np.flatnonzero(np.diff(buckets[order])) + 1
    for rows in np.split(order, edges):
        if len(rows):
            yield int(buckets[rows[0]]), rows


def _packed_batch(bucket: int, hashes: bytes | None, windows: bytes) -> pa.RecordBatch:
    arrays = [pa.array([bucket]), pa.array([hashes], pa.binary()), pa.array([windows], pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", "hashes", "windows"])


def repeated_windows(docs: DataFrame, width: int, buckets: int, document_buckets: int) -> DataFrame:
    """Windows of ``width`` words whose words also start earlier: at a smaller ``doc_id``, or before in the document.

    Rows of ``bucket``, which ``document_bucket`` gives for the ids in it, and ``windows``, packed ids and starts.
    """

    def find_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_blocks(batches, _BLOCK_BYTES):
            words, counts = word_hashes(texts)
            places, text, starts = window_hashes(words, counts, width)
            hashes = window_hashes(mix(words ^ _OTHER_WORDS), counts, width)[0]
            more, window_ids = (places >> np.uint64(56)).astype(np.uint8), ids[text]
            places = (places % np.uint64(buckets)).astype(np.int64)
            first, later = _later_windows(hashes, more, window_ids, starts)
            if len(later):  # known already; passes through the next step as it is
                later = later[np.lexsort((starts[later], window_ids[later]))]
                yield _packed_batch(int(places[later[0]]), None, _pack_windows(window_ids[later], starts[later]))
            for bucket, rows in _by_bucket(places[first], window_ids[first], starts[first]):
                rows = first[rows]
                packed = pack_bytes(hashes[rows]) + more[rows].tobytes()
                yield _packed_batch(bucket, packed, _pack_windows(window_ids[rows], starts[rows]))

    def find_across(table: pa.Table) -> pa.Table:
        found, hashes, more, ids, starts = [], [], [], [], []
        for packed, windows in zip(table["hashes"], table["windows"]):
            some, packed = _unpack_windows(windows.as_py()), packed.as_py()
            if packed is None:
                found.append(some)
            else:
                hashes.append(unpack_bytes(packed[: 8 * len(some[0])], np.uint64))
                more.append(np.frombuffer(packed[8 * len(some[0]) :], np.uint8))
                ids.append(some[0])
                starts.append(some[1])
        if hashes:
            ids, starts = np.concatenate(ids), np.concatenate(starts)
            later = _later_windows(np.concatenate(hashes), np.concatenate(more), ids, starts)[1]
            found.append((ids[later], starts[later]))
        ids, starts = (np.concatenate(part) for part in zip(*found))
        groups = list(_by_bucket(document_bucket(ids, document_buckets), ids, starts))
        packed = [_pack_windows(ids[rows], starts[rows]) for _, rows in groups]
        keys = pa.array([bucket for bucket, _ in groups], pa.int64())
        return pa.table({"bucket": keys, "windows": pa.array(packed, pa.binary())})

    local = docs.select("doc_id", "text").mapInArrow(find_local, "bucket long, hashes binary, windows binary")
    return local.groupBy("bucket").applyInArrow(find_across, "bucket long, windows binary")


def document_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, width: int = 20, bucket_bytes: int = 128 << 20) -> DataFrame:
    """Remove each word that a window of ``width`` words covers if the same words start earlier in the corpus.

    Earlier means at a smaller ``doc_id``, or before in the same document; windows are judged on the texts as given.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one space, for
    every row.  A null text counts as empty, texts shorter than a window stay whole, and a null id comes first.
    Rows that repeat an id are taken as the same document: none of them is a repeat of another.

    A task holds one bucket of documents or of hashes in memory at a time.  Their number follows from the size of all
    texts: at most about ``bucket_bytes`` of text are in a bucket of documents, and half as much is behind a bucket of
    hashes, whatever the session's number of shuffle partitions.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    needed = 1 + n_bytes // bucket_bytes
    buckets = max(partitions, needed)

    def add_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            keys = pa.array(document_bucket(ids, buckets))
            yield pa.RecordBatch.from_arrays([keys, *batch.columns], ["bucket", "doc_id", "text"])

    def cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, starts = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        for packed in repeats["windows"]:
            some = _unpack_windows(packed.as_py())
            ids.append(some[0])
            starts.append(some[1])
        ids, starts = np.concatenate(ids), np.concatenate(starts)
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order].astype(np.int64)
        row_ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        low, high = np.searchsorted(ids, row_ids, "left"), np.searchsorted(ids, row_ids, "right")
        words_of, removed_of, kept_texts = [], [], []
        for text, a, b in zip(rows["text"], low, high):
            words = (text.as_py() or "").encode().split()
            words_of.append(len(words))
            if a < b:
                covered = np.zeros(max(len(words), int(starts[a:b].max())) + width + 1, np.int64)
                np.add.at(covered, starts[a:b], 1)
                np.add.at(covered, starts[a:b] + width, -1)
                words = list(compress(words, np.cumsum(covered) == 0))
            removed_of.append(words_of[-1] - len(words))
            kept_texts.append(b" ".join(words))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_words": pa.array(words_of, pa.int64()),
                "n_removed": pa.array(removed_of, pa.int64()),
                "kept_text": pa.array(kept_texts, pa.binary()).cast(pa.string()),
            }
        )

    keyed = docs.select("doc_id", "text").mapInArrow(add_bucket, "bucket long, doc_id long, text string")
    repeats = repeated_windows(docs, width, max(4 * partitions, 2 * needed), buckets)
    return (
        keyed.groupBy("bucket")
        .cogroup(repeats.groupBy("bucket"))
        .applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
    )
