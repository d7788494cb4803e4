"""Removing every byte string of a fixed length that the corpus holds more than once, with suffix arrays.

A suffix array of the whole corpus fits no machine, so strings that may be equal are brought together first.  Each
window of the given length is filed under its anchor, the short string in it with the smallest hash: equal windows have
equal anchors, and neighbouring windows mostly share one.  Stretches of text whose anchor occurs only once are done.
The others meet by anchor, and there a suffix array puts equal windows next to each other.  Anchors with too much text
for one task are split at random; what is left of their windows then meets once more by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.suffix_order import sorted_windows
from basketlens.llm.words import mix
from basketlens.session import new_output_dir
from basketlens.sources.tables import write_table

_BLOCK_BYTES = 1 << 21
_LONGEST_STRETCH = 4096  # windows
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@dataclass
class CutTexts:
    """``documents``: ``doc_id``, ``text_key``, ``text_sha256`` and ``n_bytes`` of every row.

    ``texts``: ``text_key``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) for the texts that lose something.
    """

    documents: DataFrame
    texts: DataFrame


def _anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short strings, and for every window of ``width`` bytes the smallest of those in it."""
    span, power, hashes = 1, _BASE, _BYTE_VALUES[data]
    while span * 12 <= width:
        hashes = hashes[:-span] * np.uint64(power) + hashes[span:]
        span, power = 2 * span, power * power % 2**64
    hashes = mix(hashes)
    inside, span, least = width - span + 1, 1, hashes
    while 2 * span <= inside:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = inside - span
    return hashes, np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def stretches(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor.

    Returns text numbers, first windows, numbers of windows, anchors, and whether the run holds its anchor twice.
    """
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    hashes, anchors = _anchors(np.frombuffer(b"".join(texts), np.uint8), width)
    cuts = [np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, np.arange(0, len(anchors), _LONGEST_STRETCH), starts, ends - width + 1]
    cuts = np.unique(np.concatenate([*cuts, [len(anchors)]]))
    first, stop = cuts[:-1], cuts[1:]
    text = np.searchsorted(starts, first, "right") - 1
    inside = first + width <= ends[text]  # else the window reaches into the next text
    first, stop, text = first[inside], stop[inside], text[inside]
    own, inside = anchors[first], len(hashes) - len(anchors)
    twice = [np.count_nonzero(hashes[a : b + inside] == v) > 1 for a, b, v in zip(first.tolist(), stop.tolist(), own)]
    return text, first - starts[text], stop - first, own.view(np.int64), np.array(twice, bool)


def _find_stretches(texts: DataFrame, width: int) -> DataFrame:
    names = ["text_key", "first", "windows", "anchor", "twice"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts, offsets, held = [], [], [], 0
            for key, text in zip(*(c.to_pylist() for c in batch.columns[:2])):
                for at in range(0, len(text) - width + 1, _BLOCK_BYTES):  # a longer text in overlapping parts
                    keys.append(key)
                    offsets.append(at)
                    parts.append(text[at : at + _BLOCK_BYTES + width - 1])
                    held += len(parts[-1])
                    if held >= _BLOCK_BYTES:
                        yield stretch_batch(keys, offsets, parts)
                        keys, parts, offsets, held = [], [], [], 0
            if parts:
                yield stretch_batch(keys, offsets, parts)

    def stretch_batch(keys: list[bytes], offsets: list[int], parts: list[bytes]) -> pa.RecordBatch:
        text, first, *found = stretches(parts, width)
        own_keys = pa.array(keys, pa.binary()).take(pa.array(text))
        return pa.RecordBatch.from_arrays([own_keys, *map(pa.array, [np.array(offsets)[text] + first, *found])], names)

    # Only with all columns of the texts does Spark reuse one shuffle of them for everything that reads them.
    whole = texts.where(F.octet_length("text") >= width).select("text_key", F.col("text").cast("binary"), "copies")
    return whole.mapInArrow(find, "text_key binary, first long, windows long, anchor long, twice boolean")


def _repeats_by_anchor(candidates: DataFrame, width: int) -> DataFrame:
    """Spans of repeated windows: ``text_key``, ``low``, ``high`` and ``window``.

    If ``window`` is null, the span is repeated.  Else it is the digest of one of equal windows in a part of the text
    of their anchor, and repeated if another part has the digest, too.
    """
    names = ["anchor", "part", "split", "text_key", "first", "windows", "piece"]

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                for s in found or ():
                    first, windows, parts = s["first"], s["windows"], s["parts"]
                    part = (int.from_bytes(key[:8], "little") + first) % parts
                    rows.append((s["anchor"], part, parts > 1, key, first, windows, text[first : first + windows + width - 1]))
                    if len(rows) == 4096:
                        yield piece_batch(rows)
                        rows = []
            if rows:
                yield piece_batch(rows)

    def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, group = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held >= _BLOCK_BYTES and row[:2] != group:
                    yield span_batch(rows)
                    rows, held = [], 0
                rows.append(row[2:])
                held += len(row[6])
                group = row[:2]
        if rows:
            yield span_batch(rows)

    def span_batch(rows: list[tuple]) -> pa.RecordBatch:
        split, keys, first, windows, pieces = zip(*rows)
        first, windows = np.array(first), np.array(windows)
        order, same = sorted_windows(list(pieces), windows, width)
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths) - lengths
        again = np.zeros(starts[-1] + lengths[-1] + 1, np.int8)
        again[order[same | np.concatenate([same[1:], [False]])]] = 1
        edges = np.diff(again, prepend=0)  # windows never reach the end of a piece, so spans end inside it
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + width - 1
        digests = [None] * len(low)
        if any(split):
            leads = order[~same]
            leads = leads[np.array(split)[np.searchsorted(starts, leads, "right") - 1]]
            data = b"".join(pieces)
            digests += [hashlib.blake2b(data[at : at + width], digest_size=16).digest() for at in leads.tolist()]
            low, high = np.concatenate([low, leads]), np.concatenate([high, leads + width])
        piece = np.searchsorted(starts, low, "right") - 1
        shift = first[piece] - starts[piece]
        columns = [pa.array(keys, pa.binary()).take(pa.array(piece)), pa.array(low + shift), pa.array(high + shift)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(digests, pa.binary())], ["text_key", "low", "high", "window"])

    rows = candidates.select("text_key", F.col("text").cast("binary"), "stretches")
    schema = "anchor long, part long, split boolean, text_key binary, first long, windows long, piece binary"
    pieces = rows.mapInArrow(cut_out, schema).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return pieces.mapInArrow(sort, "text_key binary, low long, high long, window binary")


def _cut(candidates: DataFrame) -> DataFrame:
    """The texts without their ``spans``, or without anything if they have copies."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, counts, kept = [], [], []
            for text, copies, spans in zip(*(c.to_pylist() for c in batch.columns[1:])):
                found = sorted((s["low"], s["high"]) for s in spans or ()) if copies == 1 else [(0, len(text))]
                rest, at, count = [], 0, 0
                for low, high in found:
                    if low > at or not count:
                        rest.append(text[at:low])
                        count += 1
                    at = max(at, high)
                rest.append(text[at:])
                kept.append(b"".join(rest))
                removed.append(len(text) - len(kept[-1]))
                counts.append(count)
            columns = [batch.column(0), pa.array(removed), pa.array(counts), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["text_key", "n_removed", "n_spans", "kept"])

    rows = candidates.select("text_key", F.col("text").cast("binary"), "copies", "spans")
    return rows.mapInArrow(cut, "text_key binary, n_removed long, n_spans long, kept binary")


def remove_repeated_strings(docs: DataFrame, width: int = 400, part_bytes: int = 4 << 20) -> CutTexts:
    """Remove each byte that a string of ``width`` bytes covers if the string also starts anywhere else.

    All occurrences go, the first one too, also within one document and where they overlap; strings don't reach from
    one document into another, and are judged on the texts as given.  Texts are taken as UTF-8 bytes, so what is
    kept may begin or end inside a character.  A null text counts as empty, texts shorter than ``width`` stay whole,
    every row is a document of its own, and null or repeated ids don't matter.

    Anchors with more than ``part_bytes`` of text are split into parts of about that size.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    rows = rows.withColumn("text_key", F.substring(F.unhex("text_sha256"), 1, 16))
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))

    found = _find_stretches(texts, width)
    place = F.xxhash64("text_key", "first")
    anchors = found.groupBy("anchor").agg(
        (F.max("twice") | (F.min(place) != F.max(place))).alias("again"), F.sum(F.col("windows") + width - 1).alias("n_bytes")
    )
    anchors = anchors.where("again").select("anchor", F.ceil(F.col("n_bytes") / part_bytes).alias("parts"))
    by_text = found.join(anchors, "anchor").groupBy("text_key").agg(
        F.collect_list(F.struct("anchor", "parts", "first", "windows")).alias("stretches")
    )
    candidates = texts.join(by_text, "text_key", "left").where(
        F.col("stretches").isNotNull() | ((F.col("copies") > 1) & (F.octet_length("text") >= width))
    )
    candidates = write_table(candidates, new_output_dir(spark, "repeated-strings"))

    spans = write_table(_repeats_by_anchor(candidates, width), new_output_dir(spark, "repeated-spans"))
    across = spans.where("window is not null").groupBy("window").count().where("count > 1").select("window")
    spans = spans.where("window is null").unionByName(spans.join(across, "window")).groupBy("text_key").agg(
        F.collect_list(F.struct("low", "high")).alias("spans")
    )
    cut = candidates.join(spans, "text_key", "left").where("spans is not null or copies > 1")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return CutTexts(rows.select("doc_id", "text_key", "text_sha256", n_bytes), _cut(cut))
