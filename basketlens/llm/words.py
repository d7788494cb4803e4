"""Hashing the words and word windows of many texts at once with numpy.

Words are runs of bytes other than ASCII white space.  Hashes are Rabin-Karp polynomials modulo 2**64 with a
fixed odd base, passed through a mixing step, so equal words and windows have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Stands for a null document id inside numpy arrays.
NO_ID = -(2**63)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SPAN_BYTES = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


_POWERS, _INVERSES = _powers(_BASE, _SPAN_BYTES), _powers(_INVERSE, _SPAN_BYTES)


def document_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Blocks of ids and UTF-8 texts of at most ``max_bytes``, or of one longer text.  Null texts become empty."""
    ids: list[int] = []
    texts: list[bytes] = []
    held = 0
    for batch in batches:
        column = batch.column(1).cast(pa.large_binary())
        for doc_id, text in zip(batch.column(0), column):
            text = text.as_py() or b""
            if texts and held + len(text) > max_bytes:
                yield np.array(ids, np.int64), texts
                ids, texts, held = [], [], 0
            doc_id = doc_id.as_py()
            ids.append(NO_ID if doc_id is None else doc_id)
            texts.append(text)
            held += len(text)
    if texts:
        yield np.array(ids, np.int64), texts


def nullable_ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; spans ascend and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + _SPAN_BYTES, "left")))
        part = data[first : ends[stop - 1]]
        powers, inverses = _POWERS, _INVERSES
        if len(part) > _SPAN_BYTES:  # one word longer than the tables
            powers, inverses = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], out=sums[1:])
        low, high = starts[at:stop] - first, ends[at:stop] - first
        hashes[at:stop] = (sums[high] - sums[low]) * inverses[low]
        at = stop
    return mix(hashes)


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text.

    ``lower`` folds A-Z to a-z first and leaves other letters as they are.
    """
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of ``width`` words inside one text, with its text's number and first word."""
    windows = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = start + np.repeat(np.cumsum(counts) - counts, windows)
    if not len(at):
        return np.empty(0, np.uint64), text, start
    rolling = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        rolling *= _BASE
        rolling += words[k : k + len(rolling)]
    return mix(rolling[at]), text, start


def pack_bytes(values: np.ndarray) -> bytes:
    """Integers as planes of equally significant bytes, which compress well where high bytes repeat."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack_bytes(packed: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(dtype).ravel()
