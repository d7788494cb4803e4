"""Packing documents into training sequences of a fixed number of tokens by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketlens.llm.token_ids import encoder_for
from basketlens.llm.words import document_blocks, nullable_ids

_ENCODE_BYTES = 4 << 20
_OUTPUT_ROWS = 2000

PACKED_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, tokens binary"


class OpenSequences:
    """Sequences with room left, under a segment tree over the room: node i counts those below its leaves."""

    def __init__(self, length: int):
        self._size = 1 << length.bit_length()
        self._counts = [0] * (2 * self._size)
        self._by_room: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self._size
        while node:
            self._counts[node] += change
            node //= 2

    def add(self, sequence: int, room: int) -> None:
        self._by_room.setdefault(room, []).append(sequence)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room that is at least ``need``, and its room."""
        node = need + self._size
        while not self._counts[node]:
            while node % 2:  # nothing to the right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._size:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        room = node - self._size
        self._count(room, -1)
        return self._by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the fullest sequence that still takes it."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_sequences, used = OpenSequences(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = open_sequences.take_tightest(length) if length < capacity else None
        sequence, room = found or (used, capacity)
        used += found is None
        sequences[piece], offsets[piece] = sequence, capacity - room
        if room > length:
            open_sequences.add(sequence, room - length)
    return sequences, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    special_as_text: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Place the tokens of every document in sequences of at most ``capacity`` tokens.

    A document is its text's token ids and ``end_id``; a null or empty text is just that id.  Documents longer than
    a sequence are cut into full pieces after a first piece that takes the rest.  Each task packs the rows it reads
    in blocks of ``block_bytes`` of text, so tokens are never shuffled, memory is bounded, and at most one sequence
    in thousands is left part empty.  Rows that repeat a ``doc_id`` are separate documents.  Names of special tokens
    in a text become those tokens unless ``special_as_text``.

    One row per piece: ``start`` counts the document's tokens before it, ``offset`` those before it in its sequence,
    and ``tokens`` holds its ids as little-endian unsigned 32-bit integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_sequence = encoder_for(tokenizer_file, special_as_text), TaskContext.get().partitionId() << 32
        for block in _token_blocks(batches, encoder, end_id, block_bytes):
            ids, sizes, tokens = block
            cut = [np.arange(size % capacity or capacity, size + 1, capacity) for size in sizes.tolist()]
            pieces = np.array([len(c) for c in cut])
            ends = np.concatenate(cut)
            piece = np.arange(len(ends)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.where(piece == 0, 0, np.concatenate([[0], ends[:-1]]))
            sequences, offsets = best_fit_decreasing(ends - starts, capacity)
            row_ids, base = np.repeat(ids, pieces), np.repeat(np.cumsum(sizes) - sizes, pieces)
            for at in range(0, len(ends), _OUTPUT_ROWS):
                rows = slice(at, at + _OUTPUT_ROWS)
                spans = zip((base + starts)[rows].tolist(), (base + ends)[rows].tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        nullable_ids(row_ids[rows]),
                        pa.array(piece[rows].astype(np.int32)),
                        pa.array(starts[rows]),
                        pa.array((ends - starts)[rows]),
                        pa.array(first_sequence + sequences[rows]),
                        pa.array(offsets[rows]),
                        pa.array([tokens[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "sequence_id", "offset", "tokens"],
                )
            first_sequence += int(sequences.max()) + 1

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)


def _token_blocks(batches, encoder, end_id: int, block_bytes: int):
    """Ids, token counts and joined tokens of blocks of documents."""
    ids, tokens, held = [], [], 0
    for some_ids, texts in document_blocks(batches, min(_ENCODE_BYTES, block_bytes)):
        ids.append(some_ids)
        tokens += [np.append(t, np.uint32(end_id)) for t in encoder.encode(texts)]
        held += sum(map(len, texts))
        if held >= block_bytes:
            yield np.concatenate(ids), np.array([len(t) for t in tokens]), np.concatenate(tokens).astype("<u4")
            ids, tokens, held = [], [], 0
    if ids:
        yield np.concatenate(ids), np.array([len(t) for t in tokens]), np.concatenate(tokens).astype("<u4")
