"""Vector codes against a search of all entries in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from basketlens.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def _nearest(part, book):
    return min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))


def _codes(rows, entries=16, rounds=6):
    whole = {i: v for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    size = len(rows[0][1]) // 8
    cut = {i: [[math.floor(4096 * x) for x in v[p * size :][:size]] for p in range(8)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(8)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for parts in cut.values():
                members.setdefault(_nearest(parts[p], book)[1], []).append(parts[p])
            for entry, own in members.items():
                book[entry] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: [_nearest(part, book) for part, book in zip(parts, books)] for i, parts in cut.items()}
    return {(i, "".join(f"{e:02x}" for _, e in n), sum(d for d, _ in n)) for i, n in found.items()}, books


@pytest.mark.parametrize("count", [300, 9])
def test_codes_and_codebooks(spark, count):
    draw = random.Random(count)
    rows = [(i, [float(np.float32(draw.gauss(i % 3, 1))) for _ in range(16)], i % 4, "x", 1) for i in range(count)]
    rows += [(900 + i, rows[i][1], None, None, None) for i in range(5)]  # the same vectors again
    broken = [None, [], [None] * 16, [0.5] * 15 + [math.nan], [0.5] * 15 + [-math.inf]]
    rows += [(-1 - i, vector, 1, None, None) for i, vector in enumerate(broken)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    codes, books = _codes(rows)
    assert {(r.vec_id, r.code, r.error) for r in found.codes.collect()} == codes
    assert found.codebooks.tolist() == books


def test_ties_go_to_the_lower_entry_and_large_components_dont_overflow():
    entries = np.array([[4, 0], [0, 4], [2, 2], [2, 2], [1 << 29, 1 << 29]])
    parts = np.array([[2, 2], [3, 3], [4, 4], [-(1 << 29), -(1 << 29)], [1 << 29, 1 << 29]])
    nearest, distance = nearest_entries(parts, entries)
    expected = [_nearest(part, entries.tolist()) for part in parts.tolist()]
    assert list(zip(distance.tolist(), nearest.tolist())) == expected


def test_no_vectors(spark):
    found = compress_vectors(spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA))
    assert found.codes.count() == 0 and found.codebooks.size == 0
