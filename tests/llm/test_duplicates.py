"""Exact and near duplicates and repeated passages against brute force on small texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.exact_duplicates import exact_duplicates
from basketlens.llm.near_duplicates import CLUSTER_WORK, _cluster_links, near_duplicate_groups
from basketlens.llm.repeated_passages import _later_windows, remove_repeated_passages


def _near_copies(seed: int, groups: int, copies: int) -> list[tuple[int, str]]:
    """Texts with copies in which words are replaced, dropped or doubled."""
    draw = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(30, 160))]
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randrange(6)):
                at = draw.randrange(len(words))
                words[at : at + 1] = draw.choice([[], ["changed"], [words[at]] * 2])
            texts.append(" ".join(words))
    draw.shuffle(texts)
    return list(enumerate(texts))


def _smallest_reachable(nodes, links) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("digest", [None, lambda content: F.length(content).cast("string")])
def test_exact_duplicates(odd_docs, odd_rows, digest):
    """Also with a digest that many different texts share."""
    groups: dict[str, list[int]] = {}
    for doc_id, text in odd_rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    found = exact_duplicates(odd_docs, **({"digest": digest} if digest else {}))
    assert {tuple(r) for r in found.collect()} == expected


def _brute_force_groups(rows, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    links = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {(i, len(sets[i]), c) for i, c in _smallest_reachable(ids, links).items()}


@pytest.mark.parametrize(("groups", "copies", "work"), [(30, 5, CLUSTER_WORK), (2, 120, CLUSTER_WORK), (2, 120, 0)])
def test_near_duplicates_in_small_and_large_groups(spark, groups, copies, work):
    """With clusters compared in one task, and with all of them settled in rounds."""
    rows = _near_copies(groups, groups, copies)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=85, cluster_work=work)
    assert {tuple(r) for r in found.collect()} == _brute_force_groups(rows, 85)


def test_near_copies_of_a_cluster_are_compared_once(monkeypatch):
    texts = [" ".join(f"w{j}" if j != i else "other" for j in range(300)) for i in range(200)]
    texts += [" ".join(f"w{j}" if j % 9 else f"v{j}" for j in range(300))] * 2
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *a, **b: counted.append(len(x)) or count(x, *a, **b))
    links = _cluster_links(pa.table({"doc_id": range(1, 203), "text": texts}), 5, 85).to_pylist()
    assert {r["doc"]: r["pivot"] for r in links} == {i: 1 for i in range(2, 201)} | {202: 201}
    assert sum(counted) < 3 * 202 * 300


def test_near_duplicates_of_odd_texts(odd_docs, odd_rows):
    assert {tuple(r) for r in near_duplicate_groups(odd_docs).collect()} == _brute_force_groups(odd_rows, 85)


@pytest.mark.parametrize("bucket_bytes", [128 << 20, 4000])
def test_repeated_passages(spark, odd_docs, odd_rows, bucket_bytes):
    draw = random.Random(5)
    shared = [" ".join(f"p{draw.randrange(900)}" for _ in range(n)) for n in (19, 20, 21, 60)]
    rows = odd_rows + [
        (100 + i, " ".join([f"own{i}", draw.choice(shared), f"{i}own", draw.choice(shared), draw.choice(shared)]))
        for i in range(60)
    ]
    seen, expected = {}, set()
    texts = [(i, (text or "").encode().split()) for i, text in sorted(rows)]
    for i, words in texts:
        for at in range(len(words) - 19):
            seen.setdefault(tuple(words[at : at + 20]), (i, at))
    for i, words in texts:
        gone = {
            at + k for at in range(len(words) - 19) if seen[tuple(words[at : at + 20])] != (i, at) for k in range(20)
        }
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        expected.add((i, len(words), len(gone), kept))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = remove_repeated_passages(docs, bucket_bytes=bucket_bytes)
    assert {tuple(r) for r in found.collect()} == expected


def test_components_of_a_long_path_and_a_star(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links = [draw.choice([(a, b), (b, a)]) for a, b in links]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(61)} | {(i, 100) for i in range(100, 160)}


def test_empty_tables(no_docs):
    for operator in (exact_duplicates, near_duplicate_groups, remove_repeated_passages):
        assert operator(no_docs).count() == 0


def test_windows_with_one_equal_hash_are_told_apart():
    hashes, more = np.array([7, 7, 7, 8, 7], np.uint64), np.array([1, 2, 1, 1, 2], np.uint8)
    ids, starts = np.array([5, 4, 3, 2, 1]), np.zeros(5, np.int64)
    first, later = _later_windows(hashes, more, ids, starts)
    assert sorted(first.tolist()) == [2, 3, 4] and sorted(later.tolist()) == [0, 1]
