"""Repeated byte strings and suffix order against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm.repeated_strings import remove_repeated_strings
from basketlens.llm.suffix_order import sorted_windows


def _texts(seed: int) -> list[str]:
    """Texts of few different letters that share strings, hold periods, and end inside shared strings."""
    draw = random.Random(seed)

    def letters(size, kinds):
        return "".join(draw.choices(kinds, k=size))

    shared = [letters(n, "abcé \0") for n in (19, 20, 21, 45, 200)]
    texts = [letters(draw.randrange(60), "ab") + draw.choice(shared) + letters(draw.randrange(60), "xyzé") for _ in range(80)]
    texts += ["a" * 70, "b" * 20, "c" * 19, "xy" * 30, "q" + "w" * 19 + "q" + "w" * 19, letters(3000, "abcd"), shared[4][3:40]]
    return texts + texts[:5]


def test_sorted_windows():
    texts = [t.encode() for t in _texts(1) if len(t.encode()) >= 20]
    counts = np.array([random.Random(i).randrange(1, len(t) - 18) for i, t in enumerate(texts)])
    order, same = sorted_windows(texts, counts, 20)
    joined, starts = b"".join(texts), np.cumsum([0] + [len(t) for t in texts[:-1]])
    windows = [joined[at : at + 20] for at in order.tolist()]
    assert sorted(order.tolist()) == [s + k for s, n in zip(starts.tolist(), counts.tolist()) for k in range(n)]
    assert windows == sorted(windows)
    assert same.tolist() == [i > 0 and windows[i] == windows[i - 1] for i in range(len(windows))]


@pytest.mark.parametrize("part_bytes", [4 << 20, 150])
def test_repeated_strings(spark, odd_rows, part_bytes):
    """With whole anchors, and with most of them split into parts."""
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(_texts(2))] + [(None, "null id " * 9), (100, _texts(2)[0])]
    texts = [(text or "").encode() for _, text in rows]
    seen: dict[bytes, int] = {}
    for text in texts:
        for at in range(len(text) - 19):
            seen[text[at : at + 20]] = seen.get(text[at : at + 20], 0) + 1
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 19):
            if seen[text[at : at + 20]] > 1:
                gone[at : at + 20] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((str(doc_id), len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, anchor string, first int")
    found = remove_repeated_strings(docs.repartition(4), width=20, part_bytes=part_bytes)
    joined = found.documents.join(found.texts, "text_key", "left").join(
        docs.select(F.sha2("text", 256).alias("text_sha256"), "text").distinct(), "text_sha256", "left"
    )
    result = [
        (str(r.doc_id), r.n_bytes, r.n_removed or 0, r.n_spans or 0, (r.text or "").encode() if r.kept is None else bytes(r.kept))
        for r in joined.collect()
    ]
    assert sorted(result) == sorted(expected)


def test_no_documents(no_docs):
    found = remove_repeated_strings(no_docs)
    assert found.documents.count() == found.texts.count() == 0
