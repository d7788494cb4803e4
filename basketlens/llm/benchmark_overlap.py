"""Finding test items of a benchmark in training documents, also as edited copies.

Seeds are runs of a few words.  Spark counts how often the documents hold those of each item, and of every stretch of
an item the rarest one is kept, however common it is, so that phrases shared by many items hardly matter and any copy
with an intact stretch is found.  Around its seeds, a document is aligned with the item word by word (Smith-Waterman), and the best score decides.  Where a
document shares too few words with the item to reach the least score, as around most common phrases, it isn't aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.words import document_blocks, nullable_ids, window_hashes, word_hashes

_BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22


@dataclass
class SeedIndex:
    """Seeds in ascending order, with the item and place of each, and the word hashes of the items."""

    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    words: list[np.ndarray]

    @classmethod
    def of_texts(cls, texts: list[bytes], width: int) -> SeedIndex:
        words, counts = word_hashes(texts, lower=True)
        seeds, items, places = window_hashes(words, counts, width)
        order = np.argsort(seeds, kind="stable")
        return cls(seeds[order], items[order], places[order], np.split(words, np.cumsum(counts)[:-1]))

    def rarest(self, counts: dict[int, int], stretch: int) -> SeedIndex:
        """Of each ``stretch`` of places of an item, the seed with the smallest count."""
        found = np.array([counts.get(seed, 0) for seed in self.seeds.view(np.int64).tolist()])
        part = self.places // stretch
        order = np.lexsort((self.places, found, part, self.items))
        first = np.diff(self.items[order], prepend=-1).astype(bool) | np.diff(part[order], prepend=-1).astype(bool)
        chosen = np.sort(order[first])
        return SeedIndex(self.seeds[chosen], self.items[chosen], self.places[chosen], self.words)

    def quick_filter(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return table


def _seed_hits(seeds: np.ndarray, table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers of the hashes that are seeds."""
    maybe = np.flatnonzero(table[hashes >> np.uint64(64 - _FILTER_BITS)])
    at = np.minimum(np.searchsorted(seeds, hashes[maybe]), len(seeds) - 1)
    return maybe[seeds[at] == hashes[maybe]]


def alignment_score(document: np.ndarray, item: np.ndarray) -> int:
    """Smith-Waterman score of two word sequences: 1 for a match, -1 for a mismatch or a word left out."""
    best, row, steps = 0, np.zeros(len(document) + 1, np.int64), np.arange(len(document) + 1)
    for word in item:
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(document == word, 1, -1), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, int(row.max()))
    return best


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    width: int = 4,
    stretch: int = 8,
    items_at_once: int = 10_000,
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` for documents that hold an item of ``benchmark`` (``item_id``, ``text``).

    The score is the alignment's share of the best possible one: 1 for a verbatim copy; each word changed in between
    costs two words.  Words are compared regardless of A-Z case.  Null texts and items of fewer than ``width`` words
    match nothing; rows that repeat an id are compared one by one.

    Items are spread to the tasks in blocks of about ``items_at_once``, so any number of them takes bounded memory.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // items_at_once))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _overlap_with(docs, [r.item_id for r in rows], [r.text.encode() for r in rows], min_score, width, stretch)
        found = part if found is None else found.union(part)
    return found


def _seed_counts(docs: DataFrame, index: SeedIndex, width: int) -> dict[int, int]:
    """How often the documents hold each seed of the index, for those that they hold."""
    table = index.quick_filter()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in document_blocks(batches, _BLOCK_BYTES):
            hashes = window_hashes(*word_hashes(texts, lower=True), width)[0]
            seeds, counts = np.unique(hashes[_seed_hits(index.seeds, table, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(counts)], ["seed", "n"])

    counts = docs.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    return {row.seed: row.n for row in counts.collect()}  # at most the seeds of one block of items


def _overlap_with(
    docs: DataFrame, item_ids: list[int], texts: list[bytes], min_score: float, width: int, stretch: int
) -> DataFrame:
    schema = "doc_id long, item_id long, score double"
    index = SeedIndex.of_texts(texts, width) if texts else None
    if index is None or not len(index.seeds):
        return docs.sparkSession.createDataFrame([], schema)
    index = index.rarest(_seed_counts(docs, index, width), stretch)
    table = index.quick_filter()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_blocks(batches, _BLOCK_BYTES):
            words, counts = word_hashes(texts, lower=True)
            hashes, text, place = window_hashes(words, counts, width)
            first = np.cumsum(counts) - counts
            best: dict[tuple[int, int], float] = {}
            aligned = set()
            for hit in _seed_hits(index.seeds, table, hashes).tolist():
                low, high = (int(np.searchsorted(index.seeds, hashes[hit], side)) for side in ("left", "right"))
                for seed in range(low, high):
                    doc, item = int(text[hit]), int(index.items[seed])
                    own = index.words[item]
                    # Where the item would start here; close starts fall in one region, aligned once.
                    region = (int(place[hit]) - int(index.places[seed])) // len(own)
                    if (doc, item, region) in aligned:
                        continue
                    aligned.add((doc, item, region))
                    start = first[doc] + max(0, (region - 1) * len(own))
                    end = min(first[doc] + counts[doc], first[doc] + max(0, (region + 3) * len(own)))
                    near = words[start:end]
                    # No alignment scores more than the item's words that stand here.
                    if np.isin(own, near).sum() / len(own) < min_score:
                        continue
                    score = alignment_score(near, own) / len(own)
                    if score >= min_score:
                        best[doc, item] = max(score, best.get((doc, item), 0))
            yield pa.RecordBatch.from_arrays(
                [
                    nullable_ids(ids[[doc for doc, _ in best]]) if best else pa.array([], pa.int64()),
                    pa.array([item_ids[item] for _, item in best], pa.int64()),
                    pa.array(best.values(), pa.float64()),
                ],
                ["doc_id", "item_id", "score"],
            )

    return docs.mapInArrow(align, schema)
