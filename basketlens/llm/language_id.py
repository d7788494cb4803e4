"""Language of texts by prediction by partial matching.

For each language, the counts of bytes after their last three, two, one and no bytes form a context tree.  A byte is
coded in the longest context that has seen it; every context left on the way adds the cost of an escape.  After
training the counts are frozen, so a byte's code length depends on the three bytes before it only, and a text's length
in bits is a sum of table entries.  The language with the shortest code wins.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Between texts and before the first, so that no context reaches into another text.
_GAP = b"\n\n\n"
_BLOCK_BYTES = 1 << 18
_IDLE_SECONDS = 3.0
_BIT = 1024  # code lengths are kept in units of 1/1024 bit


@dataclass
class LanguageModel:
    """Frozen counts of runs of four bytes, by language."""

    languages: list[str]
    counts: list[tuple[np.ndarray, np.ndarray]]  # runs as whole numbers and their counts, for each language
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class _ContextTree:
    """The contexts seen in any language, and in each language the code length of every byte after each of them."""

    def __init__(self, model: LanguageModel):
        runs = np.unique(np.concatenate([runs for runs, _ in model.counts]))
        # Bytes that were never seen cost the same after any context and belong to none, so all of them share place 0.
        seen = np.unique(runs[:, None] >> np.arange(0, 32, 8) & 255)
        self.place_of = np.zeros(256, np.int32)
        self.place_of[seen] = np.arange(1, len(seen) + 1)
        self._places = len(seen) + 1
        # Contexts of no, one, two and three bytes, numbered in this order.
        self._contexts = [np.unique(runs >> 8 & (1 << 8 * size) - 1) for size in range(4)]
        self._first = np.cumsum([0] + [len(c) for c in self._contexts])
        # First entry of what a shorter context becomes with one more byte before it: its own if that was never seen.
        self._longer = []
        for size in (1, 2, 3):
            longer = np.repeat(np.arange(self._first[size], dtype=np.int32)[:, None], self._places, axis=1)
            contexts = self._contexts[size]
            numbers = self._first[size] + np.arange(len(contexts))
            longer[self._first[size - 1] + self._without_first(size), self.place_of[contexts >> 8 * (size - 1)]] = numbers
            self._longer.append(longer.ravel() * self._places)
        self.lengths = [self._code_lengths(*counts) for counts in model.counts]

    def _without_first(self, size: int) -> np.ndarray:
        """Where each context of ``size`` bytes, less its first byte, is among the shorter ones."""
        return np.searchsorted(self._contexts[size - 1], self._contexts[size] & (1 << 8 * (size - 1)) - 1)

    def entries(self, data: np.ndarray) -> np.ndarray:
        """Entry in ``lengths`` of every byte of ``data`` but the first three, after the longest seen context."""
        places = self.place_of[data]
        context = self._longer[0][places[2:-1]]
        for longer, before in zip(self._longer[1:], (places[1:-2], places[:-3])):
            context = longer[context + before]
        return context + places[3:]

    def _code_lengths(self, runs: np.ndarray, seen: np.ndarray) -> np.ndarray:
        shorter = np.full((1, self._places), 8, np.float32)  # without any count, all bytes are equally likely
        tables = []
        for size, contexts in enumerate(self._contexts):
            place = np.searchsorted(contexts, runs >> 8 & (1 << 8 * size) - 1)
            entries = place * self._places + self.place_of[runs & 255]
            counts = np.bincount(entries, seen, minlength=len(contexts) * self._places).astype(np.float32)
            counts = counts.reshape(-1, self._places)
            total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
            if size:  # the same context without its first byte
                shorter = tables[-1][self._without_first(size)]
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                bits = np.where(counts > 0, np.log2((total + kinds) / counts), escape + shorter)
            tables.append(bits.astype(np.float32))
        return np.minimum(np.rint(np.concatenate(tables).ravel() * _BIT), 65535).astype(np.uint16)


def train_language_model(docs: DataFrame, documents_per_language: int = 2000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``, leaving out rows where either is null.

    Of each language, about ``documents_per_language`` documents, chosen by a hash of their id, are read in full;
    that bounds the model's training, whatever the size of the corpus.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < F.element_at(shares, F.col("lang"))).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column(0), batch.column(1)):
                texts.setdefault(lang.as_py(), []).append(text.as_py().encode().lower())
            for lang, own in texts.items():
                data = np.frombuffer(_GAP + _GAP.join(own), np.uint8).astype(np.uint32)
                runs = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
                gaps = np.cumsum([len(t) + len(_GAP) for t in own])[:-1, None] - 1 - np.arange(len(_GAP))
                runs = np.delete(runs, gaps.ravel())  # nothing is learned about what follows a text
                runs, seen = np.unique(runs, return_counts=True)
                columns = [pa.array([lang] * len(runs)), pa.array(runs.astype(np.int64)), pa.array(seen)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "seen"])

    counts = sample.mapInArrow(count, "lang string, run long, seen long").groupBy("lang", "run").agg(F.sum("seen").alias("seen"))
    counts = counts.toPandas()  # distinct runs of four bytes in the sample
    model = LanguageModel([], [])
    for lang, own in counts.groupby("lang"):
        model.languages.append(lang)
        model.counts.append((own["run"].to_numpy(), own["seen"].to_numpy()))
    return model


_trees: dict[str, _ContextTree] = {}
_release: list[threading.Timer] = []


def _tree_of(model: LanguageModel) -> _ContextTree:
    """The model's context tree, built once per Python worker and let go when another model or no model is in use.

    Workers go on to other jobs, which need the memory.
    """
    while _release:
        _release.pop().cancel()
    tree = _trees.get(model.key)
    if tree is None:
        _trees.clear()
        tree = _trees[model.key] = _ContextTree(model)
    timer = threading.Timer(_IDLE_SECONDS, _trees.clear)
    timer.daemon = True
    timer.start()
    _release.append(timer)
    return tree


def text_bits(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Code length of each text (row) in each language (column), in bits."""
    tree = _tree_of(model)
    lengths = np.array([len(t) for t in texts])
    bits = np.zeros((len(texts), len(tree.lengths)))
    at = 0
    while at < len(texts):
        stop = max(at + 1, at + int(np.searchsorted(np.cumsum(lengths[at:]), _BLOCK_BYTES, "right")))
        data = np.frombuffer(_GAP + _GAP.join(texts[at:stop]).lower(), np.uint8)
        entries = tree.entries(data)
        starts = np.cumsum(lengths[at:stop] + 3) - lengths[at:stop] - 3
        for i, lengths_after in enumerate(tree.lengths):
            sums = np.concatenate([[0], np.cumsum(lengths_after[entries], dtype=np.int64)])
            bits[at:stop, i] = (sums[starts + lengths[at:stop]] - sums[starts]) / _BIT
        at = stop
    return bits


def language_of(model: LanguageModel, text: Column) -> Column:
    """``lang`` and ``score`` of a text: the likeliest language of the model and its probability among all of them.

    Whole texts are read.  A null text or one without a letter is ``und`` with score 0, as is any text if the model
    has no language.
    """

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        known = np.array([bool(model.languages and any(map(str.isalpha, t.as_py() or ""))) for t in column], bool)
        langs, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        if known.any():
            bits = text_bits(model, [t.as_py() for t in column.filter(pa.array(known)).cast(pa.large_binary())])
            best = bits.argmin(axis=1)
            langs[known] = np.array(model.languages, object)[best]
            scores[known] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return predict(text)
