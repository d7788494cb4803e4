"""Fast tokenizing of whole texts with a tokenizer file of the ``tokenizers`` library.

The supported tokenizers never join a word with the white space after it.  Each text is therefore cut after every
word, each distinct piece is encoded once, and a text's ids are those of its pieces in order.  Texts with other
white space than ASCII are encoded whole.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

from basketlens.llm.words import _IS_SPACE, span_hashes

#: White space of Unicode outside ASCII.
_WIDE_SPACE = re.compile("[\u0085   -     　]")
_ENCODE_AT_ONCE = 5000


class PieceEncoder:
    """Encodes UTF-8 texts; keeps the ids of at most ``max_pieces`` distinct pieces in memory.

    The names of special tokens in a text become those tokens, as the library does it, or plain text if
    ``special_as_text``.
    """

    def __init__(self, tokenizer_file: str, special_as_text: bool = False, max_pieces: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = special_as_text
        # Special tokens may take white space beside them, so texts that name one are encoded whole.
        added = [] if special_as_text else self._tokenizer.get_added_tokens_decoder().values()
        self._special = re.compile(b"|".join(re.escape(t.content.encode()) for t in added) or b"(?!)")
        self._max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)  # sorted hashes of pieces
        self._entry = np.empty(0, np.int64)  # where in _starts each of them is
        self._starts = np.zeros(1, np.int64)  # bounds of each entry in _ids
        self._ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        encoded = []
        for at in range(0, len(pieces), _ENCODE_AT_ONCE):
            batch = self._tokenizer.encode_batch_fast(pieces[at : at + _ENCODE_AT_ONCE], add_special_tokens=False)
            encoded += [e.ids for e in batch]
        entries = np.arange(len(pieces)) + len(self._starts) - 1
        ends = self._starts[-1] + np.cumsum([len(ids) for ids in encoded], dtype=np.int64)
        self._starts = np.concatenate([self._starts, ends])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        places = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, places, hashes)
        self._entry = np.insert(self._entry, places, entries)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers, without special tokens around it."""
        wide = {i for i, t in enumerate(texts) if not t.isascii() and _WIDE_SPACE.search(t.decode())}
        whole = wide | {i for i, t in enumerate(texts) if self._special.search(t)}
        out = self._encode_pieces([b"" if i in whole else t for i, t in enumerate(texts)])
        for i in whole:
            out[i] = np.array(self._tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, np.uint32)
        return out

    def _encode_pieces(self, texts: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        if not len(data):
            return [np.empty(0, np.uint32) for _ in texts]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        space = _IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        hashes, first, piece = np.unique(span_hashes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if len(self._known) > self._max_pieces:
            self._forget()
        place = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        new = self._known[place] != hashes if len(self._known) else np.ones(len(hashes), bool)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[cuts[i] : cuts[i + 1]].decode() for i in first[new]])
            place = np.searchsorted(self._known, hashes)
        entry = self._entry[place][piece]
        starts = self._starts[entry]
        lengths = self._starts[entry + 1] - starts
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])]
        return np.split(ids, before[np.searchsorted(cuts, bounds[1:-1])])


_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def encoder_for(tokenizer_file: str, special_as_text: bool) -> PieceEncoder:
    """One encoder per tokenizer file and Python worker, reused by later tasks."""
    key = tokenizer_file, special_as_text
    if key not in _encoders:
        _encoders[key] = PieceEncoder(*key)
    return _encoders[key]
