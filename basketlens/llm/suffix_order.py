"""Sorting the suffixes of many short texts in two stages.

Only suffixes that are smaller than the one that starts a byte later are sorted by comparing them.  Any other suffix
takes its place from the one after it: scanning the suffixes by their first byte, in ascending order, meets every
suffix before the one that starts a byte earlier, which then goes to the next free place of its own first byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SORTED_AT_ONCE = 1 << 15


class _Suffixes:
    """The suffixes of joined ``texts`` that start at one of the first ``counts`` bytes of a text.

    ``needed`` holds further ones: those that the places of these follow from.
    """

    def __init__(self, texts: list[bytes], counts: np.ndarray, width: int) -> None:
        self.data, self.width = b"".join(texts), width
        self.bytes = np.frombuffer(self.data, np.uint8)
        lengths = np.array([len(t) for t in texts])
        self.ends = np.cumsum(lengths)
        starts, size = self.ends - lengths, len(self.data)
        self.end_of = np.repeat(self.ends, lengths)
        self.is_first = np.zeros(size + 1, bool)
        self.is_first[starts] = True

        # A suffix compares with its successor as its first byte does with the next different one.
        change = np.zeros(size, np.int8)
        change[:-1] = np.sign(self.bytes[1:].astype(np.int16) - self.bytes[:-1])
        change[self.ends - 1] = -1
        places = np.arange(size)
        different = np.minimum.accumulate(np.where(change != 0, places, size)[::-1])[::-1]
        self.smaller = change[different] > 0
        next_smaller = np.minimum.accumulate(np.where(self.smaller, places, size)[::-1])[::-1]

        self.wanted = self._between(starts, starts + counts)
        last = np.minimum(next_smaller[starts + counts - 1], self.ends - 1)
        self.needed = self._between(starts, last + 1)

    def _between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(marks, starts, 1)
        np.add.at(marks, stops, -1)
        return np.cumsum(marks[:-1], dtype=np.int8) > 0

    def sorted_smaller(self) -> np.ndarray:
        """Suffixes smaller than their successors, ascending by their first ``width`` bytes."""
        places = np.flatnonzero(self.needed & self.smaller)
        ends, begin = self.end_of[places], np.zeros(len(places), np.uint64)
        for k in range(8):
            byte = np.where(places + k < ends, self.bytes[np.minimum(places + k, len(self.bytes) - 1)], 0)
            begin = begin << np.uint64(8) | byte.astype(np.uint64)
        order = np.argsort(begin, kind="stable")
        places, begin = places[order], begin[order]
        # Only those that begin alike need to be compared further, in blocks that don't cut such a group.
        same = begin[1:] == begin[:-1]
        alike = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
        groups = np.flatnonzero(np.diff(begin[alike], prepend=begin[alike][:1] - np.uint64(1)))
        at = 0
        while at < len(alike):
            following = np.searchsorted(groups, at + _SORTED_AT_ONCE)
            stop = groups[following] if following < len(groups) else len(alike)
            own = places[alike[at:stop]]
            ends = np.minimum(own + self.width, self.end_of[own]).tolist()
            texts = [self.data[a:b] for a, b in zip(own.tolist(), ends)]
            places[alike[at:stop]] = own[sorted(range(len(texts)), key=texts.__getitem__)]
            at = stop
        return places

    def _before(self, places: np.ndarray) -> np.ndarray:
        """Suffixes that start a byte earlier and take their place from those at ``places``."""
        before = places[~self.is_first[places]] - 1
        return before[self.needed[before] & ~self.smaller[before]]

    def ascending(self) -> Iterator[np.ndarray]:
        """All needed suffixes by their first byte."""
        compared = self.sorted_smaller()
        bounds = np.searchsorted(self.bytes[compared], np.arange(257))
        placed: list[list[np.ndarray]] = [[] for _ in range(256)]

        def place(before: np.ndarray) -> None:
            first = self.bytes[before]
            order = np.argsort(first, kind="stable")
            edges = np.flatnonzero(np.diff(first[order])) + 1
            for own in np.split(before[order], edges):
                if len(own):
                    placed[self.bytes[own[0]]].append(own)

        last = self.ends - 1  # the end of a text is smaller than any byte
        place(last[self.needed[last]])
        for byte in range(256):
            found = np.concatenate(placed[byte]) if placed[byte] else np.empty(0, np.int64)
            bucket = [found]
            while len(found):  # runs of one byte fill their bucket from within
                found = self._before(found)
                found = found[self.bytes[found] == byte]
                bucket.append(found)
            bucket.append(compared[bounds[byte] : bounds[byte + 1]])
            suffixes = np.concatenate(bucket)
            if len(suffixes):
                yield suffixes
                before = self._before(suffixes)
                place(before[self.bytes[before] > byte])


def sorted_windows(texts: list[bytes], counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of ``width`` bytes at the first ``counts`` bytes of each text, in ascending order.

    Returns their places in the joined texts, and whether each shares all its bytes with the one before it.  Every
    text must have at least ``counts + width - 1`` bytes, and each count must be positive.
    """
    suffixes = _Suffixes(texts, counts, width)
    order = np.concatenate(list(suffixes.ascending()))
    order = order[suffixes.wanted[order]]
    same, last, data = [], None, suffixes.data
    for at in order.tolist():
        window = data[at : at + width]
        same.append(window == last)
        last = window
    return order, np.array(same, bool)
