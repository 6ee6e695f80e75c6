"""Repeated word passages, found with compressed FM-indexes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from linewise.llm.suffixes import suffix_array
from linewise.llm.windows import Unit, remove_repeats


class WaveletTree:
    """Counts of any symbol before any place, one packed bit vector a level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols >> level & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, "<u8")
            words.view(np.uint8)[:len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((level, words, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))
        self.begins = np.searchsorted(self._keys(symbols), self._keys(np.arange(int(symbols.max()) + 1)))

    def _keys(self, symbols: np.ndarray) -> np.ndarray:
        """The order in which the last level holds the symbols: by their bits read backwards."""
        keys = np.zeros(len(symbols), np.int64)
        for place, (level, *_) in enumerate(self.levels):
            keys |= (symbols >> level & 1) << place
        return keys

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        at = places
        for level, words, before, zeros in self.levels:
            word = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & low)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at - self.begins[symbols]


class FMIndex:
    """Backward search over a text of small integers that ends in its only zero."""

    def __init__(self, text: np.ndarray) -> None:
        self.order = suffix_array(text)
        self.tree = WaveletTree(text[self.order - 1])
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))

    def matches(self, text: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of a streamed text: for each end, the length
        (up to ``most``) of the longest match that ends there, and the
        interval of suffixes that begin with it."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order))
        length, open_ = np.zeros(len(ends), np.int64), np.arange(len(ends))
        for step in range(most):
            open_ = open_[ends[open_] > step]
            symbols = text[ends[open_] - step - 1]
            begin = self.first[symbols] + self.tree.count(symbols, low[open_])
            end = self.first[symbols] + self.tree.count(symbols, high[open_])
            found = end > begin
            open_ = open_[found]
            low[open_], high[open_] = begin[found], end[found]
            length[open_] += 1
        return length, low, high


def earlier_passages(segments: list[bytes], ids: np.ndarray, size: int) -> list[np.ndarray]:
    """For each segment, the starts of its ``size``-word windows that also
    occur in a segment with a smaller id."""
    if not segments:
        return []
    words = [s.split(b" ") for s in segments]
    lengths = np.array([len(w) for w in words], np.int64)
    known: dict[bytes, int] = {}
    flat = [known.setdefault(w, len(known) + 2) for part in words for w in (*part, b" ")]
    text = np.array([*flat, 0], np.int64)
    index = FMIndex(text)
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    place = np.arange(len(owner)) - (np.cumsum(lengths + 1) - lengths - 1)[owner]
    ends = np.flatnonzero((place >= size) & (place <= lengths[owner]))
    length, low, high = index.matches(text, ends, size)
    holder = np.append(ids[owner], np.iinfo(np.int64).max)[index.order]
    # Windows of one length have equal or separate intervals.
    begins, at = np.unique(low, return_inverse=True)
    closes = np.zeros(len(begins), np.int64)
    closes[at] = high
    cuts = np.stack((begins, closes), 1).ravel()
    least = np.minimum.reduceat(np.append(holder, np.iinfo(np.int64).max), cuts)[::2] if len(cuts) else cuts
    late = ends[(length >= size) & (least[at] < ids[owner[ends]])]
    return np.split(place[late] - size, np.searchsorted(owner[late], np.arange(1, len(words))))


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also
    starts in a document with a smaller doc_id.

    Words are separated by ASCII white space and compared unchanged.  See
    ``windows.remove_repeats`` for the columns and for odd rows.
    """
    unit = Unit(words=True, size=size, gram=1 << max((size // 3).bit_length() - 1, 0), within=False)
    return remove_repeats(docs, unit, lambda segments, ids, _: earlier_passages(segments, ids, size))
