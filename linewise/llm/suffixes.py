"""Repeated byte strings, found with suffix arrays built by induced sorting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from linewise.llm.windows import Unit, remove_repeats

#: Distinct symbols up to which sorting by buckets pays; above it, ranks are doubled.
BUCKETS = 1 << 11


def _ranked(text: np.ndarray) -> np.ndarray:
    """Suffix order by doubling the compared length until all ranks differ."""
    n, width = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-width or None] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1 or width >= n:
            return order
        width *= 2


def _deal(places: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append places to the buckets of their symbols, keeping their order."""
    symbols = text[places]
    order = np.argsort(symbols, kind="stable")
    places, symbols = places[order], symbols[order]
    cuts = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(places)]
    for begin, end in zip(cuts, cuts[1:]) if len(places) else ():
        buckets[symbols[begin]].append(places[begin:end])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given leftmost-smaller ones in order.

    ``smaller`` marks suffixes smaller than their right neighbour.  Going up
    through the buckets, each placed suffix places the larger suffix before
    it; going down, each places the smaller one.  A bucket is handled as
    whole arrays, again until nothing more falls into it.
    """
    size = int(text.max()) + 1
    large, small, given = ([[] for _ in range(size)] for _ in range(3))
    _deal(seeds, text, given)

    def before(part: np.ndarray, kind: bool) -> np.ndarray:
        places = part[part > 0] - 1
        return places[smaller[places] == kind]

    def spread(bucket: list[np.ndarray], kind: bool, into: list[list[np.ndarray]]) -> None:
        done = 0
        while done < len(bucket):  # grows while it is read
            bucket[done:] = [np.concatenate(bucket[done:])]
            _deal(before(bucket[done], kind), text, into)
            done += 1

    for bucket in range(size):
        spread(large[bucket], False, large)
        spread(given[bucket], False, large)
    for bucket in reversed(range(size)):
        spread(small[bucket], True, small)
        spread([part[::-1] for part in reversed(large[bucket])], True, small)
    small[text[-1]] = [np.array([len(text) - 1])]
    return np.concatenate([part for b in range(size) for part in (*large[b], *(x[::-1] for x in reversed(small[b])))])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the text must end in a zero
    that occurs nowhere else."""
    n = len(text)
    if n < 3 or int(text.max()) >= BUCKETS:
        return _ranked(text)
    step = np.sign(np.diff(text.astype(np.int64), append=0))
    step[-1] = 1
    settled = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(settled[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost)
    order = order[is_leftmost[order]]

    length = np.zeros(n, np.int64)
    length[leftmost] = np.diff(leftmost, append=n - 1) + 1
    same = np.zeros(len(order), bool)
    open_ = np.flatnonzero(length[order[1:]] == length[order[:-1]]) + 1
    offset = 0
    while len(open_):
        a, b = order[open_], order[open_ - 1]
        done = length[a] == offset
        same[open_[done]] = True
        a, b, open_ = a[~done], b[~done], open_[~done]
        open_ = open_[text[a + offset] == text[b + offset]]
        offset += 1
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(~same) - 1
    if not same.any():
        return _induce(text, smaller, order)
    return _induce(text, smaller, leftmost[suffix_array(names[leftmost])])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by its start, the length it shares with its
    predecessor in sorted order.

    Where the symbols before a suffix and its predecessor agree, the length
    is one less than that of the suffix to the left; the others are compared.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    starts = np.arange(n)
    derived = (previous > 0) & (starts > 0)
    derived[derived] = text[starts[derived] - 1] == text[previous[derived] - 1]
    heads = np.flatnonzero(~derived)
    shared = np.zeros(n, np.int64)
    left = heads[previous[heads] >= 0]
    padded = np.concatenate((text, np.full(8, 0, text.dtype)))
    offset = 0
    while len(left):
        a, b = left + offset, previous[left] + offset
        inside = np.maximum(a, b) < n
        left, a, b = left[inside], a[inside], b[inside]
        left = left[padded[a] == padded[b]]
        shared[left] += 1
        offset += 1
    head = np.maximum.accumulate(np.where(derived, 0, starts))
    return shared[head] - (starts - head)


def earlier_windows(segments: list[bytes], ids: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """For each segment, the starts of its ``size``-byte strings that also
    start at a smaller (id, place) in any of the segments."""
    if not segments:
        return []
    lengths = np.array([len(s) for s in segments], np.int64)
    offsets = np.cumsum(lengths + 1) - lengths - 1
    text = np.ones(int(lengths.sum()) + len(segments) + 1, np.int16)
    for segment, at in zip(segments, offsets.tolist()):
        text[at:at + len(segment)] = np.frombuffer(segment, np.uint8).astype(np.int16) + 2
    text[-1] = 0
    order = suffix_array(text)
    prefixes = common_prefixes(text, order)
    owner = np.repeat(np.arange(len(segments)), lengths + 1)
    place = np.arange(len(text) - 1) - offsets[owner]
    order = order[order < len(text) - 1]
    group = np.cumsum(prefixes[order] < size)
    fits = place[order] + size <= lengths[owner[order]]
    order, group = order[fits], group[fits]
    holder = np.unique(ids, return_inverse=True)[1]
    spot = holder[owner[order]] << 40 | place[order] + starts[owner[order]]
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.minimum.reduceat(spot, begins) if len(order) else spot
    late = order[spot > np.repeat(first, np.diff(begins, append=len(order)))]
    late = np.sort(late)
    return np.split(place[late], np.searchsorted(owner[late], np.arange(1, len(segments))))


def remove_repeated_strings(docs: DataFrame, size: int = 100) -> DataFrame:
    """Remove every byte covered by a ``size``-byte string that also starts
    earlier in the corpus (smaller doc_id, or earlier in the same text).

    See ``windows.remove_repeats`` for the columns and for odd rows.
    """
    unit = Unit(words=False, size=size, gram=1 << max((size // 3).bit_length() - 1, 0), within=True)
    return remove_repeats(docs, unit, lambda segments, ids, starts: earlier_windows(segments, ids, starts, size))
