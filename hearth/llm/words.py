"""Words of many texts at once: their places in the text bytes, and hashes."""

from __future__ import annotations

import functools

import numpy as np

#: ASCII white space, which parts words.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: ASCII capitals in lower case.
LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Bytes whose words are hashed at once.
BLOCK = 1 << 22
BASE = 0x9E3779B97F4A7C15


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the n + 1 numbers of words before each text."""
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.append(False, solid), np.append(solid, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@functools.lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from sums of its bytes times powers of an odd number."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(int(np.searchsorted(ends, starts[low] + BLOCK, "right")), low + 1)
        first, last = starts[low], ends[high - 1]
        size = max(BLOCK, 1 << int(last - first).bit_length()) + 1
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[: last - first], out=sums[1:])
        at, to = starts[low:high] - first, ends[low:high] - first
        out[low:high] = (sums[to] - sums[at]) * _powers(pow(BASE, -1, 1 << 64), size)[at]
        low = high
    return mixed(out)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, and the numbers of runs before each text.

    A text of fewer words has one run, all of them; one without words has none.
    """
    n = np.diff(counts)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.append(0, np.cumsum(runs))
    start = np.arange(bounds[-1]) + np.repeat(counts[:-1] - bounds[:-1], runs)
    end = np.repeat(counts[1:], runs)
    out = np.zeros(len(start), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        out = mixed(out * np.uint64(BASE) + np.where(start + k < end, padded[start + k], np.uint64(0)))
    return out, bounds


def numbered(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes that also tell the first, second, ... occurrence of a value in its text."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    key = values ^ mixed(owner + np.uint64(1))
    order = np.argsort(key, kind="stable")
    first = np.append(True, key[order[1:]] != key[order[:-1]])[: len(order)]
    group = np.flatnonzero(first)
    count = np.arange(len(order)) - np.repeat(group, np.diff(np.append(group, len(order))))
    again = np.flatnonzero(count)
    out = values.copy()
    out[order[again]] = mixed(values[order[again]] + count[again].astype(np.uint64) * np.uint64(BASE))
    return out
