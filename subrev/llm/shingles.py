"""Word shingles of many texts at once, as 64-bit hashes.

Words are runs of characters other than space and the control characters 9 to 13;
A to Z count as lower case. All bytes of a batch are hashed together, a bounded
number at a time, so a text costs a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
BYTES_AT_ONCE = 1 << 20

_BYTE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    inside = ~_SPACE[data]
    at = np.flatnonzero(inside)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1])
    lengths = np.diff(np.r_[first, len(at)])
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    return at[first], _mix(np.add.reduceat(_BYTE[data[at]] * powers[place], first))


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has one shingle, the whole of it; a text
    without words has none.
    """
    k = 0
    while k < len(texts):
        size, stop = 0, k
        while stop < len(texts) and (stop == k or size + len(texts[stop]) < BYTES_AT_ONCE):
            size += len(texts[stop]) + 1
            stop += 1
        bounds = np.cumsum([0, *(len(t) + 1 for t in texts[k:stop])])
        starts, words = _word_hashes(np.frombuffer(b" ".join(texts[k:stop]), np.uint8))
        edges = np.searchsorted(starts, bounds)
        joined = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
        for place, factor in enumerate(_PLACE):
            joined += words[place:place + len(joined)] * factor
        joined = _mix(joined)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(joined[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield _mix(np.array([(words[a:b] * _PLACE[:b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
        k = stop
