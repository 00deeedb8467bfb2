"""Words of many texts at once, as hashes.

Words are runs of digits, letters a to z after lowering A to Z, and characters
beyond ASCII.
"""

from __future__ import annotations

import functools

import numpy as np

HASH_FACTOR = 0x9E3779B97F4A7C15

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_in_word = np.zeros(256, bool)
_in_word[48:58] = _in_word[97:123] = _in_word[128:] = True


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    up, down = np.full(size, HASH_FACTOR, np.uint64), np.full(size, pow(HASH_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(data: np.ndarray, offsets: np.ndarray):
    """Words of all texts: lower-case text, first byte, end, hash and row."""
    text = LOWER[data]
    inside = np.append(_in_word[text], False)
    before = np.append(False, inside[:-1])
    edge = offsets[:-1][offsets[:-1] < len(text)]
    start = inside & ~before
    start[edge] = inside[edge]
    end = before & ~inside
    end[edge] = before[edge]
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    hashes = np.empty(len(start), np.uint64)
    piece = 1 << 18
    row = np.searchsorted(offsets, start, "right") - 1
    at = 0
    while at < len(start):
        # as many words as fit the table of powers, or one that is longer
        stop = max(at + 1, int(np.searchsorted(end, start[at] + piece, "right")))
        a, b = start[at], end[stop - 1]
        up, down = _powers(1 << max(18, int(b - a).bit_length()))
        total = np.append(np.uint64(0), np.cumsum((text[a:b].astype(np.uint64) + np.uint64(1)) * up[: b - a]))
        hashes[at:stop] = (total[end[at:stop] - a] - total[start[at:stop] - a]) * down[start[at:stop] - a]
        at = stop
    return text, start, end, hashes ^ (hashes >> np.uint64(31)), row
