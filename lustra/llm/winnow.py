"""Winnowing: a few hashes of a text, chosen so that equal passages choose equal hashes.

Every window of consecutive k-gram hashes keeps its smallest hash, the last of
equal ones. Two texts that share a passage of ``gram + window - 1`` bytes share
a whole window, and so a kept hash at the same place of the passage.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of each run of ``gram`` bytes."""
    doubled, size, base = data.astype(np.uint64) + np.uint64(1), 1, _BASE
    out, done = None, 0
    while True:
        if gram & size:
            # Hashes of the first ``done`` bytes, then of ``size`` more.
            out = doubled if out is None else out[: len(data) - done - size + 1] * np.uint64(base) + doubled[done:]
            done += size
        if done == gram:
            break
        doubled = doubled[:-size] * np.uint64(base) + doubled[size:]
        size, base = size * 2, base * base % (1 << 64)
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of hashes the position of its smallest one, the last of equal ones.

    Only the upper half of a hash is compared. Fewer hashes are one window.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    window = min(window, len(hashes))
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    size = 1
    while size < window:
        step = min(size, window - size)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        size += step
    return 0xFFFFFFFF - (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)


def distinct_sorted(positions: np.ndarray) -> np.ndarray:
    return positions[np.diff(positions, prepend=-1) != 0]
