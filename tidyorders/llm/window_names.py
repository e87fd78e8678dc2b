"""Hash many windows of one text at once with numpy.

A polynomial hash of a window is the difference of two running sums over the text,
so one pass names windows of any number and length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CHUNK = 1 << 20


@lru_cache(maxsize=None)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random weights of the byte values; the powers of a random odd multiplier and of its inverse."""
    random = np.random.default_rng(1)
    weights = random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    factor = int(random.integers(0, 1 << 60)) * 8 + 5
    tables = [np.full(CHUNK, x, np.uint64) for x in (factor, pow(factor, -1, 1 << 64))]
    for table in tables:
        table[0] = 1
        np.multiply.accumulate(table, out=table)
    return weights, *tables


def window_names(text: np.ndarray, *windows: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """A 64-bit name for each window of the text; windows with equal bytes get equal names.

    Each of ``windows`` holds sorted starts and their ends, at most half a chunk apart. Long
    texts are named chunk by chunk, which doesn't change the names.
    """
    if len(text) > CHUNK:
        found = [np.empty(len(starts), np.uint64) for starts, _ in windows]
        for low in range(0, len(text), CHUNK // 2):
            cuts = [slice(*np.searchsorted(starts, (low, low + CHUNK // 2))) for starts, _ in windows]
            here = [(starts[at] - low, ends[at] - low) for at, (starts, ends) in zip(cuts, windows)]
            for names, at, part in zip(found, cuts, window_names(text[low : low + CHUNK], *here)):
                names[at] = part
        return found
    weights, powers, inverse = _powers()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(weights[text] * powers[: len(text)], out=sums[1:])
    found = []
    for starts, ends in windows:
        names = (sums[ends] - sums[starts]) * inverse[starts]
        names ^= (ends - starts).astype(np.uint64)
        # The high bits of such a sum depend on all bytes, the low ones don't: mix them.
        names ^= names >> np.uint64(32)
        names *= np.uint64(0x9E3779B97F4A7C15)
        found.append(names ^ (names >> np.uint64(29)))
    return found


def word_names(data: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and names of the words of a text; ``separator`` tells for each byte value whether it parts words."""
    edges = np.diff(separator[data].astype(np.int8), prepend=1, append=1)
    starts, ends = np.nonzero(edges == -1)[0], np.nonzero(edges == 1)[0]
    # A word longer than a window is named by its first and last bytes and its length.
    longest = CHUNK // 2 - 1
    if not len(starts) or (ends - starts).max() <= longest:
        return starts, window_names(data, (starts, ends))[0]
    heads, tails = window_names(data, (starts, np.minimum(ends, starts + longest)), (np.maximum(starts, ends - longest), ends))
    return starts, np.where(ends - starts > longest, heads * np.uint64(3) + tails + (ends - starts).astype(np.uint64), heads)
