"""Texts of an Arrow column as one numpy array of bytes, and back.

Working on all texts of a batch at once keeps short documents as cheap per byte
as long ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: The byte values that part words: space and the five ASCII line and tab characters.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column (null: none), and where each value begins, then where the last one ends."""
    values = pa.concat_arrays([column.fill_null(b"")])
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int32)
    data = values.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring ``offsets`` as a binary column."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all stretches, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
