"""Varint encoding for lists of small non-negative integers, with one binary value per list.

Integers use LEB128: seven bits per byte, least significant first, with the high bit set on all bytes but the last.
Spark can then store and shuffle a list as a single value instead of converting every element at every step.
"""

import numpy as np
import pyarrow as pa

_PAYLOAD_BITS = 7
_CONTINUATION_BIT = 1 << _PAYLOAD_BITS


def pack_lists(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Encode each list ``values[bounds[i]:bounds[i + 1]]`` as one binary value."""
    widths = np.ones(len(values), np.int32)
    for shift in range(
        _PAYLOAD_BITS, int(values.max(initial=0)).bit_length(), _PAYLOAD_BITS
    ):
        widths += values >= 1 << shift
    offsets = np.append(np.int32(0), np.cumsum(widths, dtype=np.int32))
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        packed[positions] = values & (_CONTINUATION_BIT - 1)
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        packed[positions[remaining]] |= _CONTINUATION_BIT
        values = values[remaining] >> _PAYLOAD_BITS
        positions = positions[remaining] + 1
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_lists`` back into ``values`` and ``bounds``."""
    lists = lists.cast(pa.large_binary())
    _, offsets, data = lists.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(lists) + 1, 8 * lists.offset)
    packed = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    end_positions = np.flatnonzero(packed < _CONTINUATION_BIT)
    values = packed[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    for i in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > i)
        values[remaining] = values[remaining] << _PAYLOAD_BITS | packed[
            end_positions[remaining] - i
        ] & (_CONTINUATION_BIT - 1)
    return values, np.searchsorted(end_positions, offsets - offsets[0])
