"""Tests for varint encoding of integer lists."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm.varints import pack_lists, unpack_lists

NUMBERS = st.integers(0, 2**31 - 1) | st.sampled_from(
    [0, 127, 128, 2**14 - 1, 2**14, 2**21, 2**28]
)


def pack(lists):
    return pack_lists(
        np.array([n for values in lists for n in values], np.int32),
        np.cumsum([0, *map(len, lists)]),
    )


def test_encodes_integers_as_leb128():
    assert pack([[0, 127], [], [128, 624_485]]).to_pylist() == [
        b"\x00\x7f",
        b"",
        b"\x80\x01\xe5\x8e\x26",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(NUMBERS)), st.integers(0, 3))
def test_sliced_packed_lists_round_trip(lists, offset):
    values, bounds = unpack_lists(pack(lists)[offset:])
    assert [
        values[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])
    ] == lists[offset:]
