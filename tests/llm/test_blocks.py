"""Coded integer blocks give back exactly what went in."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxscore.llm.blocks import BLOCK, Blocks, encode


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 20), st.integers(0, 2**32 - 1)), max_size=700))
def test_round_trip(values):
    values = np.array(values, np.uint32)
    blocks = Blocks(encode(values))
    assert np.array_equal(blocks.all(), values)
    for i in range(blocks.blocks):
        assert np.array_equal(blocks.block(i), values[i * BLOCK:(i + 1) * BLOCK])


@pytest.mark.parametrize("high", [1, 2**9, 2**16, 2**31, 2**32])
def test_outliers_do_not_widen_a_block(high):
    values = np.random.default_rng(3).integers(0, high, 5000, dtype=np.uint64).astype(np.uint32)
    assert np.array_equal(Blocks(encode(values)).all(), values)
    small = np.arange(BLOCK, dtype=np.uint32) % 8
    small[5] = 2**31
    assert Blocks(encode(small)).widths[0] == 3
