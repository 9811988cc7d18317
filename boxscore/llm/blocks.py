"""Patched frame-of-reference coding of integer arrays.

Blocks of 128 values each store their minimum, the differences from it
packed at the width that fits nine values in ten, and an exception list with
the high bits of the rest.  An index of block starts lets a reader decode
any block alone.

Layout, all little-endian: counts of values, blocks, exceptions (3 x uint32);
block starts in words (uint32 each, one more than blocks); minima (uint32);
exceptions before each block (uint32, one more than blocks); exceptions'
high bits (uint32); packed words (uint32); widths (uint8); exceptions'
positions in their block (uint8).
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
FITS = 0.9  # share of a block's values that the packed width holds


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below 2**width as rows of 4 * width words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        words[word] |= lanes[lane] << np.uint32(shift)
        if shift + width > 32:
            words[word + 1] |= lanes[lane] >> np.uint32(32 - shift)
    return words.T.reshape(len(values), 4 * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((32, columns.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = columns[word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[lane] |= columns[word + 1] << np.uint32(32 - shift)
    if width < 32:
        lanes &= np.uint32((1 << width) - 1)
    return lanes.T.reshape(len(words), BLOCK)


def encode(values: np.ndarray) -> bytes:
    """Values from 0 to 2**32 - 1, any number of them, as bytes."""
    count = len(values)
    blocks = -(-count // BLOCK)
    rest = np.empty(blocks * BLOCK, np.uint32)
    rest[:count] = values
    rest[count:] = values[-1] if count else 0
    rest = rest.reshape(blocks, BLOCK)
    minima = rest.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest -= minima[:, None]
    at = int(BLOCK * FITS)
    widths = _bit_length(np.partition(rest, at, axis=1)[:, at]) if blocks else np.zeros(0, np.uint8)
    starts = np.concatenate([[0], np.cumsum(4 * widths.astype(np.int64))])
    packed = np.zeros(starts[-1], np.uint32)
    high = np.zeros_like(rest)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        own = rest[rows]
        if width < 32:
            high[rows] = own >> np.uint32(width)
            own &= np.uint32((1 << width) - 1)
        if width:
            packed[starts[rows][:, None] + np.arange(4 * width)] = _pack(own, width)
    block, position = np.nonzero(high)
    before = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=blocks))])
    words = [np.array([count, blocks, len(block)]), starts, minima, before, high[block, position], packed]
    return b"".join([*(x.astype("<u4").tobytes() for x in words), widths.tobytes(), position.astype(np.uint8).tobytes()])


class Blocks:
    """Reads what :func:`encode` wrote, one block or all."""

    def __init__(self, data: bytes):
        self.count, blocks, exceptions = np.frombuffer(data, "<u4", 3).tolist()
        self.blocks, at = blocks, 12

        def take(n: int, kind: str = "<u4") -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out

        self.starts, self.minima, self.before = take(blocks + 1), take(blocks), take(blocks + 1)
        self.high = take(exceptions)
        self.packed = take(int(self.starts[-1]))
        self.widths, self.positions = take(blocks, "u1"), take(exceptions, "u1")

    def block(self, i: int) -> np.ndarray:
        """The values of block ``i`` alone."""
        width = int(self.widths[i])
        out = np.zeros(BLOCK, np.uint32)
        if width:
            out = _unpack(self.packed[self.starts[i]:self.starts[i + 1]][None, :], width)[0]
        own = slice(int(self.before[i]), int(self.before[i + 1]))
        out[self.positions[own]] |= self.high[own] << np.uint32(width)
        return (out + self.minima[i])[:self.count - i * BLOCK]

    def all(self) -> np.ndarray:
        out = np.zeros((self.blocks, BLOCK), np.uint32)
        for width in np.unique(self.widths[self.widths > 0]).tolist():
            rows = np.flatnonzero(self.widths == width)
            out[rows] = _unpack(self.packed[self.starts[rows].astype(np.int64)[:, None] + np.arange(4 * width)], width)
        block = np.repeat(np.arange(self.blocks), np.diff(self.before.astype(np.int64)))
        out[block, self.positions] |= self.high << self.widths[block].astype(np.uint32)
        out += self.minima[:, None]
        return out.reshape(-1)[:self.count]
