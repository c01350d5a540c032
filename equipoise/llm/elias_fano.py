"""Elias-Fano encoding: n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of each value are bit-packed. The high bits are unary-coded: the value at index `i` sets bit
`(value >> low_width) + i` of a bit vector. A rank directory stores the number of set bits before each
block of that vector, so the i-th set bit, and hence the value, is found without decoding other values.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from equipoise.llm.arrays import counts_to_bounds

_BLOCK_BYTES = 32
# Header fields: value count, low-bit width, block count.
_HEADER = "<III"
_ONES = np.dtype("<u4")


@dataclass(frozen=True, eq=False)
class EliasFano:
    count: int
    low_width: int
    low_bits: np.ndarray
    high_blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2^32 unsigned integers."""
        values, count = np.ascontiguousarray(values, dtype="<u8"), len(values)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the numbers must not descend")
        max_value = int(values[-1]) if count else 0
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(count, 8),
            axis=1,
            count=low_width,
            bitorder="little",
        )
        num_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        high_bits = np.zeros(8 * _BLOCK_BYTES * num_blocks, dtype=bool)
        high_bits[
            (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        ] = True
        high_blocks = np.packbits(high_bits, bitorder="little").reshape(
            num_blocks, _BLOCK_BYTES
        )
        ones_before = counts_to_bounds(high_bits.reshape(num_blocks, -1).sum(axis=1))[
            :-1
        ].astype(_ONES)
        return cls(
            count,
            low_width,
            np.packbits(low_bits, bitorder="little"),
            high_blocks,
            ones_before,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width, num_blocks = struct.unpack_from(_HEADER, data)
        section_sizes = [
            struct.calcsize(_HEADER),
            _ONES.itemsize * num_blocks,
            _BLOCK_BYTES * num_blocks,
        ]
        _, ones_before, high_blocks, low_bits = np.split(
            np.frombuffer(data, np.uint8), np.cumsum(section_sizes)
        )
        return cls(
            count,
            low_width,
            low_bits,
            high_blocks.reshape(num_blocks, _BLOCK_BYTES),
            ones_before.view(_ONES),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.count, self.low_width, len(self.high_blocks))
        return (
            header
            + self.ones_before.tobytes()
            + self.high_blocks.tobytes()
            + self.low_bits.tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`, which need not be sorted."""
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"the sequence has {self.count} numbers")
        block_ids = np.searchsorted(self.ones_before, indices, side="right") - 1
        ranks = np.unpackbits(
            self.high_blocks[block_ids], axis=1, bitorder="little"
        ).cumsum(axis=1, dtype=np.int16)
        high_offsets = 8 * _BLOCK_BYTES * block_ids + (
            ranks <= (indices - self.ones_before[block_ids])[:, None]
        ).sum(axis=1)
        low_offsets = indices[:, None] * self.low_width + np.arange(self.low_width)
        low_values = (
            (self.low_bits[low_offsets >> 3] >> (low_offsets & 7) & 1)
            << np.arange(self.low_width)
        ).sum(axis=1)
        return (high_offsets - indices).astype(np.uint64) << np.uint64(
            self.low_width
        ) | low_values.astype(np.uint64)
