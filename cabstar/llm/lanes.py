"""Bit-sliced counting: each of the 64 bits of a machine word is a lane with its own counter."""

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np

LANES = 64
NO_LANES = np.uint64(0)
ALL_LANES = ~NO_LANES


class LaneCounters:
    """Bit-sliced (vertical) counters, stored as one array of words per binary digit.

    Counters are initialized to their maximum value minus `limit`, so a carry out of the most
    significant digit means a count has exceeded the limit. `passed` is the mask of those overflows.
    """

    def __init__(self, shape: int | tuple[int, ...], limit: int):
        width = limit.bit_length()
        initial_value = (1 << width) - 1 - limit
        fill_values = (
            ALL_LANES if initial_value >> bit & 1 else NO_LANES for bit in range(width)
        )
        self._digits = [np.full(shape, fill_value) for fill_value in fill_values]
        self.passed = np.full(shape, NO_LANES)

    def add(self, planes: Sequence[np.ndarray]) -> None:
        """Add the bit planes to the counters. Carry-save adders halve the plane count per digit."""
        for bit, digit in enumerate(self._digits):
            carries = []
            for first, second in zip_longest(
                planes[::2], planes[1::2], fillvalue=NO_LANES
            ):
                partial_sum = digit ^ first
                carries.append(digit & first | partial_sum & second)
                digit = partial_sum ^ second
            self._digits[bit], planes = digit, carries
        for overflow in planes:
            self.passed |= overflow

    def keep(self, words: np.ndarray) -> None:
        """Keep only the counters of the selected words."""
        self._digits = [digit[words] for digit in self._digits]
        self.passed = self.passed[words]


def bits_of(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    byte_view = np.ascontiguousarray(words, "<u8").view(np.uint8)
    return np.unpackbits(byte_view, bitorder="little").reshape(-1, LANES)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into words. Its length must be a multiple of 64."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and lane indices of every set bit in a flat array."""
    nonzero_indices = np.flatnonzero(words)
    rows, lanes = np.nonzero(bits_of(words[nonzero_indices]))
    return nonzero_indices[rows], lanes
