"""Internal pattern matching: find the next occurrence of a block within the same sequence.

A block's occurrences form a suffix array interval, so finding the first one at or after a position
is a range successor query (Kociumaka et al. 2015). All methods are vectorised over query arrays.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """A wavelet tree over a permutation of 0 to ``n - 1``, using two bits per value per level."""

    def __init__(self, values: np.ndarray) -> None:
        self.size, self._levels = len(values), {}
        for bit in reversed(range(self.size.bit_length())):
            is_set = (values >> bit & 1).astype(bool)
            packed = np.packbits(
                np.pad(is_set, (0, 64 - self.size % 64)), bitorder="little"
            )
            words = packed.view("<u8")
            self._levels[bit] = words, np.append(
                0, np.cumsum(np.bitwise_count(words), dtype=int)
            )
            values = np.concatenate([values[~is_set], values[is_set]])

    def successor(self, ranges: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``lower_bound`` in each [start, end) range, or ``n`` if none."""
        lower_bound = np.minimum(lower_bound, self.size)
        node_ranges = ranges
        n_smaller = np.zeros(len(lower_bound), int)
        for bit in self._levels:
            left, right = self._children(bit, node_ranges)
            go_right = lower_bound >> bit & 1
            n_smaller += go_right * (left[1] - left[0])
            node_ranges = np.where(go_right, right, left)
        exists = n_smaller < ranges[1] - ranges[0]
        value = 0
        node_ranges = ranges
        for bit in self._levels:
            left, right = self._children(bit, node_ranges)
            go_right = n_smaller >= left[1] - left[0]
            n_smaller -= go_right * (left[1] - left[0])
            value = 2 * value + go_right
            node_ranges = np.where(go_right, right, left)
        return np.where(exists, value, self.size)

    def _children(self, bit: int, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its left (bit unset) and right (bit set) child ranges."""
        words, prefix_counts = self._levels[bit]
        low_bits_mask = (np.uint64(1) << (ranges & 63).astype(np.uint64)) - np.uint64(1)
        n_set = prefix_counts[ranges >> 6] + np.bitwise_count(
            words[ranges >> 6] & low_bits_mask
        )
        return ranges - n_set, self.size - prefix_counts[-1] + n_set


class SuffixIndex:
    """A suffix array over an integer sequence that ends in a unique sentinel.

    The array is built by prefix doubling, and the ranks from every level are retained. They
    identify each block of ``2 ** level`` symbols by the first sorted suffix that starts with it.
    Blocks at level ``n_levels`` or higher are all unique.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size, self._names = len(symbols), []
        suffix_array = np.arange(self.size, dtype=np.int32)
        ranks = np.zeros(self.size, np.int32)
        tied, keys = suffix_array.copy(), symbols
        while len(tied):
            sort_order = np.argsort(keys)
            suffix_array[tied], keys, ranks = (
                suffix_array[tied][sort_order],
                keys[sort_order],
                ranks.copy(),
            )
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            ranks[suffix_array[tied]] = np.maximum.accumulate(
                np.where(is_group_start, tied, 0)
            )
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            starts = suffix_array[tied]
            keys = (
                ranks[starts].astype(int) * self.size
                + ranks[starts + 2 ** len(self._names)]
            )
            self._names.append(ranks)
        self.n_levels = len(self._names) - 1
        self._starts = WaveletTree(suffix_array)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and suffix array intervals of a level's aligned blocks that repeat."""
        ranks = self._names[level]
        starts = np.arange(0, self.size, 2**level)
        block_ranks = ranks[starts]
        counts = np.bincount(ranks)[ranks[starts]]
        return (
            starts[counts > 1],
            np.array([block_ranks, block_ranks + counts])[:, counts > 1],
        )

    def next_of(self, intervals: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each block's first occurrence at or after ``position``, or ``size`` if none."""
        return self._starts.successor(intervals, position)

    def agreement_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length starting at two distinct positions."""
        length = np.zeros(len(left), int)
        for level in reversed(range(self.n_levels)):
            ranks = self._names[level]
            length += 2**level * (ranks[left + length] == ranks[right + length])
        return length

    def agreement_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before two positions, ``left < right``."""
        length = np.zeros(len(left), int)
        for level in reversed(range(self.n_levels)):
            starts = np.array([left, right]) - length - 2**level
            left_ranks, right_ranks = self._names[level].take(starts, mode="clip")
            length += 2**level * ((left_ranks == right_ranks) & (starts[0] >= 0))
        return length
