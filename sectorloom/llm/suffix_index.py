"""Internal pattern matching: find other occurrences of a substring within the same text.

A substring's occurrences form a contiguous range of the suffix array, and a wavelet tree over that
array finds the first one at or after a given position. All queries are vectorised.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sectorloom.llm import arrays

NOT_FOUND = np.iinfo(np.int32).max


class WaveletTree:
    """Range successor queries on non-negative integers, using the wavelet matrix layout."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        self._above_all = int(values.max(initial=0)) + 1
        for bit in reversed(range(self._above_all.bit_length())):
            is_zero = values & (1 << bit) == 0
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._levels.append((1 << bit, zeros_before))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(self, spans: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Return the smallest value >= ``lower_bound`` in each span, or ``NOT_FOUND``.

        ``spans`` has a row of starts and a row of exclusive ends.
        """
        n_smaller = self._count_below(spans, np.minimum(lower_bound, self._above_all))
        exists = n_smaller < spans[1] - spans[0]
        successors = np.full(len(lower_bound), NOT_FOUND, np.int64)
        successors[exists] = self._select(spans[:, exists], n_smaller[exists])
        return successors

    def _count_below(self, spans: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros(len(limit), np.int32)
        for bit, zeros_before in self._levels:
            left = zeros_before.take(spans)
            goes_right = limit & bit != 0
            count += goes_right * (left[1] - left[0])
            spans = np.where(goes_right, zeros_before[-1] + spans - left, left)
        return count

    def _select(self, spans: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for bit, zeros_before in self._levels:
            left = zeros_before.take(spans)
            goes_right = rank >= left[1] - left[0]
            rank = rank - goes_right * (left[1] - left[0])
            value += goes_right * bit
            spans = np.where(goes_right, zeros_before[-1] + spans - left, left)
        return value


class Blocks(NamedTuple):
    """Substrings of equal ``length``, each with the suffix array span of its occurrences."""

    length: int
    starts: np.ndarray
    spans: np.ndarray

    def where(self, mask: np.ndarray) -> Blocks:
        """Return the blocks selected by ``mask``."""
        return Blocks(self.length, self.starts[mask], self.spans[:, mask])


class SuffixIndex:
    """Suffix arrays for multiple symbol sequences, built together by prefix doubling.

    Positions index the concatenated texts. Each text ends with a unique sentinel, so matches never
    cross text boundaries. ``text_no`` and ``offset`` map a position to its text and local offset.
    ``dyadic_blocks`` holds, for each power of two, the repeated substrings of that length whose
    offsets are multiples of it.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds) + 1
        self.text_no = np.repeat(np.arange(len(sizes)), sizes)
        self.offset = arrays.concat_ranges(0, sizes).astype(np.int32)
        self.dyadic_blocks: list[Blocks] = []
        self._ranks: list[np.ndarray] = []

        # A suffix's rank is the first suffix array slot of the group it is still tied with.
        suffixes = np.arange(len(self.offset))
        rank = np.zeros(len(self.offset), np.int32)
        slots, length = suffixes.copy(), 1
        keys = self.text_no << 32 | np.insert(symbols + 1, bounds[1:], 0)
        while len(slots):
            order = np.argsort(keys)
            suffixes[slots] = starts = suffixes[slots[order]]
            group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            n_tied = np.diff(group_starts, append=len(slots))
            rank = rank.copy()
            rank[starts] = np.repeat(slots[group_starts], n_tied)
            self._ranks.append(rank)

            n_tied = np.repeat(n_tied, n_tied).astype(np.int32)
            slots, starts, n_tied = (arr[n_tied > 1] for arr in (slots, starts, n_tied))
            repeated = Blocks(
                length, starts, np.stack([rank[starts], rank[starts] + n_tied])
            )
            self.dyadic_blocks.append(repeated.where(self.offset[starts] % length == 0))
            keys = rank[starts].astype(np.int64) << 32 | rank[starts + length]
            length *= 2
        self._tree = WaveletTree(self.offset[suffixes])

    def next_occurrence(
        self, blocks: Blocks, min_distance: np.ndarray | int
    ) -> np.ndarray:
        """Return the distance to each block's next occurrence at least ``min_distance`` ahead.

        If there is none, the distance points past the end of the block's text.
        """
        offsets = self.offset[blocks.starts]
        return self._tree.successor(blocks.spans, offsets + min_distance) - offsets

    def periodic_stretch(self, pos: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Return the bounds of the maximal run with this period around ``[pos, pos + period)``."""
        start, end = pos.copy(), pos.copy()
        for level, rank in reversed([*enumerate(self._ranks)]):
            end += (rank[end] == rank[end + period]) << level
            candidate = np.maximum(start - (1 << level), 0)
            start = np.where(
                rank[candidate] == rank[candidate + period], candidate, start
            )
        return np.stack([start, end + period])
