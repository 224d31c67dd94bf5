"""Longest common prefix (LCP) array of a bounded block via the Burrows-Wheeler transform (Beller et al., 2013)."""

from __future__ import annotations

import numpy as np

from loadstone.llm.batches import expand_ranges, find_run_bounds

# A 64-bit sort key must fit at least two ranks and a position.
MAX_BLOCK_SYMBOLS = 1 << 21


class BurrowsWheeler:
    """Burrows-Wheeler transform of multiple byte strings, each ending in a terminator that never matches.

    ``starts`` holds each string's offset in the concatenated symbols, and ``suffixes`` is the suffix array.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.strings = len(offsets) - 1
        self.starts = offsets[:-1] + np.arange(self.strings)
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        if len(symbols) > MAX_BLOCK_SYMBOLS:
            raise ValueError(f"a block holds at most {MAX_BLOCK_SYMBOLS} symbols")
        self.suffixes = _build_suffix_array(symbols, np.diff(offsets) + 1)

        last_column = symbols[self.suffixes - 1]
        by_symbol = np.argsort(last_column, kind="stable").astype(np.int32)
        self.symbol_bounds = find_run_bounds(last_column[by_symbol])
        # For each row, store the LF mapping (``longer``) and the previous and next rows with the same symbol.
        self.longer, self.previous, self.following = np.empty(
            (3, len(symbols)), np.int32
        )
        self.longer[by_symbol] = np.arange(len(symbols))
        self.previous[by_symbol[1:]], self.following[by_symbol[:-1]] = (
            by_symbol[:-1],
            by_symbol[1:],
        )
        self.previous[by_symbol[self.symbol_bounds[:-1]]] = -1
        self.following[by_symbol[self.symbol_bounds[1:] - 1]] = len(symbols)

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP array: each row's common prefix length with the previous row, capped at ``limit``.

        Rows that share a prefix form an interval. A breadth-first search extends each queued interval
        backwards by every symbol that precedes it. If the row after a new interval has no LCP value yet,
        it is assigned the current depth and the interval is queued. Values are assigned in increasing
        order, so the search stops at the limit regardless of how long the repeats are.
        """
        lcp = np.full(len(self.suffixes) + 1, limit, np.int32)
        bounds = np.concatenate(
            [np.arange(self.strings), self.symbol_bounds[1:]]
        ).astype(np.int32)
        lcp[bounds] = 0
        starts, ends = bounds[:-1], bounds[1:]
        for depth in range(1, limit):
            starts, ends = self._extended(starts, ends)
            unvisited = np.flatnonzero(lcp.take(ends) == limit)
            if not len(unvisited):
                break
            starts = starts.take(unvisited)
            ends = ends.take(unvisited)
            lcp[ends] = depth
        return lcp[:-1]

    def _extended(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals backwards by LF-mapping the first and last row of each symbol in them."""
        sizes = ends - starts
        rows = expand_ranges(starts, sizes)
        lf_rows = self.longer.take(rows)
        first_rows = lf_rows[self.previous.take(rows) < np.repeat(starts, sizes)]
        last_rows = lf_rows[self.following.take(rows) >= np.repeat(ends, sizes)]
        return np.sort(first_rows), np.sort(last_rows) + 1


def _build_suffix_array(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes up to their terminators by ranking successively longer prefixes. Break ties by position."""
    positions = np.arange(len(symbols))
    terminators = np.repeat(np.cumsum(lengths) - 1, lengths)
    position_bits = (len(symbols) - 1).bit_length()
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= ranks.take(
                np.minimum(positions + step * prefix_length, terminators)
            )
        keys = np.sort(keys << position_bits | positions.view(np.uint64))
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        prefix_length *= ranks_per_key
        if prefix_length >= lengths.max():
            return order
        keys >>= position_bits
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
