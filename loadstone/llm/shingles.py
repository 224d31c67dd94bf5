"""Vectorized word shingling of text batches into 64-bit fingerprints."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from loadstone.llm.batches import (
    sliding_uint64,
    expand_ranges,
    find_run_bounds,
    splitmix64_mix,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and fingerprint of each distinct shingle per text, ordered by row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``width``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    word_starts, word_hashes = _hash_words(data, offsets)
    word_bounds = word_starts.searchsorted(offsets)
    word_counts = np.diff(word_bounds)
    # Zero-pad after each text so that a short shingle never includes words from the next text.
    padded_starts = word_bounds[:-1] + width * np.arange(len(word_counts))
    padded_hashes = np.zeros(
        len(word_hashes) + width * (len(word_counts) + 1), np.uint64
    )
    padded_hashes[expand_ranges(padded_starts, word_counts)] = word_hashes
    window_hashes = padded_hashes[:-width].copy()
    for shift in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded_hashes[shift : shift - width]

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    fingerprints = splitmix64_mix(
        window_hashes[expand_ranges(padded_starts, shingle_counts)]
    )
    for start, end in pairwise([0, *np.cumsum(shingle_counts).tolist()]):
        fingerprints[start:end].sort()
    row_indices = np.repeat(np.arange(len(word_counts)), shingle_counts)
    distinct_indices = find_run_bounds(row_indices, fingerprints)[:-1]
    return row_indices[distinct_indices], fingerprints[distinct_indices]


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and a hash of all its bytes, computed in 8-byte blocks."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    lowercased = sliding_uint64(
        data | (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    )
    block_counts = (ends - starts + 7) >> 3
    first_block = np.cumsum(block_counts) - block_counts
    block_offsets = np.repeat(starts - 8 * first_block, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).astype(np.uint64)
    blocks = lowercased[block_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return starts, np.add.reduceat(
        splitmix64_mix(splitmix64_mix(blocks) + remaining_bytes * _HASH_MULTIPLIER),
        first_block,
    )
