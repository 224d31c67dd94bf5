"""Filtering and verification for a set-similarity join (Xiao et al., 2008) within one bounded tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from loadstone.llm.batches import expand_ranges, find_run_bounds

# The suffix filter splits both sets at this many pivot tokens from the probe set (four levels of bisection).
_NUM_PIVOTS = 15


class PrefixIndex:
    """Inverted index over the prefixes of token sets, each sorted by ascending token frequency.

    Two sets match if ``100 * intersection >= percent * union``. Matching sets always share a prefix token.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.starts = np.cumsum(sizes) - sizes
        self.prefixes = sizes - (percent * sizes + 99) // 100 + 1
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        self.by_owner = set_ids << 32 | self.tokens
        self.present = np.zeros(len(vocabulary), bool)
        postings = expand_ranges(self.starts, self.prefixes)
        self.postings = postings[np.argsort(self.tokens[postings])]
        self.posted_tokens, self.posted_owners = (
            self.tokens[self.postings],
            set_ids[self.postings],
        )

    def connect(
        self, labels: np.ndarray, get_pair_mask: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        """Merge the component labels of matching sets, preserving the first set's label.

        ``get_pair_mask`` returns a mask of the sets a given set may be paired with. Each pair is checked at
        most once, and skipped if it already shares a label. Sets with the most common label skip probing,
        since the other sets' probes find those matches. Near-duplicates therefore take linear time.
        """
        labels, probed = labels.copy(), np.zeros(len(labels), bool)
        dominant_set_id = 0
        for probe_id in range(len(labels)):
            if probe_id and labels[probe_id] == labels[dominant_set_id]:
                continue
            probed[probe_id] = True
            for other_id, min_overlap in self.candidates(
                probe_id,
                get_pair_mask(probe_id) & ~probed & (labels != labels[probe_id]),
            ):
                if (
                    labels[other_id] != labels[probe_id]
                    and self._overlap(probe_id, other_id) >= min_overlap
                ):
                    target_id, source_id = (
                        (other_id, probe_id)
                        if labels[other_id] == labels[0]
                        else (probe_id, other_id)
                    )
                    labels[labels == labels[source_id]] = labels[target_id]
            if not probe_id:
                _, representatives, counts = np.unique(
                    labels, return_index=True, return_counts=True
                )
                dominant_set_id = representatives[counts.argmax()]
        return labels

    def links(
        self, get_pair_mask: Callable[[int], np.ndarray]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each matching pair allowed by ``get_pair_mask``, with its intersection size."""
        set_ids = np.arange(len(self.sizes))
        for probe_id in set_ids.tolist():
            for other_id, min_overlap in self.candidates(
                probe_id, get_pair_mask(probe_id) & (set_ids > probe_id)
            ):
                if (overlap := self._overlap(probe_id, other_id)) >= min_overlap:
                    yield probe_id, other_id, overlap

    def candidates(self, probe_id: int, allowed: np.ndarray) -> list[tuple[int, int]]:
        """Return the allowed sets that pass all filters for a probe, with the overlap each needs to match."""
        size = self.sizes[probe_id]
        length_mask = (100 * self.sizes >= self.percent * size) & (
            100 * size >= self.percent * self.sizes
        )
        others, prefix_overlap, probe_end, other_end = self._prefix_matches(
            probe_id, allowed & length_mask
        )
        min_overlap = -(
            -self.percent * (size + self.sizes[others]) // (100 + self.percent)
        )
        position_mask = (
            prefix_overlap
            + np.minimum(size - probe_end, self.sizes[others] - other_end)
            >= min_overlap
        )
        others, prefix_overlap, probe_end, other_end, min_overlap = (
            values[position_mask]
            for values in (others, prefix_overlap, probe_end, other_end, min_overlap)
        )
        suffix_mask = (
            prefix_overlap + self._suffix_bound(probe_id, others, probe_end, other_end)
            >= min_overlap
        )
        return list(
            zip(
                others[suffix_mask].tolist(),
                min_overlap[suffix_mask].tolist(),
                strict=True,
            )
        )

    def _set(self, set_id: int) -> np.ndarray:
        return self.tokens[
            self.starts[set_id] : self.starts[set_id] + self.sizes[set_id]
        ]

    def _overlap(self, probe_id: int, other_id: int) -> int:
        self.present[self._set(probe_id)] = True
        overlap = np.count_nonzero(self.present[self._set(other_id)])
        self.present[self._set(probe_id)] = False
        return overlap

    def _prefix_matches(
        self, probe_id: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sets sharing a prefix token, their prefix overlap, and the last match's end in both sets."""
        prefix = self._set(probe_id)[: self.prefixes[probe_id]]
        posting_starts = self.posted_tokens.searchsorted(prefix, "left")
        counts = self.posted_tokens.searchsorted(prefix, "right") - posting_starts
        hits = expand_ranges(posting_starts, counts)
        probe_positions = np.repeat(np.arange(len(prefix)), counts)
        hit_indices = np.flatnonzero(allowed[self.posted_owners[hits]])
        hit_indices = hit_indices[np.argsort(self.postings[hits[hit_indices]])]
        bounds = find_run_bounds(self.posted_owners[hits[hit_indices]])
        last_indices = hit_indices[bounds[1:] - 1]
        others = self.posted_owners[hits[last_indices]]
        other_positions = self.postings[hits[last_indices]] - self.starts[others]
        return (
            others,
            np.diff(bounds),
            probe_positions[last_indices] + 1,
            other_positions + 1,
        )

    def _suffix_bound(
        self,
        probe_id: int,
        others: np.ndarray,
        probe_end: np.ndarray,
        other_end: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on suffix overlap by summing the shorter segment between adjacent pivots."""
        size = self.sizes[probe_id]
        probe_splits = probe_end[:, None] + (size - probe_end[:, None]) * np.arange(
            _NUM_PIVOTS + 2
        ) // (_NUM_PIVOTS + 1)
        pivots = np.append(self._set(probe_id), len(self.present))[probe_splits]
        other_splits = (
            self.by_owner.searchsorted(others[:, None] << 32 | pivots)
            - self.starts[others, None]
        )
        other_splits = np.maximum(other_splits, other_end[:, None])
        return np.minimum(np.diff(probe_splits), np.diff(other_splits)).sum(axis=1)
