"""Exact Jaccard similarity join within one task, using set relations (Wang, Qin, Lin et al., 2017).

Index-level skipping: each element's posting list is split into blocks by set size, sorted by the
element's position in the set. A search skips blocks that fail the size filter, and stops scanning a
block at the first entry whose position is too late to reach the required overlap.

Answer-level skipping: a set that is highly similar to one already searched reuses that result. Its
overlaps are computed incrementally from the posting lists of the few elements in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from courtledger.llm.arrays import (
    lengths_to_offsets,
    distinct,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)

# Floating-point tolerance for the candidate filters. Matches are verified with integer arithmetic.
_EPSILON = 1e-9


class SkippingIndex:
    """An inverted index over sets of the given ``sizes``.

    ``elements`` lists each set's elements in the same global order. Elements unique to one set may
    be omitted and are treated as sorting first. Every list must be non-empty.
    """

    def __init__(self, sizes: np.ndarray, elements: Sequence[np.ndarray]):
        self.sizes = sizes
        self._bounds = lengths_to_offsets(
            [len(set_elements) for set_elements in elements]
        )
        encoded = pa.array(np.concatenate(elements)).dictionary_encode()
        self._elements = encoded.indices.to_numpy().astype(np.int64)
        self._marks = np.zeros(len(encoded.dictionary), bool)

        set_indices = offsets_to_row_indices(self._bounds)
        positions = (
            sizes[set_indices]
            - self._bounds[set_indices + 1]
            + np.arange(len(set_indices))
        )
        self._size_classes = distinct(sizes)
        size_class = np.searchsorted(self._size_classes, sizes)
        block_ids = self._elements * len(self._size_classes) + size_class[set_indices]
        self._block_span = sizes.max()
        keys = block_ids * self._block_span + positions
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = set_indices[order]
        self._block_starts = np.flatnonzero(run_start_mask(block_ids[order]))
        self._blocks = block_ids[order[self._block_starts]]
        self._list_bounds = lengths_to_offsets(np.bincount(self._elements))

    def _own(self, set_idx: int) -> np.ndarray:
        return self._elements[self._bounds[set_idx] : self._bounds[set_idx + 1]]

    def _among(self, elements: np.ndarray, set_idx: int) -> np.ndarray:
        """Return a mask of the ``elements`` that belong to set ``set_idx``."""
        self._marks[self._own(set_idx)] = True
        is_member = self._marks[elements]
        self._marks[self._own(set_idx)] = False
        return is_member

    def candidates(self, set_idx: int, similarity: float) -> np.ndarray:
        """Return ``set_idx`` and the sets passing the size and position filters for ``similarity``."""
        threshold = similarity - _EPSILON
        size = self.sizes[set_idx]
        set_elements = self._own(set_idx)
        # The overlap of two sets is limited to their first shared element and those after it.
        max_overlaps = np.arange(len(set_elements), np.ceil(threshold * size) - 1, -1)
        max_sizes = max_overlaps * (1 + threshold) / threshold - size
        base_blocks = set_elements[: len(max_overlaps)] * len(self._size_classes)
        start_blocks = base_blocks + np.searchsorted(
            self._size_classes, threshold * size
        )
        stop_blocks = base_blocks + np.searchsorted(
            self._size_classes, max_sizes, "right"
        )
        block_indices = concat_ranges(
            np.searchsorted(self._blocks, start_blocks),
            np.searchsorted(self._blocks, stop_blocks),
        )

        block_ids = self._blocks[block_indices]
        candidate_sizes = self._size_classes[block_ids % len(self._size_classes)]
        max_positions = (
            candidate_sizes - threshold / (1 + threshold) * (size + candidate_sizes)
        ).astype(np.int64)
        stops = np.searchsorted(
            self._keys, block_ids * self._block_span + max_positions, "right"
        )
        return distinct(
            np.append(
                self._holders[concat_ranges(self._block_starts[block_indices], stops)],
                set_idx,
            )
        )

    def search(self, set_idx: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets and their overlaps with set ``set_idx``."""
        candidates = self.candidates(set_idx, similarity)
        starts = self._bounds[candidates]
        stops = self._bounds[candidates + 1]
        is_shared = self._among(self._elements[concat_ranges(starts, stops)], set_idx)
        return candidates, np.add.reduceat(
            is_shared, lengths_to_offsets(stops - starts)[:-1], dtype=np.int64
        )

    def surplus(self, set_idx: int, other_idx: int) -> np.ndarray:
        """Return each set's overlap with the set difference of ``set_idx`` minus ``other_idx``."""
        set_elements = self._own(set_idx)
        difference = set_elements[~self._among(set_elements, other_idx)]
        postings = concat_ranges(
            self._list_bounds[difference], self._list_bounds[difference + 1]
        )
        return np.bincount(self._holders[postings], minlength=len(self.sizes))


def find_similar_sets(
    index: SkippingIndex, probes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each set index in ``probes`` with the other sets that match it and their overlaps."""
    sizes, threshold = index.sizes, percent / 100
    is_pending = np.zeros(len(sizes), bool)
    is_pending[probes] = True

    def resolve_probe(
        set_idx: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> tuple:
        is_pending[set_idx] = False
        union_sizes = sizes[set_idx] + sizes[candidates] - overlaps
        is_match = (100 * overlaps >= percent * union_sizes) & (candidates != set_idx)
        return set_idx, candidates[is_match], overlaps[is_match]

    for probe in probes:
        if not is_pending[probe]:
            continue
        _, matches, overlaps = result = resolve_probe(
            probe, *index.search(probe, threshold)
        )
        yield result
        distances = 1 - overlaps / (sizes[probe] + sizes[matches] - overlaps)
        is_close = is_pending[matches] & (distances <= threshold / 4)
        if is_close.any():
            # Jaccard distance is a metric, so this wider search covers all the neighbours' matches.
            candidates, overlaps = index.search(
                probe, threshold - distances[is_close].max()
            )
            for neighbour in matches[is_close]:
                overlap_delta = index.surplus(neighbour, probe) - index.surplus(
                    probe, neighbour
                )
                yield resolve_probe(
                    neighbour, candidates, overlaps + overlap_delta[candidates]
                )
