"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from holdfast.llm.shingles import SimilarityConfig
from holdfast.llm.words import sizes_to_offsets

# The paper's fitted cost ratio of a probe to a merge step, which sets the number of long lists.
_MU = 0.0085


def merge_skip(
    postings: Sequence[int], list_ranges: Sequence[tuple[int, int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(entry, count)`` for entries in at least ``threshold`` sorted posting lists.

    Each list is ``postings[start:stop]`` for one of ``list_ranges``.
    """
    heap = [
        (postings[start], start, stop) for start, stop in list_ranges if start < stop
    ]
    heapify(heap)
    while len(heap) >= threshold:
        entry, popped = heap[0][0], []
        while heap and heap[0][0] == entry:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield entry, len(popped)
            skip_to = entry + 1
        else:
            # No entry smaller than the head of the threshold-th list can appear in enough lists.
            while len(popped) < threshold - 1:
                popped.append(heappop(heap))
            skip_to = heap[0][0]
        for _, position, stop in popped:
            position = bisect_left(postings, skip_to, position, stop)
            if position < stop:
                heappush(heap, (postings[position], position, stop))


class InvertedIndex:
    """Maps each shingle to the sorted indices of the sets containing it. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = [len(shingles) for shingles in sets]
        self._bounds = sizes_to_offsets(self._sizes)
        _, self._lists = np.unique(np.concatenate(sets), return_inverse=True)
        self._starts = sizes_to_offsets(np.bincount(self._lists))
        # All posting lists share one sorted array, encoded as list id * len(sets) + set index.
        self._keys = np.sort(
            self._lists * len(sets) + np.repeat(np.arange(len(sets)), self._sizes)
        )
        self._postings = memoryview(self._keys % len(sets))

    def search(
        self,
        query_idx: int,
        n_sets: int,
        similarity: SimilarityConfig,
        predicate: Callable[[int], bool] = lambda candidate: True,
    ) -> Iterator[int]:
        """Yield set indices below ``n_sets`` that match set ``query_idx`` and pass ``predicate``."""
        query_size = self._sizes[query_idx]
        min_size, max_size = similarity.partner_sizes(query_size)
        candidate_sizes = [
            size for size in self._sizes[:n_sets] if min_size <= size <= max_size
        ]
        if not candidate_sizes:
            return
        threshold = similarity.required_overlap(query_size, min(candidate_sizes))
        list_ids = self._lists[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        base_keys = list_ids * len(self._sizes)
        starts = self._starts[list_ids]
        stops = np.searchsorted(self._keys, base_keys + n_sets)
        longest_first = np.argsort(starts - stops)[: np.count_nonzero(stops > starts)]
        if len(longest_first) < threshold:
            return
        n_long = min(
            threshold - 1,
            int(threshold / (_MU * math.log2((stops - starts).max()) + 1)),
        )
        long_keys = np.sort(base_keys[longest_first[:n_long]])
        short_indices = longest_first[n_long:]
        short_lists = list(
            zip(starts[short_indices].tolist(), stops[short_indices].tolist())
        )
        for candidate, count in merge_skip(
            self._postings, short_lists, threshold - n_long
        ):
            n_missing = (
                similarity.required_overlap(query_size, self._sizes[candidate]) - count
            )
            if n_missing <= n_long and predicate(candidate):
                probe_keys = long_keys + candidate
                found_keys = self._keys.take(
                    np.searchsorted(self._keys, probe_keys), mode="clip"
                )
                if np.count_nonzero(found_keys == probe_keys) >= n_missing:
                    yield candidate
