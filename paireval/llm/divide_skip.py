"""T-occurrence search in an inverted index with DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's estimate of probe cost relative to a merge step; determines the number of long lists.
_PROBE_COST = 0.0085
# Each merge step counts this many consecutive set ids at once, which keeps dense lists cheap.
_SETS_PER_STEP = 128
_PROBE_BATCH_SIZE = 1 << 16


class InvertedIndex:
    """Maps each element to a sorted posting list of the sets that contain it.

    A set's id is its position in the input. All posting lists share one sorted array, encoded as
    ``list id * number of sets + set id``, so one vectorized binary search can probe many lists.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._n_sets = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        self._postings = np.sort(list_ids * self._n_sets + set_ids)
        self._sets = self._postings % self._n_sets

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets in ``id_range`` with ``min_overlap`` or more matches.

        Fewer than ``min_overlap`` of the longest posting lists are deferred, so every result must
        appear in at least one short list. The short lists are merged to generate candidates, and
        only those candidates are probed in the long lists.
        """
        list_ids = np.searchsorted(self._elements[:-1], query)
        list_bases = list_ids[self._elements[list_ids] == query] * self._n_sets
        starts = np.searchsorted(self._postings, list_bases + id_range.start)
        stops = np.searchsorted(self._postings, list_bases + id_range.stop)
        lengths = stops - starts
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths > 0)]
        if len(by_length) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_lists = by_length[:n_long]
        short_lists = by_length[n_long:]
        candidates, counts = self._merge_skip(
            starts[short_lists], stops[short_lists], min_overlap - n_long
        )
        return self._probe(
            list_bases[long_lists[::-1]], candidates, counts, min_overlap
        )

    def _merge_skip(
        self, starts: np.ndarray, stops: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in at least ``min_overlap`` posting lists, using a heap of list heads."""
        set_ids = memoryview(self._sets)
        heap = [
            (set_ids[start], start, stop)
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        heapify(heap)
        candidates, counts = [], []
        while len(heap) >= min_overlap:
            popped = [heappop(heap) for _ in range(min_overlap)]
            # Any id below the last popped head is in too few lists, so all lists skip ahead to it.
            min_id = popped[-1][0]
            while heap and heap[0][0] < min_id + _SETS_PER_STEP:
                popped.append(heappop(heap))
            slices = []
            for _, start, stop in popped:
                start = bisect_left(set_ids, min_id, start, stop)
                next_start = bisect_left(set_ids, min_id + _SETS_PER_STEP, start, stop)
                slices.append(set_ids[start:next_start])
                if next_start < stop:
                    heappush(heap, (set_ids[next_start], next_start, stop))
            occurrences = np.bincount(
                np.frombuffer(b"".join(slices), np.int64) - min_id
            )
            match_offsets = np.flatnonzero(occurrences >= min_overlap)
            candidates.append(min_id + match_offsets)
            counts.append(occurrences[match_offsets])
        return np.concatenate(candidates), np.concatenate(counts)

    def _probe(
        self,
        list_bases: np.ndarray,
        candidates: np.ndarray,
        counts: np.ndarray,
        min_overlap: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search lists for the candidates, pruning any that cannot reach ``min_overlap``."""
        while len(list_bases) and len(candidates):
            batch_bases, list_bases = np.split(
                list_bases, [_PROBE_BATCH_SIZE // len(candidates) + 1]
            )
            probe_keys = np.sort(batch_bases)[:, None] + candidates
            hits = (
                self._postings[np.searchsorted(self._postings[:-1], probe_keys)]
                == probe_keys
            )
            counts = counts + hits.sum(axis=0)
            is_viable = counts + len(list_bases) >= min_overlap
            candidates = candidates[is_viable]
            counts = counts[is_viable]
        return candidates, counts
