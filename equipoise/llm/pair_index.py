"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an index of pair positions.

All words are stored in one linked list of symbols. The index maps the rank of each mergeable pair to
its positions. All occurrences of the lowest active rank are merged in one vectorized operation, and
only the adjacent pairs are added to the index. Entries invalidated by a merge are skipped when their
rank is processed. The work is proportional to the number of symbols, and nothing is rescanned.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from equipoise.llm.arrays import counts_to_bounds

_NONE = -1


class MergeTable:
    """BPE merge rules indexed by rank: `left[r]` followed by `right[r]` becomes `merged[r]`."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        rows = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self.left, self.right, self.merged = (
            np.array(rows, dtype=np.int64).reshape(-1, 3).T
        )
        ranks = np.arange(len(rows))
        creation_ranks = np.full(max(vocabulary.values()) + 1, _NONE)
        np.maximum.at(creation_ranks, self.merged, ranks)
        if np.any(
            np.maximum(creation_ranks[self.left], creation_ranks[self.right]) >= ranks
        ):
            raise ValueError(
                "every merge must rank after the merges that make its two parts"
            )
        keys = np.append(self.left << 32 | self.right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule or either symbol is missing."""
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NONE)


class PairIndex:
    """Merge state for tokenizing the words `symbols[bounds[w]:bounds[w + 1]]`, which must be non-empty."""

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, merges: MergeTable
    ) -> None:
        self._merges, self._bounds = merges, bounds
        # A trailing sentinel, also reachable as index -1, represents a missing neighbour.
        self._symbols = np.append(symbols.astype(np.int64), _NONE)
        self._after = np.arange(1, len(symbols) + 2)
        self._before = np.arange(-1, len(symbols))
        self._after[bounds - 1] = self._before[bounds] = _NONE
        self._merged_by = np.full(len(self._symbols), _NONE, dtype=np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.arange(len(symbols)))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order and return the tokens and per-word bounds."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        is_token = self._symbols != _NONE
        return self._symbols[is_token], counts_to_bounds(is_token)[self._bounds]

    def _merge(self, rank: int) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not positions.size:
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = self._merges.merged[rank], _NONE
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        # For adjacent merges, the first one's right pair is the second one's left pair, so index it only once.
        self._merged_by[positions] = rank
        self._enter(
            np.concatenate(
                [
                    prev_pos[positions][self._merged_by[prev_pos[positions]] != rank],
                    positions,
                ]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(ranks != np.append(_NONE, ranks[:-1])).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])
