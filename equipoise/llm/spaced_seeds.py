"""Word-level spaced seed index (Ma, Tromp and Li, 2002) of benchmark items, probed with batches of texts.

A mask such as `11010111` hashes the words at its 1 positions and ignores those at its 0 positions. The
masks are chosen so that, for any allowed set of substitutions in a window, at least one mask placement
avoids them all. Seeding therefore has no false negatives, and a word-by-word comparison around each
hit removes the false positives.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from equipoise.llm.arrays import (
    flatten_lines,
    document_indices,
    concat_ranges,
    slices_by_weight,
    window_hashes,
    word_hashes,
)

_MAX_HITS_PER_BATCH = 50_000
_IS_WORD_BYTE = np.isin(
    np.arange(256),
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)],
)


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap between a text and a benchmark item.

    They overlap if they share `window` consecutive words with at most `substitutions` mismatches.
    A shorter item is treated as a single window with proportionally fewer substitutions. Items with
    fewer than `fewest_words` words are ignored, as such phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    fewest_words: int = 8
    masks: tuple[str, ...] = ("111111", "11010111", "11101011")

    def __post_init__(self) -> None:
        if not 0 < self.fewest_words <= self.window:
            raise ValueError(
                "the shortest item must have between one word and a window"
            )
        for width in range(self.fewest_words, self.window + 1):
            placements = [
                {shift + offset for offset in offsets}
                for offsets in self.offsets()
                for shift in range(width - offsets[-1])
            ]
            for mismatch_positions in itertools.combinations(
                range(width), self.allowed(width)
            ):
                if not any(
                    placement.isdisjoint(mismatch_positions) for placement in placements
                ):
                    raise ValueError(
                        f"the masks would miss {width} words with substitutions at {mismatch_positions}"
                    )

    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def allowed(self, width: int | np.ndarray) -> int | np.ndarray:
        return width * self.substitutions // self.window


class Words:
    """Hashes of the lowercased words (alphanumeric runs) in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        data, byte_bounds = flatten_lines(pc.utf8_lower(texts))
        in_word = _IS_WORD_BYTE[data]
        # Treat non-ASCII spaces, quotes and dashes as separators: U+0080 to U+00BF and U+2000 to U+203F.
        leads = np.flatnonzero(data | 0x20 == 0xE2)
        two_byte = leads[data[leads] == 0xC2]
        three_byte = leads[(data[leads] == 0xE2) & (data[leads + 1] == 0x80)]
        in_word[
            np.concatenate(
                [
                    two_byte,
                    two_byte + 1,
                    three_byte,
                    three_byte + 1,
                    np.minimum(three_byte + 2, len(data) - 1),
                ]
            )
        ] = False
        self.hashes, self.bounds = word_hashes(data, byte_bounds, in_word)

    def around(
        self, positions: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's text index, the word hashes within `radius`, and a mask of those in that text."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        neighbours = positions[:, None] + np.arange(-radius, radius + 1)
        in_bounds = (neighbours >= self.bounds[text_indices, None]) & (
            neighbours < self.bounds[text_indices + 1, None]
        )
        return text_indices, self.hashes.take(neighbours, mode="clip"), in_bounds


class SeedIndex:
    """Index of benchmark item seeds, sorted by hash. A hash prefix filter rejects most probes."""

    def __init__(self, items: pa.Array, rule: OverlapRule) -> None:
        self._rule, self._items = rule, Words(items)
        words = self._items.hashes
        bounds = self._items.bounds
        self._widths = np.minimum(np.diff(bounds), rule.window)
        item_indices = document_indices(bounds)
        remaining_words = np.where(
            self._widths[item_indices] >= rule.fewest_words,
            bounds[item_indices + 1] - np.arange(len(words)),
            0,
        )
        prefix_bits = min(len(words).bit_length() + 6, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._tables = []
        for offsets in rule.offsets():
            positions = np.flatnonzero(remaining_words > offsets[-1])
            seeds = window_hashes(words, offsets)[positions]
            order = np.argsort(seeds)
            is_present = np.zeros(1 << prefix_bits, dtype=bool)
            is_present[seeds >> self._shift] = True
            self._tables.append((offsets, is_present, seeds[order], positions[order]))

    def overlaps(self, texts: pa.Array) -> np.ndarray:
        """Return one row per overlapping pair: (text index, item index, start word, end word, min substitutions)."""
        words = Words(texts)
        matches = np.zeros((0, 5), dtype=np.int64)
        for text_positions, item_positions in self._hits(words):
            matches = _per_pair(
                np.concatenate(
                    [matches, self._verify(words, text_positions, item_positions)]
                )
            )
        return matches

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching seeds, in batches of bounded size."""
        for offsets, is_present, seeds, positions in self._tables:
            probes = window_hashes(words.hashes, offsets)
            candidates = np.flatnonzero(
                is_present[(probes >> self._shift).view(np.int64)]
            )
            starts = np.searchsorted(seeds, probes[candidates])
            counts = np.searchsorted(seeds, probes[candidates], side="right") - starts
            for batch in slices_by_weight(counts, _MAX_HITS_PER_BATCH):
                yield np.repeat(candidates[batch], counts[batch]), positions[
                    concat_ranges(starts[batch], counts[batch])
                ]

    def _verify(
        self, words: Words, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return the windows that contain a hit, fit in both text and item, and meet the substitution limit."""
        radius = self._rule.window - 1
        text_indices, text_hashes, in_text = words.around(text_positions, radius)
        item_indices, item_hashes, in_item = self._items.around(item_positions, radius)
        costs = np.where(
            in_text & in_item, text_hashes != item_hashes, self._rule.substitutions + 1
        )
        prefix_sums = np.pad(costs.cumsum(axis=1), ((0, 0), (1, 0)))
        widths = self._widths[item_indices, None]
        substitutions = (
            np.take_along_axis(prefix_sums, np.arange(radius + 1) + widths, axis=1)
            - prefix_sums[:, : radius + 1]
        )
        hit, shift = np.nonzero(substitutions <= self._rule.allowed(widths))
        starts = text_positions[hit] - radius + shift - words.bounds[text_indices[hit]]
        return np.stack(
            [
                text_indices[hit],
                item_indices[hit],
                starts,
                starts + widths[hit, 0],
                substitutions[hit, shift],
            ],
            axis=1,
        )


def _per_pair(windows: np.ndarray) -> np.ndarray:
    if not len(windows):
        return windows
    windows = windows[np.lexsort((windows[:, 1], windows[:, 0]))]
    group_starts = np.flatnonzero(
        np.diff(windows[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    pairs = np.minimum.reduceat(windows, group_starts)
    pairs[:, 3] = np.maximum.reduceat(windows[:, 3], group_starts)
    return pairs
