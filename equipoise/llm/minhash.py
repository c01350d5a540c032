"""Shingle sets, MinHash samples and odd sketches (Mitzenmacher, Pagh and Pham, 2014) for a block of texts.

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples that two documents
share cancel in the XOR of their sketches, so its population count measures only where they differ.
This makes a small sketch most precise at high similarities, the range that matters for deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from equipoise.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    counts_to_bounds,
    distinct,
    flatten_bytes,
    flatten_lines,
    is_space,
    mix64,
    concat_ranges,
    segment_sums,
    window_hashes,
    word_hashes,
)


@dataclass(frozen=True)
class SimilarityRule:
    """The Jaccard similarity threshold for linking documents, and the LSH and sketch parameters that control recall.

    With the defaults, the probability that a pair shares no band is 1.3e-6 at exactly 75 percent
    similarity and 2e-9 at 80 percent. `sketch_miss` is the false negative rate of the sketch
    filter for a pair whose similarity is exactly `percent`.
    """

    words: int = 5
    percent: int = 75
    bands: int = 50
    band_samples: int = 5
    samples: int = 512
    sketch_bits: int = 1024
    sketch_miss: float = 1e-7

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be 1 to 100 percent"
            )
        if (
            not 0 < self.bands * self.band_samples <= self.samples
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "the bands must fit into the samples, and a sketch must be whole 64-bit words"
            )

    def sketch_limit(self) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most `sketch_miss`."""
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_random_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
                probs * set_bit_fraction, -1
            )

        match_prob = self.percent / 100
        distance_probs = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            distance_probs = match_prob * distance_probs + (
                1 - match_prob
            ) * flip_random_bit(flip_random_bit(distance_probs))
        return int(np.searchsorted(np.cumsum(distance_probs), 1 - self.sketch_miss))

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from sketch Hamming distances, returning 0 where the sketch is saturated."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0.0
        )


class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        data, byte_bounds = flatten_lines(pc.ascii_lower(texts))
        words, word_bounds = word_hashes(data, byte_bounds, ~is_space(data))
        word_counts = np.diff(word_bounds)
        # Zero-pad each text so that windows never span two texts and a short text still fills one window.
        starts = word_bounds[:-1] + (width - 1) * np.arange(len(word_counts))
        padded = np.zeros(len(words) + (width - 1) * len(word_counts), dtype=np.uint64)
        padded[concat_ranges(starts, word_counts)] = words
        window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        shingles = mix64(
            window_hashes(padded, range(width))[concat_ranges(starts, window_counts)]
        )
        self.hashes, self.bounds = distinct(shingles, counts_to_bounds(window_counts))
        self.sizes = np.diff(self.bounds)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint of each shingle set."""
        halves = np.stack(
            [
                segment_sums(self.hashes, self.bounds),
                segment_sums(mix64(self.hashes + GOLDEN_GAMMA), self.bounds),
            ],
            axis=1,
        )
        return binary_array(halves.ravel(), 2 * np.arange(len(halves) + 1))

    def min_hashes(self, num_samples: int) -> np.ndarray:
        """Return one row of MinHash samples per set, with each sample hashed together with its position."""
        seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        values = self.hashes.astype(np.uint32) | 1
        multipliers = seeds.astype(np.uint32) | 1
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        permuted = np.empty_like(values)
        samples = np.zeros((num_samples, len(self.sizes)), dtype=np.uint64)
        for row, multiplier in zip(samples, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(samples.T + seeds)


def band_keys(samples: np.ndarray, rule: SimilarityRule) -> np.ndarray:
    banded = samples[:, : rule.bands * rule.band_samples].reshape(
        len(samples), rule.bands, rule.band_samples
    )
    return np.ascontiguousarray(banded.sum(axis=2)).view(np.int64)


def odd_sketches(samples: np.ndarray, rule: SimilarityRule) -> pa.Array:
    num_rows = len(samples)
    num_bits = rule.sketch_bits
    bit_indices = (samples % np.uint64(num_bits)).astype(
        np.int64
    ) + num_bits * np.arange(num_rows)[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=num_rows * num_bits) & 1
    return binary_array(np.packbits(parity), num_bits // 8 * np.arange(num_rows + 1))


class SketchPredicate:
    """Tests whether sketches are close enough in Hamming distance that their sets may meet the similarity threshold."""

    def __init__(self, sketches: pa.Array, limit: int) -> None:
        self._sketches = (
            flatten_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
        )
        self._limit = limit

    def differing_bits(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._sketches[candidates] ^ self._sketches[row]).sum(
            axis=1
        )

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return self.differing_bits(row, candidates) <= self._limit


class ExactJaccardPredicate:
    """Tests whether the exact Jaccard similarity of the texts' shingle sets meets the threshold."""

    def __init__(self, texts: pa.Array, rule: SimilarityRule) -> None:
        shingle_sets = ShingleSets(texts, rule.words)
        shingles, self._numbers = np.unique(shingle_sets.hashes, return_inverse=True)
        self._last_holder = np.full(len(shingles), -1, dtype=np.int32)
        self._bounds = shingle_sets.bounds
        self._sizes = shingle_sets.sizes
        self._percent = rule.percent

    def __call__(self, row: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        self._last_holder[self._numbers[self._bounds[row] : self._bounds[row + 1]]] = (
            row
        )
        is_shared = (
            self._last_holder[
                self._numbers[concat_ranges(self._bounds[candidates], sizes)]
            ]
            == row
        )
        intersection_sizes = segment_sums(is_shared, counts_to_bounds(sizes))
        return 100 * intersection_sizes >= self._percent * (
            sizes + self._sizes[row] - intersection_sizes
        )
