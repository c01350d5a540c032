"""Document-level text statistics and the quality model features derived from them."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from equipoise.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    flatten_lines,
    is_space,
    document_indices,
    concat_ranges,
    find_runs,
    span_hashes,
    segment_sums,
    window_hashes,
)

REPEAT_WINDOW = 5

# Feature name -> (numerator count, denominator count, monotonic constraint on the score; 0 is unconstrained).
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
    "repeated_line_share": ("n_dup_lines", "n_lines", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "exclamations_per_word": ("n_exclamations", "n_words", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "letter_share": ("n_letters", "word_chars", 1),
    "finished_line_share": ("n_finished_lines", "n_lines", 1),
    "distinct_word_share": ("n_distinct_words", "n_words", 0),
    "word_length": ("word_chars", "n_words", 0),
    "words_per_line": ("n_words", "n_lines", 0),
}

# Byte values included in each count. Every non-ASCII UTF-8 character has exactly one lead byte >= 0xC0.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(0x80) if chr(byte) not in string.whitespace
    )
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
    "n_digits": string.digits.encode(),
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
}
_LINE_ENDINGS = list(b".!?\"'")


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by `FEATURES`. Requires at least one text and no nulls."""
    data, byte_bounds = flatten_lines(texts)
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, byte_bounds[1:-1])]
    )
    word_starts, word_ends = find_runs(~is_space(data))
    word_hashes = span_hashes(data, word_starts, word_ends)
    word_bounds = np.searchsorted(word_starts, byte_bounds)

    line_starts, line_ends = find_runs(data != ord("\n"))
    words_before_end = np.searchsorted(word_starts, line_ends)
    has_word = words_before_end > np.searchsorted(word_starts, line_starts)
    line_hashes = span_hashes(data, line_starts[has_word], line_ends[has_word])
    line_bounds = np.searchsorted(line_starts[has_word], byte_bounds)
    last_bytes = data[word_ends[words_before_end[has_word] - 1] - 1]
    return {
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        "n_words": np.diff(word_bounds),
        "n_distinct_words": np.diff(distinct(word_hashes, word_bounds)[1]),
        "n_repeat_words": segment_sums(
            _in_repeated_window(word_hashes, word_bounds), word_bounds
        ),
        "n_lines": np.diff(line_bounds),
        "n_dup_lines": np.diff(line_bounds - distinct(line_hashes, line_bounds)[1]),
        "n_finished_lines": segment_sums(
            np.isin(last_bytes, _LINE_ENDINGS), line_bounds
        ),
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES.values()
        ],
        axis=1,
    )


def _in_repeated_window(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text."""
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - REPEAT_WINDOW + 1, 0)
    )
    ngram_hashes = (
        window_hashes(word_hashes, range(REPEAT_WINDOW))[starts]
        + document_indices(bounds)[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(word_hashes), dtype=bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated
