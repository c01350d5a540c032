"""NumPy views of Arrow strings, for splitting and hashing words without a Python object per word.

`bounds` holds document offsets into a flat array: document `d` spans `bounds[d]:bounds[d + 1]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
# Per-row overhead on top of the text size. This also caps the row count of a block of empty texts.
_ROW_BYTES = 512

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=bounds[1:])
    return bounds


def document_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the document index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values per document, modulo 2^64 for uint64 hashes."""
    prefix_sums = np.zeros(
        len(values) + 1, dtype=np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `limit`. An oversized element gets its own slice."""
    prefix_sums, start = counts_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, sized to limit a task's memory usage."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES, block_bytes
    )


def row_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch[column], block_bytes):
            yield batch[block]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but append a newline to each text so that words never span documents."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each document's elements into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_FACTOR
    values ^= values >> np.uint64(27)
    values *= _SECOND_FACTOR
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading spans of any length in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    chunk_idx = concat_ranges(np.ones_like(counts), counts)
    offsets = np.repeat(starts[long_spans], counts) + 8 * chunk_idx
    chunks = (
        u64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends[long_spans], counts) - offsets, 8)]
    )
    tail_hashes = segment_sums(
        mix64(mix64(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA),
        counts_to_bounds(counts),
    )
    hashes[long_spans] = mix64(hashes[long_spans] + tail_hashes)
    return hashes


def word_hashes(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and their per-document bounds for the output of `flatten_lines`."""
    starts, ends = find_runs(word_mask)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash the words at the given offsets within each complete sliding window."""
    offsets = list(offsets)
    hashes = np.zeros(max(len(words) - max(offsets), 0), dtype=np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_GAMMA
        hashes += words[offset : offset + len(hashes)]
    return hashes


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct values in ascending order, along with their bounds."""
    values = values.copy()
    offsets = bounds.tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.searchsorted(first_indices, bounds)
