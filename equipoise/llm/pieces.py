"""Load tokenizer files and split texts into short pieces that can be encoded independently and cached.

A tokenizer never merges across pre-token boundaries. Two kinds of boundary can be detected from raw
bytes: the start of whitespace, and sentence punctuation following a letter. Most resulting pieces are
a single pre-token and recur frequently in a corpus. Caches are keyed by a piece's 64-bit hash, so a
new piece collides with a cached one with a probability of about 1e-13.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from equipoise.llm.arrays import (
    counts_to_bounds,
    flatten_bytes,
    is_space,
    concat_ranges,
    span_hashes,
)
from equipoise.llm.hash_table import MISSING, HashTable

# Flattened token ids and per-text bounds.
Encoded = tuple[np.ndarray, np.ndarray]

TOKEN_ID = np.dtype("<u4")

# Together these limits cap each worker's cache at about 100 MB.
_MAX_CACHED_PIECES = 1_700_000
_MAX_CACHED_IDS = 10_000_000
_LIBRARY_BATCH_SIZE = 2_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0xC2, 0x9A, 0xA0, 0x80, 0x81])
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# Sample text covering the boundaries that known tokenizers handle differently.
_PROBE_TEXT = "It's one,two.\n\nThree  four;\tfive?! 1234 5.6 a.b x:y end.)\r\n  café   (it) isn't...  "


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition. It is serialized with the job, so executors need no copy of the file."""

    json: str
    can_be_cut: bool = True

    @classmethod
    def read(cls, path: str, folder: str | None = None) -> TokenizerFile:
        """Read a tokenizer file, resolving relative paths against `folder` or, by default, `$TOKENIZER_DIR`.

        If the tokenizer's pre-tokens cross the split points, splitting is disabled and each text is one piece.
        """
        file = cls(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
                encoding="utf-8"
            )
        )
        pieces = Pieces(pa.array([_PROBE_TEXT]), file).texts.to_pylist()
        full_encoding, *piece_encodings = encode_with_library(
            file.load(), [_PROBE_TEXT, *pieces]
        )
        return replace(
            file,
            can_be_cut=full_encoding.ids
            == [token for encoding in piece_encodings for token in encoding.ids],
        )

    def load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def encode_with_library(tokenizer: Tokenizer, texts: list[str]) -> Iterator[Encoding]:
    for start in range(0, len(texts), _LIBRARY_BATCH_SIZE):
        yield from tokenizer.encode_batch_fast(
            texts[start : start + _LIBRARY_BATCH_SIZE], add_special_tokens=False
        )


def library_ids(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    encoded = [
        tuple(encoding.ids) for encoding in encode_with_library(tokenizer, texts)
    ]
    ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_ID)
    return ids, counts_to_bounds(np.fromiter(map(len, encoded), np.int64))


class Pieces:
    """A batch of documents split into pieces, with piece `texts`, piece `hashes` and per-document `bounds`."""

    def __init__(self, documents: pa.Array, file: TokenizerFile) -> None:
        data, byte_bounds = flatten_bytes(documents)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if file.can_be_cut:
            is_boundary[_safe_split_points(data)] = True
        is_boundary[byte_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        self.texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        self.hashes = span_hashes(data, offsets[:-1], offsets[1:])
        self.bounds = np.searchsorted(offsets, byte_bounds)


class PieceCache:
    """Cache of the integer that `compute` returns for each piece. It is cleared once it exceeds `capacity`."""

    def __init__(
        self,
        compute: Callable[[list[str]], np.ndarray],
        capacity: int = _MAX_CACHED_PIECES,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._clear()

    def lookup(self, pieces: Pieces, indices: np.ndarray | None = None) -> np.ndarray:
        """Return the values of all pieces, or of those at `indices`. Each distinct cache miss is computed once."""
        if self._is_full():
            self._clear()
        hashes = pieces.hashes if indices is None else pieces.hashes[indices]
        values = self._table.lookup(hashes)
        misses = np.flatnonzero(values == MISSING)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_texts = pieces.texts.take(
            misses[first_indices] if indices is None else indices[misses[first_indices]]
        )
        new_values = self._compute(new_texts.to_numpy(zero_copy_only=False).tolist())
        self._table.insert(new_hashes, new_values)
        values[misses] = new_values[inverse]
        return values

    def _is_full(self) -> bool:
        return self._table.size > self._capacity

    def _clear(self) -> None:
        self._table = HashTable.empty()


class IdCache(PieceCache):
    """Cache of token ids stored in one flat array. Each piece's value packs its start offset and token count."""

    def __init__(
        self, encode: Callable[[list[str]], Encoded], capacity: int = _MAX_CACHED_PIECES
    ) -> None:
        super().__init__(self._store, capacity)
        self._encode = encode

    def token_ids(self, pieces: Pieces) -> Encoded:
        packed_ranges = self.lookup(pieces)
        counts = packed_ranges & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(packed_ranges >> 32, counts)],
            counts_to_bounds(counts)[pieces.bounds],
        )

    def _store(self, texts: list[str]) -> np.ndarray:
        ids, bounds = self._encode(texts)
        starts, self._ids = len(self._ids) + bounds[:-1], np.append(
            self._ids, ids.astype(TOKEN_ID)
        )
        return starts << 32 | np.diff(bounds)

    def _is_full(self) -> bool:
        return super()._is_full() or len(self._ids) > _MAX_CACHED_IDS

    def _clear(self) -> None:
        super()._clear()
        self._ids = np.zeros(0, dtype=TOKEN_ID)


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    may_continue_space = (data[spaces - 1] >= 0x80) & _IS_UNICODE_SPACE_BYTE[
        data[spaces - 2]
    ]
    after_letters = (
        np.flatnonzero(
            (data[1:] - np.uint8(0x21) < 0x1F)
            & ((data[:-1] | 0x20) - np.uint8(0x61) < 26)
        )
        + 1
    )
    return np.concatenate(
        [spaces[~may_continue_space], after_letters[_PUNCTUATION[data[after_letters]]]]
    )
