"""Reader and writer for the token shard file format.

A shard starts with the concatenated token ids of its documents, stored as 2- or 4-byte little-endian
integers so that a training data loader can memory-map it directly. Two Elias-Fano sequences follow:
the document offsets, and the document ids relative to the first id. The file ends with a fixed-size trailer.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from equipoise.llm.arrays import counts_to_bounds
from equipoise.llm.elias_fano import EliasFano

_MAGIC = b"TOKENEF1"
# Trailer fields: bytes per token id, first document id, byte size of each Elias-Fano sequence, magic bytes.
_TRAILER = "<BqQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


class ShardWriter:
    """Streams documents to a shard file. Documents must be added in ascending id order, nulls last."""

    def __init__(self, sink: pa.NativeFile, bytes_per_id: int) -> None:
        self.n_docs = self.n_tokens = 0
        self._sink, self._id_bytes = sink, bytes_per_id
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        self._sink.write(token_ids.astype(f"<u{self._id_bytes}").data)
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(np.diff(bounds))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_ids = np.concatenate(self._doc_ids)
        first_doc_id = int(doc_ids[0]) if doc_ids.size else 0
        encoded_offsets = EliasFano.of(
            counts_to_bounds(np.concatenate(self._lengths))
        ).to_bytes()
        encoded_doc_ids = EliasFano.of(
            (doc_ids - first_doc_id).view(np.uint64)
        ).to_bytes()
        trailer = struct.pack(
            _TRAILER,
            self._id_bytes,
            first_doc_id,
            len(encoded_offsets),
            len(encoded_doc_ids),
            _MAGIC,
        )
        self._sink.write(encoded_offsets + encoded_doc_ids + trailer)


class ShardReader:
    """Provides random access to a shard's documents. Only the two Elias-Fano sequences are held in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_offset = source.size() - _TRAILER_BYTES
        trailer = (
            source.read_at(_TRAILER_BYTES, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        self._id_bytes, self._first_doc_id, offsets_size, doc_ids_size, _ = (
            struct.unpack(_TRAILER, trailer)
        )
        index = source.read_at(
            offsets_size + doc_ids_size, trailer_offset - offsets_size - doc_ids_size
        )
        self._source = source
        self._boundaries = EliasFano.from_bytes(index[:offsets_size])
        self._names = EliasFano.from_bytes(index[offsets_size:])

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at `doc_index`."""
        return self.ids(*self.offsets(np.array([doc_index, doc_index + 1])))

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return each document's starting token offset. Index `len(self)` gives the total token count."""
        return self._boundaries.select(doc_indices).astype(np.int64)

    def doc_ids(self, doc_indices: np.ndarray) -> pa.Array:
        has_id = doc_indices < self._names.count
        doc_ids = np.zeros(len(doc_indices), dtype=np.int64)
        doc_ids[has_id] = (
            self._names.select(doc_indices[has_id]).view(np.int64) + self._first_doc_id
        )
        return pa.array(doc_ids, mask=~has_id)

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self._source.read_at(
            int(end - start) * self._id_bytes, int(start) * self._id_bytes
        )
        return np.frombuffer(data, f"<u{self._id_bytes}")
