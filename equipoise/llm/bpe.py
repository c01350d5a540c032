"""Byte-pair encoding and decoding that matches the output of the `tokenizers` library.

Each task processes its partition in large blocks. Pieces missing from the worker's cache are encoded
together in one `PairIndex`, and documents are assembled from the token ids of their pieces. The library
only normalizes and pre-tokenizes, so that its Unicode tables apply. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from equipoise.llm.arrays import (
    binary_array,
    counts_to_bounds,
    flatten_bytes,
    list_array,
    row_blocks,
    slices_by_weight,
)
from equipoise.llm.frames import WorkerState, select_id_and_text, limit_arrow_batch_size
from equipoise.llm.pair_index import MergeTable, PairIndex
from equipoise.llm.pieces import TOKEN_ID, Encoded, IdCache, Pieces, TokenizerFile

_INDEXED_BYTES = 2 << 20
_MAX_BATCH_TOKENS = 100_000
_MAX_CACHED_PIECES = 900_000

# Byte-level vocabularies map these bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


def encode_documents(
    docs: DataFrame, file: TokenizerFile, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text without adding special tokens, returning `doc_id`, `n_tokens` and `ids`.

    `ids` is an array, or a binary value of little-endian 32-bit integers if `packed` is set. If
    `decoded` is set, a `decoded` column holds the round-tripped text. Null or empty text yields no ids.
    Raises `ValueError` unless the file describes a plain byte-level BPE.
    """
    codec = _broadcast_codec(docs, file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, block_bytes=_INDEXED_BYTES):
            for row_slice, ids, bounds in _iter_token_batches(
                *codec.get().encode(block["text"])
            ):
                columns = {
                    "doc_id": block["doc_id"][row_slice],
                    "n_tokens": np.diff(bounds),
                    "ids": ids_array(ids, bounds, packed),
                }
                yield pa.record_batch(
                    columns
                    | ({"decoded": codec.get().decode(ids, bounds)} if decoded else {})
                )

    schema = f"doc_id long, n_tokens long, ids {ids_type(packed)}" + (
        ", decoded string" if decoded else ""
    )
    return limit_arrow_batch_size(select_id_and_text(docs)).mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, file: TokenizerFile) -> DataFrame:
    """Decode each row's `ids` (array or packed binary), returning `doc_id` and the `decoded` text.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped.
    """
    codec = _broadcast_codec(encoded_df, file)
    packed = isinstance(encoded_df.select("ids").schema[0].dataType, BinaryType)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, ids, bounds in _iter_token_batches(
                *_flatten_ids(batch["ids"], packed)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "decoded": codec.get().decode(ids, bounds),
                    }
                )

    ids = (
        F.coalesce("ids", F.lit(b""))
        if packed
        else F.coalesce(F.col("ids").cast("array<long>"), F.array())
    )
    input_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return limit_arrow_batch_size(input_df).mapInArrow(
        decode, "doc_id long, decoded string"
    )


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def ids_array(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    return (
        binary_array(ids.astype(TOKEN_ID), bounds)
        if packed
        else list_array(ids.astype(np.int32), bounds)
    )


class BytePairCodec:
    """Encodes and decodes blocks of texts within one worker."""

    def __init__(self, file: TokenizerFile) -> None:
        config = json.loads(file.json)
        _require_plain_bpe(config)
        model = config["model"]
        tokenizer = TokenizerFile(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        ).load()
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._file = file
        self._merges = MergeTable(vocabulary, merges)
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        self._cache = IdCache(self._encode_pieces, _MAX_CACHED_PIECES)

        # Map each added token to a single code point beyond the byte alphabet, so it needs no merges.
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet_end = ord(max(_CHAR_TO_BYTE)) + 1
        self._letter_of = {
            content: chr(alphabet_end + i) for i, content in enumerate(added_tokens)
        }
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._inner_symbols, self._final_symbols = (
            np.array(
                [
                    *(
                        vocabulary.get(chr(code) + suffix, -1)
                        for code in range(alphabet_end)
                    ),
                    *added_tokens.values(),
                ]
            )
            for suffix in ("", word_suffix)
        )

        self._is_spaced = config["decoder"] is None
        to_bytes = str.encode if self._is_spaced else _token_to_bytes
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | added_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> Encoded:
        return self._cache.token_ids(Pieces(texts, self._file))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode the tokens' bytes as UTF-8, or join the tokens with spaces if no decoder is configured."""
        in_vocab = self._is_known[
            np.clip(ids.astype(np.int64), -1, len(self._is_known) - 1)
        ]
        if not in_vocab.all():
            ids = ids[in_vocab]
            bounds = counts_to_bounds(in_vocab)[bounds]
        joined = pc.binary_join(
            list_array(self._spellings.take(ids), bounds),
            b" " if self._is_spaced else b"",
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        words, piece_ends = [], []
        for piece in pieces:
            for i, part in enumerate(self._added.split(piece)):
                if i % 2:
                    words.append(self._letter_of[part])
                else:
                    words += [
                        word
                        for word, _ in self._pre_tokenise(self._normalise(part))
                        if word
                    ]
            piece_ends.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        bounds = counts_to_bounds(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_symbols[code_points]
        symbols[bounds[1:] - 1] = self._final_symbols[code_points[bounds[1:] - 1]]
        tokens, bounds = PairIndex(symbols, bounds, self._merges).merge_all()
        return tokens, bounds[[0, *piece_ends]]


def _broadcast_codec(df: DataFrame, file: TokenizerFile) -> WorkerState[BytePairCodec]:
    _require_plain_bpe(json.loads(file.json))
    return WorkerState(
        df.sparkSession,
        vars(file),
        lambda fields: BytePairCodec(TokenizerFile(**fields)),
    )


def _require_plain_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(("normalized",) if config["normalizer"] else ()),
    )
    suffixes = ("", model.get("end_of_word_suffix") or "")
    violations = {
        "its model is not a plain BPE": model.get("type") != "BPE"
        or any(map(model.get, options)),
        "it does not split into bytes": pre_tokenizer.get(
            "pretokenizers", [pre_tokenizer]
        )[-1].get("type")
        != "ByteLevel",
        "it lacks some bytes": any(
            char + suffix not in model["vocab"]
            for char in _CHAR_TO_BYTE
            for suffix in suffixes
        ),
        "it has another decoder": (config["decoder"] or {}).get("type", "ByteLevel")
        != "ByteLevel",
        "an added token has options": any(
            token[flag] for token in config["added_tokens"] for flag in flags
        ),
    }
    if any(violations.values()):
        raise ValueError(
            "unsupported tokenizer: "
            + "; ".join(reason for reason in violations if violations[reason])
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )


def _flatten_ids(ids: pa.Array, packed: bool) -> Encoded:
    if not packed:
        return ids.flatten().fill_null(-1).to_numpy(), counts_to_bounds(
            ids.value_lengths().to_numpy()
        )
    data, bounds = flatten_bytes(ids)
    if np.any(bounds % TOKEN_ID.itemsize):
        raise ValueError("packed ids must be whole 32-bit integers")
    return data.view(TOKEN_ID), bounds // TOKEN_ID.itemsize


def _iter_token_batches(
    ids: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for row_slice in slices_by_weight(np.diff(bounds), _MAX_BATCH_TOKENS):
        batch_bounds = bounds[row_slice.start : row_slice.stop + 1]
        yield row_slice, ids[
            batch_bounds[0] : batch_bounds[-1]
        ], batch_bounds - batch_bounds[0]
