"""Read and write a tokenised corpus as a folder of binary shards ordered by `doc_id` (see `token_shards`).

Each task attempt writes uniquely named files, and a shard is committed only once it is listed in the
folder's `manifest` table. Spark writes the manifest last, so orphaned files from failed or speculative
attempts are never read, and a failed run publishes nothing.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.llm.arrays import BLOCK_BYTES, row_blocks, slices_by_weight
from equipoise.llm.bpe import ids_array, ids_type
from equipoise.llm.frames import WorkerState, select_id_and_text, limit_arrow_batch_size
from equipoise.llm.pieces import Encoded, IdCache, Pieces, TokenizerFile, library_ids
from equipoise.llm.token_shards import ShardReader, ShardWriter
from equipoise.plans.ordered import RunningAggregate, with_running_aggregates
from equipoise.plans.staging import materialize
from equipoise.session import get_shuffle_partitions
from equipoise.sources.files import Folder

_READ_BATCH_DOCS = 10_000
_READ_BATCH_TOKENS = 1_000_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    file: TokenizerFile,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenise each document in full, append `end_id`, and write the token ids as shards in `folder`.

    Returns the manifest: each shard's `file`, `n_docs`, `n_tokens` and global `start` offset.
    The writer rolls over to a new shard at the first block boundary after reaching `shard_tokens`.
    Every row is written as a document, and null or empty text is encoded as just `end_id`. Null
    document ids sort last, and ties are broken by a hash of the text. The folder must not already
    contain a corpus, and may be on any storage accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if "manifest" in target.names():
        raise FileExistsError(f"{folder} already holds a tokenised corpus")
    if not 0 <= end_id < 1 << 31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    uri = target.uri()
    bytes_per_id = 2 if max(end_id, *file.load().get_vocab().values()) < 1 << 16 else 4
    encoder = WorkerState(
        spark,
        vars(file),
        lambda fields: _LibraryEncoder(TokenizerFile(**fields), end_id),
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        blocks = row_blocks(batches, block_bytes=min(BLOCK_BYTES, shard_tokens))
        for shard_index, first_block in enumerate(blocks):
            filename = f"shard-{TaskContext.get().partitionId():08}-{shard_index:06}-{uuid.uuid4().hex}.bin"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}") as sink:
                writer = ShardWriter(sink, bytes_per_id)
                for block in itertools.chain([first_block], blocks):
                    writer.add(block["doc_id"], *encoder.get().encode(block["text"]))
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    # The input partition id is only a salt against skew from heavily duplicated rows, whose order is irrelevant.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
    salted_df = limit_arrow_batch_size(select_id_and_text(docs)).withColumn(
        "origin", F.spark_partition_id()
    )
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    shards_df = materialize(
        sorted_df.mapInArrow(write_partition, "file string, n_docs long, n_tokens long")
    )
    offsets_df = with_running_aggregates(
        shards_df, [], ["file"], end=RunningAggregate("sum", F.col("n_tokens"))
    )
    offsets_df.select(
        *shards_df.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    ).write.parquet(_manifest_path(folder))
    return spark.read.parquet(_manifest_path(folder))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each stored document.

    `n_tokens` and `ids` include the end-of-document token. `ids` is an array or, if `packed`, a binary
    value of little-endian 32-bit integers.
    """
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                yield from _read_shard_batches(
                    ShardReader(source), entry["start"], packed
                )

    shards_df = spark.read.parquet(_manifest_path(folder)).select("file", "start")
    partitioned_df = shards_df.repartitionByRange(get_shuffle_partitions(spark), "file")
    return partitioned_df.mapInArrow(
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}",
    )


class _LibraryEncoder:
    """Encodes texts, calling the `tokenizers` library only for pieces missing from the worker's cache."""

    def __init__(self, file: TokenizerFile, end_id: int) -> None:
        self._file, self._end_id = file, end_id
        self._cache = IdCache(partial(library_ids, file.load()))

    def encode(self, texts: pa.Array) -> Encoded:
        token_ids, bounds = self._cache.token_ids(Pieces(texts, self._file))
        return np.insert(token_ids, bounds[1:], self._end_id), bounds + np.arange(
            len(bounds)
        )


def _read_shard_batches(
    shard: ShardReader, shard_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    for start_index in range(0, len(shard), _READ_BATCH_DOCS):
        doc_indices = np.arange(
            start_index, min(start_index + _READ_BATCH_DOCS, len(shard)) + 1
        )
        offsets = shard.offsets(doc_indices)
        for row_slice in slices_by_weight(np.diff(offsets), _READ_BATCH_TOKENS):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(doc_indices[row_slice]),
                    "start": shard_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids_array(
                        shard.ids(bounds[0], bounds[-1]), bounds - bounds[0], packed
                    ),
                }
            )


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"
