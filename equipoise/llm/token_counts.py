"""Exact token counts using a two-tier map-side lookup, without building token lists or shuffling words.

A text's token count is the sum of the counts of its pre-tokenised pieces. The first tier is a compact
broadcast hash table of token counts for frequent pieces, probed one block at a time. Misses fall back
to the second tier, a per-worker cache. Only pieces that miss both tiers are encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.llm.arrays import row_blocks, segment_sums
from equipoise.llm.frames import WorkerState, select_id_and_text, limit_arrow_batch_size
from equipoise.llm.hash_table import MISSING, HashTable
from equipoise.llm.pieces import PieceCache, Pieces, TokenizerFile, encode_with_library

_MAX_LOOKUP_PIECE_LENGTH = 40
_LOOKUP_LENGTH_DTYPE = np.int8


def build_piece_length_table(
    docs: DataFrame, file: TokenizerFile, capacity: int = 250_000
) -> HashTable:
    """Build a lookup table of token counts for at most `capacity` frequent pieces.

    The table only affects performance, not results. Each partition is assigned a disjoint hash range
    and emits its most frequent pieces in that range. This avoids aggregating frequencies across
    partitions and bounds the total output size.
    """
    texts_df = limit_arrow_batch_size(select_id_and_text(docs)).select("text")
    num_partitions = max(texts_df.rdd.getNumPartitions(), 1)
    table = HashTable.empty(_LOOKUP_LENGTH_DTYPE)
    counter = _broadcast_counter(docs, file, table)

    def find_frequent_pieces(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket = TaskContext.get().partitionId() % num_partitions
        quota = len(range(bucket, capacity, num_partitions))
        frequencies = pa.table(
            {
                "piece": pa.array([], pa.large_string()),
                "count": pa.array([], pa.int64()),
            }
        )
        for block in row_blocks(batches):
            pieces = counter.get().cut(block["text"])
            bucket_pieces = pieces.texts.filter(
                (pieces.hashes >> 32) * num_partitions >> 32 == bucket
            )
            block_counts = (
                bucket_pieces.filter(
                    pc.less_equal(
                        pc.binary_length(bucket_pieces), _MAX_LOOKUP_PIECE_LENGTH
                    )
                )
                .value_counts()
                .flatten()
            )
            combined = pa.concat_tables(
                [frequencies, pa.table(block_counts, names=frequencies.column_names)]
            )
            totals = combined.group_by("piece", use_threads=False).aggregate(
                [("count", "sum")]
            )
            frequencies = pa.table(
                {"piece": totals["piece"], "count": totals["count_sum"]}
            )
            frequencies = frequencies.sort_by([("count", "descending")])[: 2 * quota]
        top_pieces = counter.get().cut(frequencies["piece"][:quota].combine_chunks())
        yield pa.record_batch(
            {
                "hash": top_pieces.hashes.view(np.int64),
                "length": counter.get().second_tier.lookup(top_pieces),
            }
        )

    piece_lengths_df = texts_df.mapInArrow(
        find_frequent_pieces, "hash long, length long"
    )
    entries = piece_lengths_df.where(
        F.col("length") <= np.iinfo(_LOOKUP_LENGTH_DTYPE).max
    ).toArrow()
    table.insert(
        entries["hash"].to_numpy().view(np.uint64), entries["length"].to_numpy()
    )
    return table


def count_tokens(
    docs: DataFrame,
    file: TokenizerFile,
    limit: int = 2048,
    table: HashTable | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` for each document.

    No special tokens are added, but any that appear in the text count as one token each. Null or
    empty text has 0 tokens. To skip the scan that builds the lookup table, pass a `table` built with
    the same tokenizer on any similar corpus.
    """
    counter = _broadcast_counter(
        docs, file, build_piece_length_table(docs, file) if table is None else table
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            counts = pa.array(counter.get().count(block["text"]))
            yield block.select(["doc_id", "n_bytes"]).append_column("n_tokens", counts)

    input_df = limit_arrow_batch_size(select_id_and_text(docs)).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    counts_df = input_df.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


class _TokenCounter:
    def __init__(self, file: TokenizerFile, table: HashTable) -> None:
        tokenizer = file.load()
        self._file, self.first_tier = file, table
        self.second_tier = PieceCache(
            lambda texts: np.fromiter(
                map(len, encode_with_library(tokenizer, texts)), np.int64
            )
        )

    def cut(self, texts: pa.Array) -> Pieces:
        return Pieces(texts, self._file)

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self.cut(texts)
        lengths = self.first_tier.lookup(pieces.hashes)
        miss_indices = np.flatnonzero(lengths == MISSING)
        lengths[miss_indices] = self.second_tier.lookup(pieces, miss_indices)
        return segment_sums(lengths, pieces.bounds)


def _broadcast_counter(
    docs: DataFrame, file: TokenizerFile, table: HashTable
) -> WorkerState[_TokenCounter]:
    payload = (vars(file), table.keys, table.values)
    return WorkerState(
        docs.sparkSession,
        payload,
        lambda data: _TokenCounter(TokenizerFile(**data[0]), HashTable(*data[1:])),
    )
