"""Finds training documents that contain benchmark passages, allowing for some word substitutions.

Seed hashes of the benchmark items are matched to those of the documents in a map-side join, and
matches are verified in the same task. Corpus seeds and texts are never shuffled, so even a passage
shared by a third of the documents does not create a hot key. Items are broadcast in size-limited
blocks, and each block requires one scan of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.llm.arrays import list_array, text_blocks
from equipoise.llm.frames import (
    WorkerState,
    with_row_struct,
    select_id_and_text,
    limit_arrow_batch_size,
    string_or_empty,
)
from equipoise.llm.spaced_seeds import OverlapRule, SeedIndex
from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import RunningAggregate, with_running_aggregates
from equipoise.plans.staging import materialize_with_metrics, stage_as_parquet

# A worker's index uses about ten times as much memory as the items it covers.
BLOCK_BYTES = 16 << 20

_OVERLAP_FIELDS = ("item_id", "first_word", "end_word", "substitutions")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its `overlaps`, sorted by item id.

    `benchmark` has `item_id` and `text`. Each overlap has the `item_id`, the word range `[first_word,
    end_word)` covering all its matching windows, and the minimum `substitutions` across those windows.
    Case and punctuation are ignored. Items are deduplicated by text, keeping the smallest id. Null or
    empty text on either side never matches.
    """
    overlaps_df = _with_overlaps(select_id_and_text(docs), benchmark, rule, block_bytes)
    return overlaps_df.select(
        "doc_id", (F.size("overlaps") > 0).alias("contaminated"), "overlaps"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    return (
        _with_overlaps(with_row_struct(docs), benchmark, rule, block_bytes)
        .where(F.size("overlaps") == 0)
        .select("row.*")
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, block_bytes: int
) -> DataFrame:
    docs = limit_arrow_batch_size(docs)
    items = benchmark.groupBy(string_or_empty("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items, metrics = materialize_with_metrics(
        items.withColumn("size", F.octet_length("text") + 16), size=F.sum("size")
    )
    if metrics["size"] <= block_bytes:
        return docs.withColumn(
            "overlaps", F.sort_array(_find_overlaps(_broadcast_index(items, rule)))
        )

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    overlap_dfs = []
    for block in _blocks(items, metrics["size"], block_bytes):
        index = _broadcast_index(block, rule)
        overlap_dfs.append(
            stage_as_parquet(
                docs.select(digest, F.explode(_find_overlaps(index)).alias("overlap"))
            )
        )
        index.release()
    overlaps_by_digest = (
        reduce(DataFrame.union, overlap_dfs)
        .groupBy("digest")
        .agg(F.collect_set("overlap").alias("overlaps"))
    )
    joined_df = Lookup(overlaps_by_digest).attach(
        docs.select("*", digest), ["digest"], "left"
    )
    return joined_df.withColumn(
        "overlaps", F.sort_array(F.coalesce("overlaps", F.array()))
    )


def _blocks(
    items: DataFrame, total_bytes: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Split the items into blocks of about `block_bytes`, exceeding it by less than the size of one item."""
    offsets_df = stage_as_parquet(
        with_running_aggregates(
            items, [], ["item_id", "text"], end=RunningAggregate("sum", F.col("size"))
        )
    )
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.where(F.col("end").between(start + 1, start + block_bytes))


def _broadcast_index(
    items: DataFrame, rule: OverlapRule
) -> WorkerState[tuple[pa.Array, SeedIndex]]:
    def build_index(table: pa.Table) -> tuple[pa.Array, SeedIndex]:
        return table["item_id"].combine_chunks(), SeedIndex(
            table["text"].combine_chunks(), rule
        )

    return WorkerState(
        items.sparkSession, items.select("item_id", "text").toArrow(), build_index
    )


def _find_overlaps(index_state: WorkerState[tuple[pa.Array, SeedIndex]]) -> Column:
    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name} long' for name in _OVERLAP_FIELDS)}>>"
    )
    def overlaps(texts: pa.Array) -> pa.Array:
        (item_ids, index), block_results = index_state.get(), []
        for block in text_blocks(texts):
            text_idx, item_idx, *overlap_stats = index.overlaps(texts[block]).T
            matches = pa.StructArray.from_arrays(
                [item_ids.take(item_idx), *overlap_stats], _OVERLAP_FIELDS
            )
            block_results.append(
                list_array(
                    matches,
                    np.searchsorted(text_idx, np.arange(block.stop - block.start + 1)),
                )
            )
        return pa.concat_arrays(block_results)

    return overlaps("text")
