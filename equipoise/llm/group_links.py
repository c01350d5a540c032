"""Link nodes that match a pairwise predicate within groups of any size, without materializing the pairs.

Each group is split into task-sized blocks, and its smallest node, the leader, is replicated to every
block. A task links the nodes in its block, skipping pairs that are already connected. Nodes connected
to the leader are resolved, so a huge group of duplicates costs one comparison per member. A second pass
compares the members not linked to the leader (`stray` in column names) with every block of their group,
one pair of blocks per tile. The result is a forest with the same connected components as the graph of
all matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.plans.joins import Lookup
from equipoise.plans.staging import stage_as_parquet

# Takes a row index and candidate row indices within a tile, and returns a mask of the matching candidates.
TilePredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEY = ("group", "stray_block", "block")


@dataclass(frozen=True)
class LinkPredicate:
    """A pairwise predicate. `values` holds one `value` per `node`; `prepare` builds the predicate for a tile's values."""

    values: DataFrame
    prepare: Callable[[pa.Array], TilePredicate]


@dataclass(frozen=True)
class GroupLinks:
    """The `(node, root)` edges in `links`, and the nodes of any unresolved groups in `open_nodes`."""

    links: DataFrame
    open_nodes: DataFrame | None = None


def find_group_links(
    members_df: DataFrame,
    predicate: LinkPredicate,
    max_unlinked_blocks: float = float("inf"),
) -> GroupLinks:
    """Link the matching `node`s within each `group`. A member's `load` is the fraction of a block it occupies.

    Tiling replicates every member once per block of unlinked nodes. Groups with more than `max_unlinked_blocks`
    such blocks are returned in `open_nodes`, so the caller can resolve them with a cheaper exact method.
    """
    group_lookup = Lookup(
        _distinct_groups(members_df),
        rows_per_key=F.col("size"),
        most_blocks=F.max("blocks"),
    )
    with_leader_df = group_lookup.attach(
        members_df, ["group"], columns=["leader", "blocks"]
    )
    block_ids = F.when(
        F.col("node") == F.col("leader"), _all_block_ids("blocks")
    ).otherwise(F.array(_hash_block_id("blocks")))
    blocks_df = with_leader_df.select(
        "*", F.lit(0).alias("stray_block"), F.explode(block_ids).alias("block")
    )
    initial_cols = {"root": F.col("node"), "asks": F.lit(True), "answers": F.lit(True)}
    connected_df = stage_as_parquet(
        _connect_tiles(
            blocks_df.withColumns(initial_cols),
            predicate,
            ["group", "leader", "blocks", "load"],
        )
    )
    links_df = connected_df.select("node", "root")
    if group_lookup.metrics["most_blocks"] <= 1:
        return GroupLinks(links_df)

    is_unlinked = F.col("root") != F.col("leader")
    exceeds_limit = F.col("stray_blocks") > max_unlinked_blocks
    # Exclude the leader, which the first pass already compared with every member.
    multi_block_df = connected_df.where("blocks > 1 AND node != leader")
    unlinked_counts_df = multi_block_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unlinked, F.col("load")))).alias("stray_blocks"),
        F.count("*").alias("size"),
    )
    unresolved_lookup = Lookup(
        unlinked_counts_df.where("stray_blocks > 0"),
        rows_per_key=F.col("size"),
        open=F.count_if(exceeds_limit),
    )
    unresolved_df = unresolved_lookup.attach(
        multi_block_df, ["group"], columns=["stray_blocks"]
    )
    if unresolved_lookup.row_count > unresolved_lookup.metrics["open"]:
        links_df = links_df.union(
            _connect_tiles(
                _build_unlinked_tiles(unresolved_df.where(~exceeds_limit), is_unlinked),
                predicate,
                [],
            )
        )
    return GroupLinks(
        links_df,
        (
            unresolved_df.where(exceeds_limit).select("node")
            if unresolved_lookup.metrics["open"]
            else None
        ),
    )


def _distinct_groups(members_df: DataFrame) -> DataFrame:
    """Return the groups with at least two members, deduplicated by member set."""
    groups_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("leader"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.bit_xor(F.xxhash64("node")).alias("checksum"),
    )
    by_member_set = groups_df.where("size > 1").groupBy("size", "leader", "checksum")
    return by_member_set.agg(
        F.min("group").alias("group"), F.max("blocks").alias("blocks")
    ).drop("checksum")


def _build_unlinked_tiles(members_df: DataFrame, is_unlinked: Column) -> DataFrame:
    """Build tiles that pair each block of unlinked nodes (queries) with each block of members (candidates)."""
    columns = ("group", "node", "root", "stray_block", "block", "asks", "answers")
    queries_df = members_df.where(is_unlinked).select(
        *columns[:3],
        _hash_block_id("stray_blocks"),
        F.explode(_all_block_ids("blocks")),
        F.lit(True),
        F.lit(False),
    )
    candidates_df = members_df.select(
        *columns[:3],
        F.explode(_all_block_ids("stray_blocks")),
        _hash_block_id("blocks"),
        F.lit(False),
        F.lit(True),
    )
    return queries_df.union(candidates_df).toDF(*columns)


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _connect_tiles(
    tiles_df: DataFrame, predicate: LinkPredicate, passthrough_cols: list[str]
) -> DataFrame:
    """Replace each row's `root` with the smallest root reachable within its tile."""
    build_predicate = predicate.prepare
    output_cols = [*passthrough_cols, "node", "root"]

    def connect_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _iter_tile_aligned_batches(batches):
            roots = batch["root"].to_numpy().copy()
            values = batch["value"]
            is_query, is_candidate = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("asks", "answers")
            )
            for tile in map(slice, bounds, bounds[1:]):
                _merge_roots(
                    roots[tile],
                    is_query[tile],
                    is_candidate[tile],
                    build_predicate(values[tile]),
                )
            yield batch.select(output_cols[:-1]).append_column("root", pa.array(roots))

    sorted_df = (
        tiles_df.join(predicate.values, "node")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("asks"), "node")
    )
    return sorted_df.mapInArrow(connect_partition, tiles_df.select(*output_cols).schema)


def _merge_roots(
    roots: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    predicate: TilePredicate,
) -> None:
    for row in np.flatnonzero(is_query).tolist():
        candidates = row + np.flatnonzero(
            (roots[row:] != roots[row]) & is_candidate[row:]
        )
        if candidates.size:
            linked_roots = np.append(
                roots[candidates[predicate(row, candidates)]], roots[row]
            )
            if linked_roots.size > 1:
                roots[np.isin(roots, linked_roots, kind="sort")] = linked_roots.min()


def _iter_tile_aligned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no tile spans batches, yielding each batch with its tile boundary offsets."""
    remainder = None
    for batch in batches:
        combined = (
            batch
            if remainder is None
            else pa.Table.from_batches([remainder, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        keys = np.stack([combined[name].to_numpy() for name in _TILE_KEY])
        bounds = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        if bounds[-1]:
            yield combined[: bounds[-1]], bounds
        remainder = combined[bounds[-1] :]
    if remainder is not None:
        yield remainder, [0, len(remainder)]
