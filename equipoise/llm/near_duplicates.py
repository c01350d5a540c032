"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Compute all document signatures in one scan. Documents with equal shingle sets collapse into one node.
2. Compare nodes that share a band by their odd sketches. Only sketches are shuffled, not text.
3. Treat nodes connected by sketch matches as a candidate cluster. Fetch its texts once and compare
   their full shingle sets, so the result has no false positive links.
4. Take the connected components of the verified links as the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.llm.arrays import list_array, row_blocks
from equipoise.llm.components import connected_components
from equipoise.llm.frames import (
    with_row_struct,
    select_id_and_text,
    limit_arrow_batch_size,
)
from equipoise.llm.group_links import LinkPredicate, find_group_links
from equipoise.llm.minhash import (
    ExactJaccardPredicate,
    ShingleSets,
    SimilarityRule,
    SketchPredicate,
    band_keys,
    odd_sketches,
)
from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import top_n_per_group
from equipoise.plans.staging import stage_as_parquet

_SIGNATURE_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint binary, bands array<long>, sketch binary"


@dataclass(frozen=True)
class BlockSizes:
    """Limits on how much of an LSH bucket or candidate cluster a task compares at once, and on text replication."""

    sketches: int = 1024
    texts: int = 256
    shingles: int = 250_000
    stray_blocks: int = 50

    def text_load(self) -> Column:
        return F.least(
            F.greatest(F.col("n_shingles") / self.shingles, F.lit(1 / self.texts)),
            F.lit(0.5),
        )


def near_duplicate_groups(
    docs_df: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the two ids are equal).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle, and a text without words matches nothing. Rows are linked by text alone,
    so duplicate rows get the same result and sharing an id does not link rows. `component_id`
    is null only if every id in the group is null.
    """
    grouped_df = _with_representatives(docs_df, rule, blocks)
    component_id = F.col("keeper.doc_id")
    return grouped_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Exactly one row of each group of `near_duplicate_groups`: that with the smallest id.

    Among rows that also share that id, the choice is arbitrary but repeatable.
    """
    is_representative = (F.col("identity") == F.col("keeper")).alias("stays")
    counts_df = (
        _with_representatives(docs_df, rule, blocks)
        .groupBy("identity", is_representative)
        .agg(F.count("*").alias("copies"))
    )
    duplicate_lookup = Lookup(
        counts_df.where("NOT stays OR copies > 1"),
        F.col("copies"),
        repeated=F.count_if("stays"),
    )
    keyed_df = with_row_struct(docs_df).select("row", _identity(F.xxhash64("text")))
    deduped_df = duplicate_lookup.attach(
        keyed_df, ["identity"], "anti", columns=[]
    ).select("row")
    if duplicate_lookup.metrics["repeated"]:
        tied_df = duplicate_lookup.attach(
            keyed_df, ["identity"], columns=["stays"]
        ).where("stays")
        hashed_df = tied_df.withColumn("content", F.xxhash64(F.to_json("row")))
        deduped_df = deduped_df.union(
            top_n_per_group(hashed_df, ["identity"], ["content"], 1).select("row")
        )
    return deduped_df.select("row.*")


def _with_representatives(
    docs_df: DataFrame, rule: SimilarityRule, blocks: BlockSizes
) -> DataFrame:
    """Each row's `identity`, and the smallest identity of its group as `keeper`."""
    texts_df = limit_arrow_batch_size(select_id_and_text(docs_df)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    signatures_df = stage_as_parquet(
        texts_df.mapInArrow(partial(_compute_signatures, rule=rule), _SIGNATURE_SCHEMA)
    ).select("*", _identity(F.col("text_hash")))
    distinct_sets_df = (
        signatures_df.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("identity").alias("identity"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
    )
    # Materialize the generated node ids before use so that a task retry can't change them.
    nodes_df = stage_as_parquet(
        distinct_sets_df.withColumn("node", F.monotonically_increasing_id())
    )

    roots_df = connected_components(_confirmed_links(nodes_df, texts_df, rule, blocks))
    members_df = nodes_df.select("node", "fingerprint", "identity", "copies").join(
        roots_df, "node", "left"
    )
    members_df = stage_as_parquet(
        members_df.where("root IS NOT NULL OR copies > 1").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    groups_df = members_df.groupBy("root").agg(
        F.min("identity").alias("keeper"), F.count("*").alias("size")
    )
    representatives_df = (
        Lookup(groups_df, F.col("size"))
        .attach(members_df, ["root"])
        .select("fingerprint", "keeper", "copies")
    )
    fingerprints_df = signatures_df.select(
        "doc_id", "identity", "n_shingles", "fingerprint"
    )
    grouped_df = Lookup(representatives_df, F.col("copies")).attach(
        fingerprints_df, ["fingerprint"], "left", columns=["keeper"]
    )
    return grouped_df.withColumn("keeper", F.coalesce("keeper", "identity"))


def _confirmed_links(
    nodes_df: DataFrame, texts_df: DataFrame, rule: SimilarityRule, blocks: BlockSizes
) -> DataFrame:
    def explode_bands(df: DataFrame, load: Column) -> DataFrame:
        return df.select(F.explode("bands").alias("group"), "node", load.alias("load"))

    sketches_df = nodes_df.select("node", F.col("sketch").alias("value"))
    sketch_predicate = LinkPredicate(
        sketches_df, partial(SketchPredicate, limit=rule.sketch_limit())
    )
    candidate_links_df = find_group_links(
        explode_bands(nodes_df, F.lit(1 / blocks.sketches)), sketch_predicate
    ).links

    candidate_lookup = Lookup(
        nodes_df.select("node", "identity", "n_shingles").join(
            connected_components(candidate_links_df), "node"
        )
    )
    keyed_texts_df = texts_df.select(
        _identity(F.col("text_hash")), F.col("text").alias("value")
    )
    candidate_texts_df = candidate_lookup.attach(
        keyed_texts_df, ["identity"], columns=["node"]
    ).select("node", "value")
    jaccard_predicate = LinkPredicate(
        stage_as_parquet(candidate_texts_df.distinct()),
        partial(ExactJaccardPredicate, rule=rule),
    )
    cluster_members_df = candidate_lookup.table.select(
        F.col("root").alias("group"), "node", blocks.text_load().alias("load")
    )
    confirmed = find_group_links(
        cluster_members_df, jaccard_predicate, blocks.stray_blocks
    )
    if confirmed.open_nodes is None:
        return confirmed.links
    # Fall back to LSH buckets: in a large, sparse cluster, such as a long chain of revisions, few pairs share a band.
    unresolved_df = nodes_df.join(confirmed.open_nodes, "node", "semi")
    return confirmed.links.union(
        find_group_links(
            explode_bands(unresolved_df, blocks.text_load()), jaccard_predicate
        ).links
    )


def _identity(text_hash: Column) -> Column:
    """Build a composite row key from the id and text hash that sorts null ids last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", text_hash.alias("text_hash")
    ).alias("identity")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], rule: SimilarityRule
) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches):
        shingle_sets = ShingleSets(block["text"], rule.words)
        samples = shingle_sets.min_hashes(rule.samples)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": shingle_sets.sizes,
                "fingerprint": shingle_sets.fingerprints(),
                "bands": list_array(
                    band_keys(samples, rule).ravel(),
                    rule.bands * np.arange(len(block) + 1),
                ),
                "sketch": odd_sketches(samples, rule),
            }
        )
