"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

A node whose only edge leads to a smaller node is a leaf, and inherits that node's component. Each
iteration turns more nodes into leaves. Once the non-leaf edges fit in a single task, that task
computes their components locally, which avoids a long tail of iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.plans.joins import Lookup
from equipoise.plans.staging import stage_as_parquet
from equipoise.session import task_rows


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return every `node` that has an edge to another node, with the smallest node in its component as `root`.

    `input_edges` has two columns of node ids. The edge count never exceeds that of the input. Each
    iteration stages its edges in shared storage, and the edges of a high-degree node are spread across tasks.
    """
    high = F.col("high")
    low = F.col("low")
    root = F.col("root")
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("high"),
        F.least(*input_edges.columns).alias("low"),
    )
    while True:
        edges = stage_as_parquet(edges.where(high != low).distinct())
        neighbours = _min_neighbours(edges.union(edges.select(low, high)))
        if neighbours.metrics["inner_degrees"] <= task_rows(input_edges.sparkSession):
            break
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_edges = neighbours.attach(
            edges.select(high, low.alias("node")), ["node"]
        ).select(high, root)
        # Small-star: connect each node and its smaller neighbours to their minimum.
        joined_df = _min_neighbours(large_star_edges).attach(
            large_star_edges.toDF("node", "low"), ["node"]
        )
        edges = joined_df.select(
            F.when(low == root, F.col("node")).otherwise(low), root
        ).toDF("high", "low")

    parents = neighbours.table.select("node", root)
    if not neighbours.metrics["inner_degrees"]:
        return parents
    inner_edges = neighbours.where(F.col("is_inner")).attach(
        edges.toDF("node", "low"), ["node"], "semi"
    )
    root_lookup = Lookup(
        inner_edges.repartition(1).mapInArrow(
            _find_local_components, "root long, smallest long"
        )
    )
    return root_lookup.attach(parents, ["root"], "left").select(
        "node", F.coalesce("smallest", root).alias("root")
    )


def _min_neighbours(directed_edges: DataFrame) -> Lookup:
    """Map each node to the minimum of itself and its neighbours. Inner nodes are neither local minima nor leaves."""
    roots_df = (
        directed_edges.toDF("node", "neighbour")
        .groupBy("node")
        .agg(
            F.least("node", F.min("neighbour")).alias("root"),
            F.count("*").alias("degree"),
        )
        .withColumn("is_inner", F.expr("root < node AND degree > 1"))
    )
    return Lookup(
        roots_df,
        F.col("degree"),
        inner_degrees=F.sum(F.when(F.col("is_inner"), F.col("degree"))),
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [[column.to_numpy() for column in batch.columns] for batch in batches], axis=1
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(parents != parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"root": nodes, "smallest": nodes[parents]})
