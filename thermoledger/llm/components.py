"""Connected components of a distributed graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.batches import BatchIterator, coalesce_batches, splitmix64
from thermoledger.llm.scratch import ScratchSpace

_EDGE_SCHEMA = "node long, parent long"
_EDGE_BATCH_SIZE = 500_000


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Return an edge from each non-root node directly to the root of its component within ``links``.

    The root is the node with the smallest hash, which keeps trees shallow regardless of node numbering.
    """
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    _, first_indices, node_indices = np.unique(
        splitmix64(endpoints), return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_indices], node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    non_root = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[non_root], "parent": nodes[parents[non_root]]}
    )


def _contract_batches(batches: BatchIterator) -> BatchIterator:
    yield from map(_contract_to_stars, coalesce_batches(batches, _EDGE_BATCH_SIZE))


def find_component_roots(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (node, root) for every non-root node, given edges as two long columns.

    Each task first reduces its edges to a spanning forest, so a dense component is never stored as
    pairs. Edges are then repartitioned by node and contracted until every node has one parent, and
    pointer jumping flattens the trees. No step collects a node's children, however many it has.
    """
    forest_df = scratch.write(
        edges_df.toDF("node", "parent").mapInArrow(_contract_batches, _EDGE_SCHEMA),
        "links",
    )
    while not forest_df.groupBy("node").count().filter(F.col("count") > 1).isEmpty():
        partitioned_df = forest_df.repartition("node").sortWithinPartitions("node")
        previous_df = forest_df
        forest_df = scratch.write(
            partitioned_df.mapInArrow(_contract_batches, _EDGE_SCHEMA), "links"
        )
        scratch.drop(previous_df)

    while True:
        grandparents_df = forest_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        # Force a sort-merge join: edges compress so well that Spark would broadcast a large forest every iteration.
        jumped_df = forest_df.join(
            grandparents_df.hint("merge"), "parent", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
            F.isnotnull("grandparent").alias("moved"),
        )
        previous_df = forest_df
        forest_df = scratch.write(jumped_df, "links")
        scratch.drop(previous_df)
        if forest_df.filter("moved").isEmpty():
            return forest_df.select("node", F.col("parent").alias("root"))
