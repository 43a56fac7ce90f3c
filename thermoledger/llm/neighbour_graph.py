"""Builds an approximate nearest-neighbour graph by inner product with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour. Starting from random
groups, each iteration joins every node's neighbours and reverse neighbours with their vectors and
scores them pairwise. Both lists are capped, so group size stays bounded even for hub nodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.batches import BatchIterator, find_run_boundaries, splitmix64
from thermoledger.llm.scratch import ScratchSpace

_INITIAL_GROUP_SIZE_PER_DEGREE = 8
_NUM_INITIAL_GROUPINGS = 2
_QUANTISATION_LEVELS = 2**15 - 1


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialised graph tables. Duplicate vectors share one node, identified by their smallest id.

    ``members`` is (node, id), ``nodes`` is (node, vector as little-endian doubles) and ``edges`` is
    (node, other, score), with ``degree`` edges per node.
    """

    members: DataFrame
    nodes: DataFrame
    edges: DataFrame
    size: int
    dimensions: int
    degree: int


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return (id, vector), dropping null ids and null, zero or non-finite vectors and keeping the max vector per id."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
        )
        .toDF("id", "vector")
        .filter(
            F.isnotnull("id") & is_finite & F.exists(vector, lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.max(vector).alias("vector"))
    )


def serialise_vector(vector: Column, dimensions: int) -> Column:
    """Serialise a vector as little-endian doubles, truncated or zero-padded to ``dimensions``."""

    def serialise(vectors: pa.Array) -> pa.Array:
        rows = (
            row.values.to_numpy()[:dimensions].astype("<f8").tobytes()
            for row in vectors
        )
        return pa.array([row.ljust(8 * dimensions, b"\0") for row in rows], pa.binary())

    return F.arrow_udf(serialise, "binary")(vector)


def deserialise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(vectors.to_numpy(zero_copy_only=False)), "<f8"
    ).reshape(len(vectors), -1)


def _quantised_dtype(dimensions: int) -> np.dtype:
    """Return the dtype of an int16-quantised vector, about a quarter of the original size.

    Integer components also make a pair's score identical in every group.
    """
    return np.dtype([("scale", "<f8"), ("steps", "<i2", (dimensions,))])


def _quantise_vector(vector: Column, max_abs_value: float) -> Column:
    def quantise(vectors: pa.Array) -> pa.Array:
        matrix = deserialise_vectors(vectors)
        scales = np.abs(matrix).max(axis=1)
        codes = np.empty(len(matrix), _quantised_dtype(matrix.shape[1]))
        codes["scale"], codes["steps"] = scales / max_abs_value, np.rint(
            matrix / scales[:, None] * _QUANTISATION_LEVELS
        )
        return pa.array([code.tobytes() for code in codes], pa.binary())

    return F.arrow_udf(quantise, "binary")(vector)


def _top_k_edges_per_node(edges: DataFrame, k: int) -> DataFrame:
    """Keep each node's edges to its ``k`` highest-scoring neighbours. Each task prunes the rest before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "other")
    )
    return edges.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def with_reverse_edges(edges: DataFrame, k: int) -> DataFrame:
    """Return ``edges`` plus the reverse of each node's top ``k`` incoming edges."""
    return edges.unionByName(
        _top_k_edges_per_node(
            edges.withColumns({"node": F.col("other"), "other": F.col("node")}), k
        )
    )


def _align_batches_to_groups(batches: BatchIterator) -> BatchIterator:
    """Rechunk batches sorted by ``pivot`` so that no group is split across batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = find_run_boundaries(batch["pivot"].to_numpy())[-2]
        carryover = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from carryover


def _local_join(groups: DataFrame, dimensions: int, degree: int) -> DataFrame:
    """Score pairs within each group and return the candidate edges that outscore a node's worst edge.

    ``groups`` is (pivot, node, fresh, code, floor). Pairs in which neither member is ``fresh`` have
    already been compared and are skipped.
    """

    def score_group(
        nodes: np.ndarray,
        is_new: np.ndarray,
        thresholds: np.ndarray,
        scales: np.ndarray,
        quantised: np.ndarray,
    ) -> tuple:
        scores = quantised @ quantised.T * np.outer(scales, scales)
        is_candidate = (
            (scores > thresholds[:, None])
            & (is_new[:, None] | is_new)
            & (nodes[:, None] != nodes)
        )
        if len(nodes) > 2 * degree:
            # Each node keeps only its top edges, so prune the candidates from large initial groups early.
            np.put_along_axis(
                is_candidate,
                np.argpartition(-scores, degree, axis=1)[:, degree + 1 :],
                False,
                axis=1,
            )
        left, right = np.nonzero(is_candidate)
        return nodes[left], nodes[right], scores[left, right]

    def generate_candidates(batches: BatchIterator) -> BatchIterator:
        for batch in _align_batches_to_groups(batches):
            codes = np.frombuffer(
                b"".join(batch["code"].to_numpy(zero_copy_only=False)),
                _quantised_dtype(dimensions),
            )
            columns = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("node", "fresh", "floor")
            ]
            columns += [codes["scale"], codes["steps"].astype(float)]
            group_bounds = pairwise(
                find_run_boundaries(batch["pivot"].to_numpy()).tolist()
            )
            candidates = [
                score_group(*(column[start:end] for column in columns))
                for start, end in group_bounds
            ]
            nodes, neighbours, scores = map(np.concatenate, zip(*candidates))
            _, unique_indices = np.unique(
                splitmix64(nodes) + neighbours.view(np.uint64), return_index=True
            )
            yield pa.record_batch(
                {
                    "node": nodes[unique_indices],
                    "other": neighbours[unique_indices],
                    "score": scores[unique_indices],
                }
            )

    partitioned = groups.repartition("pivot").sortWithinPartitions("pivot", "node")
    return partitioned.mapInArrow(
        generate_candidates, "node long, other long, score double"
    ).withColumn("fresh", F.lit(True))


def _explode_edges(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.inline("edges"))


def _build_adjacency_lists(
    codes: DataFrame, edges: DataFrame, degree: int
) -> DataFrame:
    """Return (node, code, edges, floor) with each node's top distinct edges; new edges must score above ``floor``."""
    top_edges = (
        _top_k_edges_per_node(edges, degree)
        .groupBy("node", "other", "score")
        .agg(F.min("fresh").alias("fresh"))
    )
    adjacency_lists = top_edges.groupBy("node").agg(
        F.collect_list(F.struct("other", "score", "fresh")).alias("edges")
    )
    threshold = F.when(F.size("edges") == degree, F.array_min("edges.score")).otherwise(
        float("-inf")
    )
    return codes.join(adjacency_lists, "node", "left").withColumn("floor", threshold)


def _run_nn_descent(
    codes: DataFrame,
    num_nodes: int,
    dimensions: int,
    degree: int,
    settled: float,
    scratch: ScratchSpace,
) -> DataFrame:
    num_groups = num_nodes // (_INITIAL_GROUP_SIZE_PER_DEGREE * degree) + 1
    pivots = (
        F.pmod(F.xxhash64("node", F.lit(n)), F.lit(num_groups)) + n * num_groups
        for n in range(_NUM_INITIAL_GROUPINGS)
    )
    initial_groups = codes.withColumn("pivot", F.explode(F.array(*pivots)))
    initial_groups = initial_groups.withColumns(
        {"fresh": F.lit(True), "floor": F.lit(float("-inf"))}
    )
    graph = scratch.write(
        _build_adjacency_lists(
            codes, _local_join(initial_groups, dimensions, degree), degree
        ),
        "graph",
    )

    while (edges := _explode_edges(graph)).filter(
        "fresh"
    ).count() > settled * num_nodes * degree:
        neighbourhoods = with_reverse_edges(edges, degree).selectExpr(
            "node AS pivot", "other AS node", "fresh"
        )
        candidates = _local_join(
            neighbourhoods.join(graph.drop("edges"), "node"), dimensions, degree
        )
        updated_graph = _build_adjacency_lists(
            codes,
            edges.withColumn("fresh", F.lit(False)).unionByName(candidates),
            degree,
        )
        previous_graph = graph
        graph = scratch.write(updated_graph, "graph")
        scratch.drop(previous_graph)
    return edges.drop("fresh")


def build_graph(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    degree: int = 24,
    settled: float = 0.25,
) -> NeighbourGraph:
    """Build a neighbour graph over the vectors returned by :func:`select_valid_vectors`.

    ``settled`` is the convergence threshold: the search stops once an iteration changes at most that
    fraction of the edges. Shorter vectors are zero-padded. Empty input produces an empty graph.
    """
    scratch = ScratchSpace(df.sparkSession, "neighbour-graph")
    vectors = scratch.write(
        select_valid_vectors(df, id_column, vector_column), "vectors"
    )
    distinct_vectors = scratch.write(
        vectors.groupBy("vector").agg(F.min("id").alias("node")), "distinct"
    )
    members = scratch.write(
        vectors.join(distinct_vectors, "vector").select("node", "id"), "members"
    )
    num_nodes, dimensions, max_abs_value = distinct_vectors.selectExpr(
        "count(*)",
        "coalesce(max(size(vector)), 1)",
        "max(greatest(array_max(vector), -array_min(vector)))",
    ).first()
    nodes = scratch.write(
        distinct_vectors.select(
            "node", serialise_vector(F.col("vector"), dimensions).alias("vector")
        ),
        "nodes",
    )
    scratch.drop(vectors, distinct_vectors)
    codes = scratch.write(
        nodes.select(
            "node", _quantise_vector(F.col("vector"), max_abs_value).alias("code")
        ),
        "codes",
    )
    edges = _run_nn_descent(codes, num_nodes, dimensions, degree, settled, scratch)
    scratch.drop(codes)
    return NeighbourGraph(members, nodes, edges, num_nodes, dimensions, degree)
