"""Batched greedy beam search over a neighbour graph.

Each query keeps a beam of its best nodes so far. An iteration joins the beam's new nodes to their
edges, routes the candidates to the shards that hold their vectors, and merges the scores into the
beam. A query converges when its beam stops improving. The graph, vectors and queries are not broadcast.

With a fixed beam width, recall drops as the graph grows. Recall is therefore measured after the
search, which resumes with a wider beam if it is below the target.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.batches import (
    BatchIterator,
    build_list_array,
    map_groups,
    find_run_boundaries,
    splitmix64,
)
from thermoledger.llm.neighbour_graph import (
    NeighbourGraph,
    serialise_vector,
    deserialise_vectors,
    select_valid_vectors,
    with_reverse_edges,
)
from thermoledger.llm.recall import RecallTarget, sampled_recall
from thermoledger.llm.scratch import ScratchSpace

_log = logging.getLogger(__name__)

_SHARD_BYTES = 32 << 20
_NUM_ENTRY_POINTS = 8
_QUERY_BATCH_SIZE = 64
# Cost is the negated score, so sorting puts the nearest node first and breaks ties by the smaller node id.
_BEAM_TYPE = "array<struct<cost double, node long>>"


@dataclass(frozen=True)
class _SearchTables:
    """Adjacency lists (node, links), sharded vectors (shard, node, vector) and the shard count."""

    links: DataFrame
    vectors: DataFrame
    shards: int


def _assign_shards(nodes: np.ndarray, num_shards: int) -> np.ndarray:
    return (splitmix64(nodes) % np.uint64(num_shards)).view(np.int64)


def _shard_vectors(graph: NeighbourGraph, num_shards: int) -> DataFrame:
    shard_udf = F.arrow_udf(
        lambda nodes: pa.array(_assign_shards(nodes.to_numpy(), num_shards)), "long"
    )
    return graph.nodes.select(shard_udf("node").alias("shard"), "node", "vector")


def _score_candidates(
    requests_df: DataFrame, vectors_df: DataFrame, num_shards: int, width: int
) -> DataFrame:
    """Return (query, found) with each request's top ``width`` candidates per shard that cost at most ``worst``."""

    def split_by_shard(batches: BatchIterator) -> BatchIterator:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            nodes = batch["candidates"].flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(batch)),
                pc.list_value_length(batch["candidates"]).to_numpy(),
            )
            routing_keys = row_indices * num_shards + _assign_shards(nodes, num_shards)
            order = np.argsort(routing_keys)
            bounds = find_run_boundaries(routing_keys[order])
            query_indices, shard_ids = np.divmod(
                routing_keys[order][bounds[:-1]], num_shards
            )
            requests = (
                batch.select(["query", "vector", "worst"])
                .take(query_indices)
                .append_column("shard", pa.array(shard_ids))
            )
            yield requests.append_column(
                "candidates", build_list_array(np.diff(bounds), nodes[order])
            )

    def score_shard(_: int, batches: BatchIterator) -> BatchIterator:
        vector_batches, nodes, matrix = [], None, None
        for batch in batches:
            num_vectors = batch["query"].null_count
            vector_batches.append(batch.slice(0, num_vectors))
            if num_vectors == len(batch):
                continue
            if nodes is None:
                shard = (
                    pa.Table.from_batches(vector_batches)
                    .select(["node", "vector"])
                    .sort_by("node")
                )
                nodes = shard["node"].to_numpy()
                matrix = deserialise_vectors(shard["vector"])
            vector_batches, requests, results = [], batch.slice(num_vectors), []
            max_costs = requests["worst"].to_numpy()
            for vector, max_cost, candidates in zip(
                deserialise_vectors(requests["vector"]),
                max_costs,
                requests["candidates"],
            ):
                candidates = np.sort(candidates.values.to_numpy())
                costs = -np.einsum(
                    "ij,j->i", matrix[np.searchsorted(nodes, candidates)], vector
                )
                eligible = np.flatnonzero(costs <= max_cost)
                top_indices = eligible[
                    np.argsort(costs[eligible], kind="stable")[:width]
                ]
                results.append((costs[top_indices], candidates[top_indices]))
            entries = pa.StructArray.from_arrays(
                [np.concatenate(column) for column in zip(*results)], ["cost", "node"]
            )
            yield pa.record_batch(
                {
                    "query": requests["query"],
                    "found": build_list_array([len(c) for c, _ in results], entries),
                }
            )

    schema = (
        "query long, vector binary, worst double, shard long, candidates array<long>"
    )
    shard_requests_df = requests_df.select(
        "query", "vector", "worst", "candidates"
    ).mapInArrow(split_by_shard, schema)
    combined_df = vectors_df.unionByName(shard_requests_df, allowMissingColumns=True)
    # Vector rows have a null query, so they sort before the requests within each shard.
    results_df = map_groups(
        combined_df, "shard", score_shard, f"query long, found {_BEAM_TYPE}", ["query"]
    )
    return results_df.groupBy("query").agg(
        F.flatten(F.collect_list("found")).alias("found")
    )


def _init_beams(graph: NeighbourGraph, queries_df: DataFrame) -> DataFrame:
    """Seed each search with fixed pseudo-random entry points, plus the node matching the query vector, if any."""
    entry_points = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .take(_NUM_ENTRY_POINTS)
    ]
    return queries_df.join(graph.nodes, "vector", "left").select(
        "query",
        "vector",
        F.array().cast(_BEAM_TYPE).alias("beam"),
        F.array_distinct(
            F.array_compact(F.array("node", *map(F.lit, entry_points)))
        ).alias("fresh"),
    )


def _build_search_tables(graph: NeighbourGraph, scratch: ScratchSpace) -> _SearchTables:
    parallelism = graph.nodes.sparkSession.sparkContext.defaultParallelism
    num_shards = max(graph.size * graph.dimensions * 8 // _SHARD_BYTES + 1, parallelism)
    vectors_df = scratch.write(_shard_vectors(graph, num_shards), "shards")
    # Add self-loops so that entry points are scored along with their neighbours.
    links_df = with_reverse_edges(graph.edges, 2 * graph.degree).select("node", "other")
    links_df = (
        links_df.union(graph.nodes.select("node", "node"))
        .groupBy("node")
        .agg(F.collect_set("other").alias("links"))
    )
    return _SearchTables(scratch.write(links_df, "links"), vectors_df, num_shards)


def _run_beam_search(
    active_df: DataFrame, tables: _SearchTables, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Expand each beam's frontier (its ``fresh`` nodes) until all frontiers are empty."""
    iteration_dfs = []
    while not iteration_dfs or not active_df.isEmpty():
        frontier_df = active_df.select("query", F.explode("fresh").alias("node")).join(
            tables.links, "node"
        )
        neighbours_df = frontier_df.groupBy("query").agg(
            F.flatten(F.collect_list("links")).alias("reached")
        )
        requests_df = active_df.join(neighbours_df, "query").withColumns(
            {
                "candidates": F.array_except("reached", "beam.node"),
                "worst": F.coalesce(
                    F.get("beam", width - 1)["cost"], F.lit(float("inf"))
                ),
            }
        )
        merged_beam = F.slice(
            F.sort_array(F.flatten(F.array_compact(F.array("beam", "found")))), 1, width
        )
        scored_df = _score_candidates(requests_df, tables.vectors, tables.shards, width)
        beams_df = active_df.join(scored_df, "query", "left").withColumn(
            "merged", merged_beam
        )
        beams_df = beams_df.selectExpr(
            "query",
            "vector",
            "merged AS beam",
            "array_except(merged.node, beam.node) AS fresh",
        )
        iteration_dfs.append(scratch.write(beams_df, "beams"))
        active_df = iteration_dfs[-1].filter("size(fresh) > 0")
    return reduce(DataFrame.union, iteration_dfs).filter("size(fresh) = 0")


def _search_to_target_recall(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    k: int,
    width: int,
    target: RecallTarget,
    scratch: ScratchSpace,
) -> DataFrame:
    """Search with a doubling beam width until recall@k meets ``target`` or the width limit is reached."""
    tables = _build_search_tables(graph, scratch)
    beams_df = scratch.write(_init_beams(graph, queries_df), "beams")
    max_width = min(graph.size, target.max_beam_width or graph.size)
    while True:
        beams_df = _run_beam_search(beams_df, tables, width, scratch)
        recall = sampled_recall(graph, beams_df, k, target.sample_size)
        _log.info("recall is %.3f with a beam of %d", recall, width)
        if recall >= target.recall:
            break
        if width >= graph.size:
            # The beams already hold every reachable node. Fall back to an exact search seeded with all nodes.
            all_nodes_df = graph.nodes.agg(F.collect_list("node").alias("fresh"))
            beams_df = _run_beam_search(
                beams_df.drop("fresh").crossJoin(all_nodes_df), tables, width, scratch
            )
            break
        if width >= max_width:
            _log.warning(
                "recall stays at %.3f with a beam of %d; build the graph with a higher degree",
                recall,
                width,
            )
            break
        beams_df = beams_df.withColumn("fresh", F.col("beam.node"))
        width = min(2 * width, max_width)
    scratch.drop(tables.vectors, tables.links)
    return beams_df


def search_graph(
    graph: NeighbourGraph,
    queries_df: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam_width: int = 256,
    skip_own_id: bool = True,
    target: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top ``k`` by inner product.

    Scores use double precision, and ties are broken by the smaller id. Only vectors accepted by
    :func:`select_valid_vectors` are used as queries or returned, and other columns are ignored.

    The beam starts at ``beam_width`` and widens for all queries until ``target`` is met. If a beam as
    wide as the graph still misses the target, unreachable nodes are scored too. The search stops short
    of the target only at a caller-supplied ``max_beam_width``, in which case it logs a warning.
    """
    scratch = ScratchSpace(queries_df.sparkSession, "graph-search")
    valid_df = select_valid_vectors(queries_df, id_column, vector_column)
    valid_df = valid_df.select(
        F.col("id").alias("query"),
        serialise_vector(F.col("vector"), graph.dimensions).alias("vector"),
    )
    beams_df = _search_to_target_recall(
        graph, valid_df, k + 1, max(beam_width, k + 1), target, scratch
    )

    # Of the rows that share a vector, only the k + 1 smallest ids can appear in a result.
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    members_df = graph.members.withColumn("place", member_rank).filter(
        F.col("place") <= k + 1
    )
    nearest_df = beams_df.select("query", F.inline(F.slice("beam", 1, k + 1))).join(
        scratch.write(members_df, "members"), "node"
    )
    if skip_own_id:
        nearest_df = nearest_df.filter(F.col("id") != F.col("query"))
    ranked_df = nearest_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy("cost", "id"))
    )
    return ranked_df.filter(F.col("rank") <= k).selectExpr(
        "query AS query_id", "rank", "id AS vec_id", "0 - cost AS score"
    )
