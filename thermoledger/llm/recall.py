"""Measures the recall of an approximate search against brute force, on a bounded sample of queries.

Only the sampled vectors are sent to the tasks. Each task scores them against its nodes batch by
batch and keeps the top k scores, so the cost is one scan of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.batches import BatchIterator
from thermoledger.llm.neighbour_graph import NeighbourGraph, deserialise_vectors


@dataclass(frozen=True)
class RecallTarget:
    """Target for a search, which doubles its beam width until ``sample_size`` queries reach this ``recall``.

    The default allows a margin for sampling error above a true recall of 0.9. Set
    ``max_beam_width`` to limit run time at the expense of recall.
    """

    recall: float = 0.92
    sample_size: int = 256
    max_beam_width: int | None = None


def _exact_kth_distances(
    nodes_df: DataFrame, query_vectors: np.ndarray, count: int
) -> dict[int, float]:
    """Map each row index of ``query_vectors`` to the negated inner product with its ``count``-th nearest node."""

    def scan_partition(batches: BatchIterator) -> BatchIterator:
        top_k = np.empty((len(query_vectors), 0))
        for batch in batches:
            distances = np.hstack(
                [top_k, -query_vectors @ deserialise_vectors(batch["vector"]).T]
            )
            top_k = np.partition(distances, min(count, distances.shape[1]) - 1, axis=1)[
                :, :count
            ]
        yield pa.record_batch(
            {
                "row": np.repeat(np.arange(len(query_vectors)), top_k.shape[1]),
                "cost": top_k.ravel(),
            }
        )

    rank = F.row_number().over(Window.partitionBy("row").orderBy("cost"))
    ranked_df = (
        nodes_df.select("vector")
        .mapInArrow(scan_partition, "row long, cost double")
        .withColumn("place", rank)
    )
    return dict(
        ranked_df.filter(F.col("place") <= count)
        .groupBy("row")
        .agg(F.max("cost"))
        .collect()
    )


def sampled_recall(
    graph: NeighbourGraph, beams_df: DataFrame, count: int, sample_size: int
) -> float:
    """Estimate recall@k, with k = ``count``, from a sample of (query, vector, beam) rows.

    A node tied with a true neighbour counts as a hit. Returns 1.0 if there are no queries or no nodes.
    """
    results_df = beams_df.select(
        "query", "vector", F.slice("beam.cost", 1, count).alias("costs")
    )
    sample = results_df.orderBy(F.xxhash64("query", F.lit("recall"))).take(sample_size)
    if not sample or not graph.size:
        return 1.0
    kth_distances = _exact_kth_distances(
        graph.nodes,
        deserialise_vectors(pa.array([result.vector for result in sample])),
        count,
    )
    hits = sum(
        np.count_nonzero(
            np.less(result.costs, kth_distances[index])
            | np.isclose(result.costs, kth_distances[index], rtol=1e-9, atol=0)
        )
        for index, result in enumerate(sample)
    )
    return hits / (len(sample) * min(count, graph.size))
