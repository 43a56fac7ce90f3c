from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import find_nearest_neighbours
from thermoledger.llm.graph_search import search_graph
from thermoledger.llm.neighbour_graph import build_graph
from thermoledger.llm.recall import RecallTarget, sampled_recall


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    return df.withColumns(
        {
            name: F.lit("own")
            for name in ("id", "vector", "node", "query", "score", "rank")
        }
    )


def collect_neighbours(result_df):
    neighbours_by_query = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def test_recall_with_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix))
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    )
    graph = build_graph(embeddings_df, degree=12)
    assert (graph.members.count(), graph.size, graph.edges.count()) == (
        3000,
        2001,
        2001 * 12,
    )

    results = collect_neighbours(
        search_graph(
            graph, embeddings_df.filter("vec_id % 20 = 0"), k=10, beam_width=48
        )
    )
    assert sorted(results) == list(range(0, 3000, 20))
    hits = [
        len(
            dict(neighbours).keys()
            & dict(find_nearest_neighbours(vectors, query_id, 10))
        )
        for query_id, neighbours in results.items()
    ]
    assert np.mean(hits) >= 9
    for query_id, neighbours in results.items():
        assert len(neighbours) == 10 and neighbours == sorted(
            neighbours, key=lambda pair: (-pair[1], pair[0])
        )
        assert [score for _, score in neighbours] == pytest.approx(
            [vectors[query_id] @ vectors[vec_id] for vec_id, _ in neighbours], rel=1e-12
        )


def test_widens_beam_when_recall_is_below_target(spark, caplog):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(800, 48))))
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    )
    graph = build_graph(embeddings_df, degree=10)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")

    def measure_recall(target):
        results = collect_neighbours(
            search_graph(graph, queries_df, k=10, beam_width=16, target=target)
        )
        return (
            np.mean(
                [
                    len(
                        dict(neighbours).keys()
                        & dict(find_nearest_neighbours(vectors, query_id, 10))
                    )
                    for query_id, neighbours in results.items()
                ]
            )
            / 10
        )

    assert measure_recall(RecallTarget()) >= 0.9 and "recall stays" not in caplog.text
    assert (
        measure_recall(RecallTarget(max_beam_width=16)) < 0.9
        and "recall stays" in caplog.text
    )


def test_meets_recall_target_with_wide_beam_and_no_edges(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(4200, 4))))
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    )
    graph = build_graph(embeddings_df, degree=2, settled=1)
    edgeless_graph = replace(graph, edges=graph.edges.limit(0))
    results = collect_neighbours(
        search_graph(
            edgeless_graph, embeddings_df.filter("vec_id < 3"), k=5, beam_width=4096
        )
    )
    for query_id in range(3):
        assert dict(results[query_id]) == pytest.approx(
            dict(find_nearest_neighbours(vectors, query_id, 5))
        )


def test_sampled_recall_counts_ties_as_hits(spark):
    graph = build_graph(
        create_embeddings_df(
            spark, list(enumerate([[3.0, 0.0], [2.0, 1.0], [2.0, 2.0], [1.0, 3.0]]))
        )
    )
    unit_x, unit_y = np.eye(2, dtype="<f8")
    rows = [
        (0, unit_x.tobytes(), [(-3.0, 0), (-2.0, 2)]),
        (1, unit_y.tobytes(), [(-3.0, 3), (-1.0, 1)]),
    ]
    beams_df = spark.createDataFrame(
        rows, "query long, vector binary, beam array<struct<cost double, node long>>"
    )
    assert sampled_recall(graph, beams_df, count=2, sample_size=10) == 0.75


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [1.0, 0.0],
        -4: [1.0, 5.0],
        5: [-2.0, -0.0],
        6: [1e100, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (7, [3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    vectors = valid_vectors | {7: [3.0, 0.0]}
    graph = build_graph(embeddings_df)
    assert collect_neighbours(search_graph(graph, embeddings_df, k=20)) == {
        query_id: find_nearest_neighbours(vectors, query_id, 20) for query_id in vectors
    }
    external_query_df = create_embeddings_df(spark, [(5, [-1.0, 0.25])])
    assert collect_neighbours(
        search_graph(graph, external_query_df, k=2, skip_own_id=False)
    ) == {5: [(5, 2.0), (-4, 0.25)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert search_graph(build_graph(embeddings_df), embeddings_df, k=3).count() == 0
