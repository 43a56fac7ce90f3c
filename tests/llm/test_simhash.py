import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import (
    connected_components,
    hamming_distance,
    compute_simhash,
    signed,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    to_sorted_tuples,
)
from thermoledger.llm.components import find_component_roots
from thermoledger.llm.pigeonhole import (
    allocate_thresholds,
    default_partition_count,
    group_correlated_bits,
    find_near_duplicate_pairs,
)
from thermoledger.llm.scratch import ScratchSpace
from thermoledger.llm.simhash import drop_near_duplicates, near_duplicate_groups


def test_groups_match_brute_force(spark):
    edited_words, rows = generate_text(1, 400).split(), []
    for doc_id in range(120):
        edited_words[doc_id * 3] = f"Edit{doc_id}"
        rows += [
            (500 - doc_id, " ".join(edited_words), "a"),
            (1000 + doc_id, generate_text(doc_id % 50, doc_id % 50), "b"),
        ]
    rows += [(2000, generate_text(7, 7).upper(), "c"), *make_edge_case_rows()]
    fingerprints = [compute_simhash(text) for _, text, _ in rows]
    components = connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= 4
        ],
    )

    def get_component_id(fingerprint):
        return min(
            (
                row[0]
                for row, row_fingerprint in zip(rows, fingerprints)
                if row_fingerprint in components[fingerprint] and row[0]
            ),
            default=None,
        )

    expected = sort_rows(
        (row[0], fingerprint, get_component_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    )
    docs_df = create_documents_df(spark, rows)
    assert max(map(len, components.values())) > 5
    assert (
        to_sorted_tuples(
            near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        (get_component_id(min(members)),) for members in set(components.values())
    )


@pytest.mark.parametrize("limit, partitions", [(4, None), (6, 5)])
def test_finds_all_pairs_in_dense_cluster(spark, limit, partitions):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    clustered = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(9)))
        for _ in range(700)
    }
    scattered = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(200)
    }
    fingerprints = sorted(
        map(signed, clustered | scattered | {rng.getrandbits(64) for _ in range(200)})
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints})
    ).coalesce(2)
    actual = (
        find_near_duplicate_pairs(
            fingerprints_df, limit, ScratchSpace(spark, "test"), partitions
        )
        .distinct()
        .toArrow()
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= limit
    }
    assert set(zip(*actual.to_pydict().values())) == expected


def test_probes_are_never_broadcast(spark, capsys):
    scratch = ScratchSpace(spark, "test")
    fingerprints_df = scratch.write(
        spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"), "fingerprints"
    )
    find_near_duplicate_pairs(fingerprints_df, 4, scratch).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grouping_avoids_broadcast_when_size_is_unknown(spark, monkeypatch, capsys):
    def explain_and_write(scratch, rows, purpose):
        rows.explain()
        return original_write(scratch, rows, purpose)

    original_write = ScratchSpace.write
    monkeypatch.setattr(ScratchSpace, "write", explain_and_write)
    groups_df = near_duplicate_groups(
        create_documents_df(
            spark, [(n, generate_text(n % 10, 40), "a") for n in range(20)]
        )
    )
    assert to_sorted_tuples(groups_df, "doc_id", "component_id") == sort_rows(
        (n, n % 10) for n in range(20)
    )
    plans = [
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "MapInArrow" in plan
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize(
    "operator, returned", [(near_duplicate_groups, 20), (drop_near_duplicates, 10)]
)
def test_corpus_sized_tables_are_not_broadcast(
    spark, monkeypatch, capsys, operator, returned
):
    def explain_and_write(scratch, rows, purpose):
        rows.explain()
        return original_write(scratch, rows, purpose)

    original_write = ScratchSpace.write
    monkeypatch.setattr(ScratchSpace, "write", explain_and_write)
    result_df = operator(
        create_documents_df(
            spark,
            [
                (n, generate_text(n % 10, 2000) + " end" * (n // 10), "a")
                for n in range(20)
            ],
        )
    )
    assert sorted(row["doc_id"] for row in result_df.collect()) == list(range(returned))
    result_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_selects_lowest_cost_exact_threshold_allocation():
    costs = np.pad(
        np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2),
        ((0, 0), (0, 0), (1, 0)),
    )
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row in range(50):
        assert tuple(thresholds[:, row]) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, np.add(allocation, 1)].sum(),
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64)).astype(float)
    bits[:, [30, 63]] = bits[:, [1]]
    groups = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(groups, [])) == list(range(64))
    assert any({1, 30, 63} <= set(group) for group in groups)


def test_large_corpus_uses_fewer_bit_partitions():
    assert (
        default_partition_count(10**5, 4),
        default_partition_count(10**10, 4),
    ) == (3, 2)


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(-300, 300), 600)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(1001, 1400)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(5)
    roots = dict(find_component_roots(edges_df, ScratchSpace(spark, "test")).collect())
    for members in set(
        connected_components({node for edge in edges for node in edge}, edges).values()
    ):
        assert {roots.get(node, node) for node in members} == members - roots.keys()
        assert len(members - roots.keys()) == 1


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
