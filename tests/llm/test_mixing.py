from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_mix_targets
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    words,
)
from thermoledger.llm.mixing import mix_sources, plan_mix

ROWS = [
    *(
        (n, generate_text(n, 20 + n % 50), "hot" if n % 2 else f"s{n % 14}")
        for n in range(900)
    ),
    (1000, generate_text(0, 3), "Tiny"),
    (1001, None, "wordless"),
    *make_edge_case_rows(),
]


def test_sources_meet_targets_using_full_epochs_first(spark):
    source_sizes = defaultdict(int)
    for _, text, source in ROWS:
        source_sizes[source] += len(words(text))
    targets = compute_mix_targets(source_sizes)
    plan_rows = plan_mix(create_documents_df(spark, ROWS), (5, 2, 1)).collect()
    assert sort_rows((row.doc_id, row.size) for row in plan_rows) == sort_rows(
        (doc_id, len(words(text))) for doc_id, text, _ in ROWS
    )
    for source, size in source_sizes.items():
        source_rows = [row for row in plan_rows if row.source == source]
        epochs = int(targets[source] // size) if size else 0
        assert all(
            row.source_size == size and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(
            row.copies in (epochs, min(epochs + 1, 3))
            and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_mix_matches_plan_regardless_of_row_order(spark):
    plan_rows = plan_mix(create_documents_df(spark, ROWS), (5, 2, 1)).collect()
    docs_df = create_documents_df(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix_sources(docs_df, (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    assert to_sorted_tuples(mixed_df, "doc_id") == sort_rows(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )


def test_sampling_is_quality_weighted_and_excludes_unlisted_sources(spark):
    docs_df = create_documents_df(
        spark, [(n, "word", "a" if n < 4000 else "b") for n in range(5000)]
    )
    quality = F.array(F.lit(4.0), F.lit(1.0), F.lit(None), F.lit(float("nan")))[
        F.col("doc_id") % 4
    ]
    plan_df = plan_mix(docs_df, {"a": 1}, quality=quality, share=0.06)
    sampled_words = dict(plan_df.groupBy(F.col("doc_id") % 4).sum("taken").collect())
    assert (
        sum(sampled_words.values()) == 300 and sampled_words[2] == sampled_words[3] == 0
    )
    assert 2.7 < sampled_words[0] / sampled_words[1] < 5
    assert plan_df.filter("source = 'b' AND taken > 0").isEmpty()


def test_empty_table(spark):
    assert plan_mix(create_documents_df(spark, []), (5, 2, 1)).count() == 0
