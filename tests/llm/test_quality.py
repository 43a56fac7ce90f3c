from pyspark.sql import functions as F

from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpus import (
    create_documents_df,
    preserves_input_columns,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    to_sorted_tuples,
)
from thermoledger.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)


def test_metrics_match_brute_force(spark):
    repeated_phrase = generate_text(1, 12)
    rows = [
        (1, generate_text(1, 19), "a"),
        (2, generate_text(2, 20), "a"),
        (3, f"{repeated_phrase} {generate_text(3, 56)} {repeated_phrase}", "a"),
        (4, f"{repeated_phrase} {generate_text(4, 55)} {repeated_phrase}", "a"),
        (5, "a # b\n\n \n \na # b\na # b \n<$>\na # b", "a"),
        (6, "x " * 8, "a"),
        (7, "x " * 9, "a"),
        *((10 + n, generate_text(n, 30 + 7 * n, vocabulary=2), "b") for n in range(20)),
        *make_edge_case_rows(),
    ]
    result_df = evaluate_quality(
        create_documents_df(spark, rows).withColumn("KEPT", F.lit("replaced"))
    )
    actual = to_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS, "base_failed")
    assert actual == sort_rows(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert to_sorted_tuples(
        result_df.filter("doc_id BETWEEN 1 AND 4 AND kept"), "doc_id"
    ) == [(2,), (3,)]
    assert preserves_input_columns(result_df)


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    menu = generate_text(0, 30)
    article = generate_text(99, 40)
    rows = [
        (1, f"{menu}\n{generate_text(1, 40)}\n{menu}", None),
        (2, f"{generate_text(2, 40)}\n {menu.upper()}", None),
        (3, f"{menu}\n{generate_text(3, 12)}", None),
        (4, f"{menu}\n{generate_text(4, 13)}", None),
        (4, f"{menu}\n{generate_text(4, 13)}", None),
        *(
            (5 + n, f"{menu}\n{menu}x\n{generate_text(5 + n, 200)}", "other")
            for n in range(3)
        ),
        *((10 + n, article, "copies") for n in range(5)),
    ]
    docs_df = create_documents_df(spark, rows)
    rules = QualityRules(max_line_documents=3)
    affected_df = evaluate_quality(docs_df, rules=rules).filter(
        "n_lines_removed > 0 OR NOT kept"
    )
    assert to_sorted_tuples(
        affected_df,
        "doc_id",
        "n_lines_removed",
        "n_words_removed",
        "base_failed",
        "depleted",
    ) == [
        (1, 2, 60, True, False),
        (2, 1, 30, False, False),
        (3, 1, 30, False, True),
        (4, 1, 30, False, False),
        (4, 1, 30, False, False),
    ]
    filtered_df = drop_low_quality(docs_df, rules=rules)
    assert filtered_df.columns == docs_df.columns
    expected = [
        (2, generate_text(2, 40)),
        (4, generate_text(4, 13)),
        (4, generate_text(4, 13)),
        *(row[:2] for row in rows[5:]),
    ]
    assert to_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(expected)


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    menu = generate_text(100, 30)
    quotation = generate_text(101, 30)
    rows = [
        (n, f"{menu}\n{generate_text(n, 40 if n else 5)}", "large") for n in range(11)
    ]
    rows += [
        (n, f"{quotation}\n{generate_text(n, 40)}", "large") for n in range(11, 21)
    ]
    filler_df = spark.range(100, 50_100).selectExpr(
        "id AS doc_id", "concat('page ', id) AS text", "'large' AS source"
    )
    docs_df = (
        create_documents_df(spark, rows).select(filler_df.columns).union(filler_df)
    )
    actual = to_sorted_tuples(
        evaluate_quality(docs_df).filter("doc_id < 100"),
        "doc_id",
        "n_lines_removed",
        "kept",
    )
    assert actual == sort_rows((n, int(n < 11), n > 0) for n in range(21))


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0
