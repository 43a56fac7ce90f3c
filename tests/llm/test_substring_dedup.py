import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpus import (
    create_documents_df,
    preserves_input_columns,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    words,
)
from thermoledger.llm import substring_dedup
from thermoledger.llm.automaton import SuffixAutomaton
from thermoledger.llm.substring_dedup import remove_repeated_spans


def collect_dedup_results(result_df):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_match_brute_force(passages, query):
    def count_occurrences(substring):
        return sum(
            copies * text.startswith(substring, offset)
            for text, copies in passages
            for offset in range(len(text))
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(query[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(SuffixAutomaton.of(passages).matching_statistics(query)) == expected


@pytest.mark.parametrize("broadcast_words", [10**6, 1500, 0])
def test_matches_brute_force_across_broadcast_limits(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(substring_dedup, "_STREAMED_WORDS_PER_TASK", 1000)
    passage = generate_text(500, 60)
    line = generate_text(501, 20)
    rows = [
        *(
            (
                n,
                f"{generate_text(n, n % 9)} {passage}\n{generate_text(100 + n, 40)}",
                "crowd",
            )
            for n in range(60)
        ),
        *(
            (
                100 + n,
                f"{generate_text(200 + n // 2, 25)} {line} {generate_text(300 + n, 30)}",
                "line",
            )
            for n in range(50)
        ),
        *(
            (
                200 + n,
                f"{generate_text(400 + n, 9)} {generate_text(502, 35)} {generate_text(410 + n, 9)}",
                "exact",
            )
            for n in range(2)
        ),
        *(
            (
                210 + n,
                f"{generate_text(420 + n, 9)} {generate_text(503, 34)} {generate_text(430 + n, 9)}",
                "short",
            )
            for n in range(2)
        ),
        *((300 + n, generate_text(504, 80), "copies") for n in range(40)),
        (400, f"{generate_text(505, 40)} between {generate_text(505, 40)}", "itself"),
        (401, generate_text(502, 35).upper(), "case"),
        (402, "no " * 35, "once"),
        (403, "so " * 36, "overlapping"),
        *make_edge_case_rows(),
    ]
    result_df = remove_repeated_spans(
        create_documents_df(spark, rows),
        shard_words=500,
        broadcast_words=broadcast_words,
    )
    assert collect_dedup_results(result_df) == sort_rows(
        remove_repeated_substrings(rows, 35)
    )


def test_frequent_duplicates_with_small_vocabulary(spark):
    rows = [(n, generate_text(n, 150, vocabulary=3), "a") for n in range(40)]
    assert collect_dedup_results(
        remove_repeated_spans(create_documents_df(spark, rows), 9, 2000, 5000)
    ) == sort_rows(remove_repeated_substrings(rows, 9))


def test_reports_spans_and_preserves_whitespace_and_input_columns(spark):
    rows = [
        (1, "keep\tthis\na b c\n\nand  this", "s"),
        (2, "a b\nc", "s"),
        (3, " untouched ", "s"),
        (4, None, "s"),
    ]
    result_df = remove_repeated_spans(create_documents_df(spark, rows), min_words=3)
    assert to_sorted_tuples(result_df, "doc_id", "text", "spans") == [
        (1, "keep\tthis\nand  this", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, " untouched ", []),
        (4, None, []),
    ]
    assert preserves_input_columns(result_df)


def test_empty_table(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).count() == 0
