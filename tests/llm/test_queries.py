"""Compare the predefined queries, using production settings, with brute-force results on the sample tables."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import sort_rows, to_sorted_tuples, words
from thermoledger.llm import queries


@pytest.fixture(scope="module")
def folder(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="module")
def rows(folder):
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


def check_schema_and_collect(result_df, schema):
    """Check the names and types of the leading columns, then collect them as sorted tuples."""
    fields = [tuple(field.split()) for field in schema.split(", ")]
    assert result_df.dtypes[: len(fields)] == fields
    return to_sorted_tuples(result_df, *(name for name, _ in fields))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_boilerplate_free_texts(spark, folder, rows):
    actual = to_sorted_tuples(
        queries.boilerplate_free_texts(spark, folder),
        "doc_id",
        "text",
        "n_lines_removed",
    )
    assert actual == sort_rows(brute_force.remove_boilerplate_lines(rows, 8))


def test_simhash_groups(spark, folder, rows):
    fingerprints = {
        doc_id: brute_force.compute_simhash(text) for doc_id, text, _ in rows
    }
    min_doc_ids = {}
    for doc_id in sorted(fingerprints):
        min_doc_ids.setdefault(fingerprints[doc_id], doc_id)
    components = brute_force.connected_components(
        min_doc_ids,
        (
            pair
            for pair in combinations(min_doc_ids, 2)
            if brute_force.hamming_distance(*pair) <= 4
        ),
    )
    actual = check_schema_and_collect(
        queries.simhash_groups(spark, folder),
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert actual == sort_rows(
        (
            n,
            f"{fingerprint % 2**64:016x}",
            min(map(min_doc_ids.get, components[fingerprint])),
        )
        for n, fingerprint in fingerprints.items()
    )


def test_repeated_span_removal(spark, folder, rows):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    expected = (
        (*counts, sha256_hex(" ".join(remaining_words)))
        for *counts, remaining_words in brute_force.remove_repeated_substrings(rows, 35)
    )
    assert check_schema_and_collect(
        queries.repeated_span_removal(spark, folder), schema
    ) == sort_rows(expected)


def test_language_model_scores(spark, folder, rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _, _ in rows
    }
    model = brute_force.ReferenceKatzModel(
        [text for doc_id, text, _ in rows if not held_out[doc_id]], 3, True
    )
    counts_schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    actual = check_schema_and_collect(
        queries.language_model_scores(spark, folder),
        f"{counts_schema}, base_score double, score double",
    )
    assert np.allclose(
        actual,
        sort_rows(
            (doc_id, held_out[doc_id], *model.row(text)) for doc_id, text, _ in rows
        ),
        rtol=1e-9,
        atol=0,
    )


def test_packed_pieces(spark, folder, rows, tokenizer_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{queries.TOKENIZER_NAME}")
    expected = []
    for doc_id, text, _ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, n, n * 2048, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    piece_schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    actual = check_schema_and_collect(
        queries.packed_pieces(spark, folder),
        f"{piece_schema}, sequence_id bigint, offset bigint",
    )
    assert [row[:5] for row in actual] == sort_rows(expected)

    sequence_lengths = Counter()
    for *_, length, _, sequence_id, offset in sorted(actual, key=lambda row: row[-2:]):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048 + 1


def test_nearest_embeddings(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pydict()
    vectors = {
        vec_id: np.array(embedding or [], float)
        for vec_id, embedding in zip(table["vec_id"], table["embedding"])
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector.any() and np.isfinite(vector).all()
    }
    actual = defaultdict(set)
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    for query_id, _, neighbour_id, score in check_schema_and_collect(
        queries.nearest_embeddings(spark, folder), schema
    ):
        assert score == pytest.approx(
            vectors[query_id] @ vectors[neighbour_id], rel=1e-12
        )
        actual[query_id].add(neighbour_id)
    assert {query_id: len(neighbours) for query_id, neighbours in actual.items()} == {
        vec_id: 20 for vec_id in vectors if vec_id % 20 == 0
    }
    assert (
        np.mean(
            [
                len(
                    neighbours
                    & dict(
                        brute_force.find_nearest_neighbours(vectors, vec_id, 20)
                    ).keys()
                )
                for vec_id, neighbours in actual.items()
            ]
        )
        >= 18
    )


def test_personal_data_report(spark, folder, rows):
    def build_expected_report(text):
        spans = brute_force.find_base_spans(text)
        counts_by_kind = Counter(kind for kind, _, _ in spans)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(counts_by_kind[kind] for kind in brute_force.BASE_RULES),
            sha256_hex(serialised_spans),
            serialised_spans,
        )

    counts_schema = (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    )
    actual = check_schema_and_collect(
        queries.personal_data_report(spark, folder),
        f"{counts_schema}, base_sha256 string, spans string",
    )
    assert actual == sort_rows(
        (doc_id, *build_expected_report(text)) for doc_id, text, _ in rows
    )


def test_source_mix(spark, folder, rows):
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual = check_schema_and_collect(queries.source_mix(spark, folder), schema)
    for doc_id, size, source_size, target, sampled_size in actual:
        source = source_by_doc_id[doc_id]
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        ) and sampled_size <= 3 * size
        sampled_sizes[source] += sampled_size
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row[1] for row in actual if source_by_doc_id[row[0]] == source) / 2
        )


def test_quality_filter_results(spark, folder, rows):
    metrics_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    schema = f"doc_id bigint, {metrics_schema}, base_failed boolean, kept boolean"
    actual = check_schema_and_collect(
        queries.quality_filter_results(spark, folder), schema
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text, _ in rows
    )
    outcome_counts = Counter(row[-2:] for row in actual)
    assert not outcome_counts[True, True] and outcome_counts[False, True] >= 0.99 * (
        len(actual) - outcome_counts[True, False]
    )
