"""Tests for secret detection. All credentials are fake (hard-coded or from a seeded RNG) and grant no access."""

import random
import string

import pytest

from tests.llm.corpus import (
    create_documents_df,
    preserves_input_columns,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from thermoledger.llm.secrets import (
    build_features,
    find_candidates,
    mask_secrets,
    scan_secrets,
    train_secret_classifier,
)


def make_secret_cases(seed):
    """Return a random (path, prefix, value, is_secret) test case for the given seed."""
    rng = random.Random(seed)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    alphanumeric = string.ascii_letters + string.digits
    keyword = rng.choice(["password", "api_key", "TOKEN"])
    return rng.choice(
        [
            ("app/main.py", f"{keyword}=", random_string(alphanumeric, 12, 40), True),
            (None, f"{keyword}: ", random_string("0123456789abcdef", 32, 40), True),
            (
                "notes.txt",
                "",
                "AKIA" + random_string(string.ascii_uppercase + "234567", 16, 16),
                True,
            ),
            (
                "tests/login.py",
                f"{keyword}=",
                random_string(alphanumeric, 12, 40),
                False,
            ),
            (
                "app/main.py",
                "commit ",
                random_string("0123456789abcdef", 40, 40),
                False,
            ),
            (
                None,
                f"{keyword}=",
                "_".join(rng.sample(["your", "key", "here", "insert", "default"], 3)),
                False,
            ),
            ("app/main.py", f"{keyword}=", random_string("x", 10, 30), False),
            (
                "notes.txt",
                "",
                "".join(rng.sample(["Request", "Handler", "Factory", "Session"], 3)),
                False,
            ),
        ]
    )


def build_corpus(seeds):
    cases = {seed: make_secret_cases(seed) for seed in seeds}
    return [
        (n, f"é😀 {generate_text(n, 4)} {prefix}{value} {generate_text(-n, 4)}", path)
        for n, (path, prefix, value, _) in cases.items()
    ]


@pytest.fixture(scope="module")
def forest(spark):
    labels_df = spark.createDataFrame(
        [(n, make_secret_cases(n)[-1]) for n in range(800)],
        "doc_id long, is_secret boolean",
    )
    findings_df = find_candidates(
        create_documents_df(spark, build_corpus(range(820)))
    ).join(labels_df, "doc_id", "left")
    return train_secret_classifier(findings_df, max_findings=700, trees=15)


def test_held_out_accuracy_and_span_offsets(spark, forest):
    result_df = scan_secrets(
        create_documents_df(spark, build_corpus(range(1000, 1400))), forest
    )
    rows = result_df.collect()
    assert all(row.n_candidates == 1 for row in rows)
    assert (
        sum(bool(row.spans) == make_secret_cases(row.doc_id)[-1] for row in rows)
        >= 0.97 * 400
    )
    assert all(
        row.text[span.start : span.end] == make_secret_cases(row.doc_id)[2]
        for row in rows
        for span in row.spans
    )
    assert preserves_input_columns(result_df)


def test_masking_changes_only_the_secrets(spark, forest):
    row_with_secrets = (
        1,
        'a password="k3Jd9Qm2Zx7Lp0Vb" and token: 9f8c1e7b52d04a6c3e1f7a90b4d2c685.',
        None,
    )
    masked_df = mask_secrets(
        create_documents_df(
            spark, [row_with_secrets, row_with_secrets, *make_edge_case_rows()]
        ),
        forest,
    )
    expected = [(1, 'a password="[SECRET]" and token: [SECRET].')] * 2 + [
        row[:2] for row in make_edge_case_rows()
    ]
    assert to_sorted_tuples(masked_df, "doc_id", "text") == sorted(expected, key=repr)


def test_private_keys_and_url_passwords_are_candidates(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    )
    rows = [
        (
            1,
            f"see {pem_block} and db://app:s3cr3tpw99@host/x but not https://example.com/a",
            "s",
        )
    ]
    assert to_sorted_tuples(
        find_candidates(create_documents_df(spark, rows)), "value"
    ) == [(pem_block,), ("s3cr3tpw99",)]


def test_extracts_full_value_after_secret_keyword(spark):
    # Fake credentials as (prefix, value, suffix).
    cases = [
        ("password=", "P@ssw0rd!2024", ""),
        ("é😀 password=", "hunter2", ". Next"),
        ("password=", "abcdefghij@123", " next"),
        ("pwd=", "a,b;c", ", next"),
        ("token:  ", "k3Jd9Qm2Zx7L", "\nnext"),
        ("TOKEN:\t", "k3Jd9Qm2Zx7L", ""),
        (f"secret{' ' * 300}={' ' * 300}", "x", ""),
        ('{"key":1,"password": "', r"two \"words\", @ more.", '"}'),
        ("'passphrase' => '", "a b", "';"),
        ('password="', "un@closed", ""),
        ("Password=", "p@ss", ";Server=db"),
        ("note: password=", "P@ss", ""),
        ("note: pwd=", "P4ssw@rd", ""),
        ("SPRING_DATASOURCE_PASSWORD=", "p@ss", ""),
        ("Authorization: Bearer ", "abc", ""),
        ("https://x-access-token:", "p@ss", "@host/x"),
    ]
    texts = [*map("".join, cases), 'password="" and token:\nnone']
    candidates_df = find_candidates(
        create_documents_df(spark, [(n, text, "s") for n, text in enumerate(texts)])
    )
    assert all(
        texts[row.doc_id][row.start : row.end] == row.value
        for row in candidates_df.collect()
    )
    keyword_matches = to_sorted_tuples(
        candidates_df.filter(build_features()["secret_word_before"]),
        "doc_id",
        "start",
        "value",
    )
    assert set(keyword_matches) == {
        (7, 7, "1"),
        *((n, len(prefix), value) for n, (prefix, value, _) in enumerate(cases)),
    }


def test_masks_entire_secret_containing_at_sign(spark, forest):
    masked_df = mask_secrets(
        create_documents_df(
            spark, [(1, "a password=\tk3Jd9Qm2Zx7L@p0Vb b", "app/main.py")]
        ),
        forest,
    )
    assert to_sorted_tuples(masked_df, "text") == [("a password=\t[SECRET] b",)]


def test_empty_training_set_flags_all_candidates(spark):
    empty_findings_df = find_candidates(create_documents_df(spark, [])).selectExpr(
        "*", "true AS is_secret"
    )
    classifier = train_secret_classifier(empty_findings_df)
    assert scan_secrets(create_documents_df(spark, []), classifier).count() == 0
    assert all(
        len(row.spans) == 1
        for row in scan_secrets(
            create_documents_df(spark, build_corpus(range(9))), classifier
        ).collect()
    )
