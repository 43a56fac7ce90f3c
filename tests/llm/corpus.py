"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "site",
        "host",
        "line",
        "position",
        "positions",
        "removed",
        "group",
        "draw",
        "before",
        "col",
    ),
    *(
        "fingerprint",
        "root",
        "repeat",
        "start",
        "words",
        "outcome",
        "number",
        "training",
        "kind",
        "value",
        "a.b`c",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        word_id.translate(str.maketrans("0123456789", "aeioubdklm"))
        for word_id in word_ids
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, unusual characters, long texts and duplicate rows and IDs."""
    duplicate_row = (first_id + 7, generate_text(-1, 60), "odd")
    return [
        (first_id, None, None),
        (first_id + 1, "", "odd"),
        (first_id + 2, " \t\r\n\x0b\x0c ", None),
        (first_id + 3, "One", "ödd"),
        (
            first_id + 4,
            "  ÄÖ Straße 😀\u00a0x\x1cy \u2028z\x00 İ\x85 e\u0301 \u0301ΟΔΟΣ\r\n\r\nEnd ",
            "\U0001f600",
        ),
        (
            first_id + 5,
            "\n".join(generate_text(1000 + line, 40) for line in range(700)),
            "\uff5e",
        ),
        (first_id + 6, "x" * 200_000, "odd"),
        duplicate_row,
        duplicate_row,
        (first_id + 8, generate_text(-2, 50), "odd"),
        (first_id + 8, generate_text(-3, 45), "odd"),
        (None, generate_text(-4, 55), "odd"),
        (-5, "la " * 300, "odd"),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = True
) -> DataFrame:
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["own"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, preserving duplicate rows."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def preserves_input_columns(df: DataFrame) -> bool:
    return all(row[name] == "own" for row in df.take(1) for name in CONFLICTING_COLUMNS)
