"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from thermoledger.sources.archive import MESSAGE_SCHEMA


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def payload(
    city="oslo", time="2024-01-29T18:00:00", values=(("celsius", "20"),), seq=None
) -> str:
    """Build the XML payload for a synthetic reading. Pass None to omit an element or a unit."""

    def build_element(tag, text, attribute=None, value=None):
        opening_tag = tag if value is None else f'{tag} {attribute}="{value}"'
        return "" if text is None else f"<{opening_tag}>{text}</{tag}>"

    value_elements = values and "".join(
        build_element("value", number, "unit", unit) for unit, number in values
    )
    content = (
        build_element("city", city)
        + build_element("measured_at_ts", time)
        + build_element("temperature", value_elements)
    )
    return build_element("reading", content, "seq", seq)


def celsius(city: str, time: str, degrees: float) -> str:
    return payload(city, time, [("celsius", degrees)])


def make_message_rows(
    texts, first_offset=0, received_at="2024-01-30T12:00:00"
) -> list[dict]:
    return [
        {
            "msg_offset": offset,
            "msg_key": "station",
            "value": text.encode() if isinstance(text, str) else text,
            "received_at": utc(received_at),
        }
        for offset, text in enumerate(texts, first_offset)
    ]


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def messages(spark: SparkSession, texts, **options) -> DataFrame:
    return create_df(spark, make_message_rows(texts, **options), MESSAGE_SCHEMA)


def _normalise_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return {key: _normalise_to_utc(item) for key, item in value.items()}
    return value


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return [_normalise_to_utc(row) for row in rows]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _row_sort_key(row: dict) -> list:
    """Return a sort key with non-float values first, so rounding errors do not misalign the compared rows."""
    values = [row[key] for key in sorted(row)]
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values + [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
