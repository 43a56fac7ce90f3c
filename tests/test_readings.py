"""Tests for parsing and validating readings. All payloads, including the corrupted ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, messages, payload, collect_rows, utc
from thermoledger.functions.names import normalise_place_name
from thermoledger.operators import readings

READING_TIME = utc("2024-01-29T18:00:00")


def make_temperature_payload(**values_by_unit):
    return payload(values=list(values_by_unit.items()))


ACCEPTED = {
    payload("NEW YORK", values=[("celsius", 20), ("fahrenheit", 68)]): (
        "New York",
        READING_TIME,
        20.0,
        68.0,
    ),
    make_temperature_payload(celsius=21.37): ("Oslo", READING_TIME, 21.37, 70.47),
    make_temperature_payload(fahrenheit=70): ("Oslo", READING_TIME, 21.11, 70.0),
    make_temperature_payload(celsius=-40): ("Oslo", READING_TIME, -40.0, -40.0),
    make_temperature_payload(celsius=20, fahrenheit=67): (
        "Oslo",
        READING_TIME,
        20.0,
        67.0,
    ),
    make_temperature_payload(celsius=20, fahrenheit=69): (
        "Oslo",
        READING_TIME,
        20.0,
        69.0,
    ),
    make_temperature_payload(celsius=20.123): ("Oslo", READING_TIME, 20.123, 68.22),
    make_temperature_payload(celsius=0.625): ("Oslo", READING_TIME, 0.625, 33.13),
    make_temperature_payload(celsius=-20.625): ("Oslo", READING_TIME, -20.625, -5.13),
    make_temperature_payload(celsius="\n +1e1\t"): ("Oslo", READING_TIME, 10.0, 50.0),
    make_temperature_payload(celsius=".5"): ("Oslo", READING_TIME, 0.5, 32.9),
    make_temperature_payload(celsius="005."): ("Oslo", READING_TIME, 5.0, 41.0),
    make_temperature_payload(celsius=-999): ("Oslo", READING_TIME, -999.0, -1766.2),
    make_temperature_payload(celsius="1e308"): (
        "Oslo",
        READING_TIME,
        1e308,
        float("inf"),
    ),
    payload(values=[("celsius", 1), ("celsius", 2)]): ("Oslo", READING_TIME, 2.0, 35.6),
    payload(time="2024-01-29T18:00:00.999+02:00"): ("Oslo", READING_TIME, 20.0, 68.0),
    payload(time="\n 2024-01-29T18:00:007"): ("Oslo", READING_TIME, 20.0, 68.0),
    payload(time="2024-1-2T1:0:0"): ("Oslo", utc("2024-01-02T01:00:00"), 20.0, 68.0),
    payload(time="2024-02-29T12:30:00"): (
        "Oslo",
        utc("2024-02-29T12:30:00"),
        20.0,
        68.0,
    ),
    payload(time="0001-01-02T00:00:00"): (
        "Oslo",
        utc("0001-01-02T00:00:00"),
        20.0,
        68.0,
    ),
    payload("x</city><city> new  york "): ("New York", READING_TIME, 20.0, 68.0),
    payload("a&amp;b"): ("A&b", READING_TIME, 20.0, 68.0),
    payload("\t"): ("\t", READING_TIME, 20.0, 68.0),
}
REJECTED = {
    None: "malformed",
    payload() + "junk": "malformed",
    make_temperature_payload(celsius="abc", kelvin=293): "bad_unit",
    make_temperature_payload(Celsius=20): "bad_unit",
    payload(values=[(None, 20)]): "bad_unit",
    payload(time="never", values=[("celsius", "abc"), ("celsius", 2)]): "bad_number",
    **{
        make_temperature_payload(celsius=number): "bad_number"
        for number in [
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1.5f",
            "0x1p3",
            "1,5",
            "1_0",
            ".",
            "1e",
            "٣",
            "1 2",
        ]
    },
    **{
        payload(city=None, time=time): "bad_timestamp"
        for time in [
            *(
                "",
                "yesterday",
                "2024-01-29",
                "2024-01-29 18:00:00",
                "2024-01-29T18:00",
                "24-01-29T18:00:00",
            ),
            *(
                "2024-02-30T01:00:00",
                "2024-13-01T01:00:00",
                "2024-01-29T24:00:00",
                "2024-01-29T23:59:60",
            ),
        ]
    },
    payload(
        time="x</measured_at_ts><measured_at_ts>2024-01-29T18:00:00"
    ): "bad_timestamp",
    payload(city=None, time=None): "missing_city",
    payload("oslo</city><city>  "): "missing_city",
    payload().replace("city", "CITY"): "missing_city",
    payload(time=None, values=None): "missing_timestamp",
    payload(values=None): "missing_temperature",
    payload().replace("temperature", "wind"): "missing_temperature",
    make_temperature_payload(celsius=20, fahrenheit=69.01): "unit_mismatch",
    make_temperature_payload(celsius=20, fahrenheit=66.99): "unit_mismatch",
}
TEXTS = [*ACCEPTED, *REJECTED]


@pytest.fixture(scope="module")
def parsed(spark):
    return {
        TEXTS[row["msg_offset"]]: row
        for row in collect_rows(readings.parse_messages(messages(spark, TEXTS)))
    }


def get_parse_result(row):
    return row["reject_reason"], tuple(row[name] for name in readings.READING_COLUMNS)


@pytest.mark.parametrize("text", ACCEPTED)
def test_accepts_valid_payloads(parsed, text):
    assert get_parse_result(parsed[text]) == (None, ACCEPTED[text])


@pytest.mark.parametrize("text", REJECTED)
def test_reject_reason_is_first_failed_validation_rule(parsed, text):
    assert get_parse_result(parsed[text]) == (REJECTED[text], (None,) * 4)


def test_sql_parse_function_applies_same_validation_rules(spark):
    readings.register_parse_function(spark)
    payloads_df = create_df(spark, [(text,) for text in TEXTS], "text STRING")
    rows = collect_rows(
        spark.sql("SELECT text, PARSE(text) AS reading FROM {texts}", texts=payloads_df)
    )
    assert {
        row["text"]: row["reading"] and tuple(row["reading"].values()) for row in rows
    } == {text: ACCEPTED.get(text) for text in TEXTS}
    assert payloads_df.filter("PARSE(text) IS NULL").count() == len(REJECTED)
    assert spark.sql("SELECT PARSE(NULL)").first()[0] is None


def test_unit_mismatch_tolerance_is_configurable(spark):
    payloads_df = readings.decode(
        messages(spark, [make_temperature_payload(celsius=20, fahrenheit=70)])
    )
    assert (
        readings.parse_payloads(payloads_df, tolerance=2).first().reject_reason is None
    )


def test_invalid_utf_8_is_replaced_before_hashing(spark):
    bodies = [None, b"", b"a\xb0b", b"a\xe2\x82b", "a\ufffdb".encode(), b"\xff\xfe"]
    rows = readings.decode(messages(spark, bodies)).orderBy("msg_offset").collect()
    assert [row.raw_xml for row in rows] == ["", "", *["a\ufffdb"] * 3, "\ufffd\ufffd"]
    assert rows[0].id == rows[1].id == "d41d8cd98f00b204e9800998ecf8427e"
    assert rows[2].id == rows[3].id == rows[4].id


def test_normalises_place_names(spark):
    expected_names = {
        "UNITED KINGDOM": "United Kingdom",
        "  new   york ": "New York",
        "STOKE-ON-TRENT": "Stoke-on-trent",
        "O'FALLON\tEAST": "O'fallon\teast",
        "ÅRHUS ВЕЛИКИЙ": "Århus Великий",
        "A\u00a0B": "A\u00a0b",
        "ßa ǆa": "SSa Ǆa",
        "   ": "",
        None: None,
    }
    raw_names_df = create_df(
        spark, [(raw_name,) for raw_name in expected_names], "spelling STRING"
    )
    assert (
        dict(
            raw_names_df.select("spelling", normalise_place_name("spelling")).collect()
        )
        == expected_names
    )


def test_filters_do_not_duplicate_parsing_or_validation_in_plan(spark, capsys):
    valid_df = readings.valid_readings(messages(spark, [payload()]))
    valid_df.filter(F.col("celsius") > 0).filter("city != 'x'").groupBy(
        "timestamp"
    ).count().explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("RLIKE")
        == plan.count("regexp_extract")
        == 1
    )
    assert "BatchEvalPython" not in plan
