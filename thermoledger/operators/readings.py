"""Parse raw messages into validated readings. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.functions.markup import xml_fields
from thermoledger.functions.names import normalise_place_name_sql
from thermoledger.functions.payloads import payload_id, decode_payload
from thermoledger.functions.temperatures import (
    fahrenheit_to_celsius_sql,
    celsius_to_fahrenheit_sql,
    parse_finite_number_sql,
    units_agree_sql,
)
from thermoledger.functions.times import parse_timestamp_sql

READING_COLUMNS = ("city", "timestamp", "celsius", "fahrenheit")
READING_SCHEMA = (
    "city STRING, timestamp TIMESTAMP_LTZ, celsius DOUBLE, fahrenheit DOUBLE"
)

# Maximum difference, in degrees Fahrenheit, between a reading's Celsius and Fahrenheit values.
UNIT_TOLERANCE = 1.0


def _last_number_sql(unit: str) -> str:
    position_from_end = f"int(array_position(reverse(_fields.units), '{unit}'))"
    return f"get(_numbers, size(_numbers) - {position_from_end})"


def _parsing_rules(tolerance: float) -> dict[str, str]:
    """Return the parsing and validation rules as named SQL expressions, in dependency order.

    Each expression may reference ``_fields`` and any earlier name. The rules are SQL strings so
    that :func:`parse_payloads` and the SQL function share one definition.
    """
    return {
        "_times": f"transform(_fields.times, stated -> {parse_timestamp_sql('stated')})",
        "_numbers": f"transform(_fields.numbers, stated -> {parse_finite_number_sql('stated')})",
        "_city": "try_element_at(_fields.cities, -1)",
        "_celsius": _last_number_sql("celsius"),
        "_fahrenheit": _last_number_sql("fahrenheit"),
        "_reason": f"""CASE
            WHEN _fields IS NULL THEN 'malformed'
            WHEN exists(_fields.units, unit -> unit NOT IN ('celsius', 'fahrenheit')) THEN 'bad_unit'
            WHEN exists(_numbers, parsed -> parsed IS NULL) THEN 'bad_number'
            WHEN exists(_times, parsed -> parsed IS NULL) THEN 'bad_timestamp'
            WHEN _city IS NULL OR trim(_city) = '' THEN 'missing_city'
            WHEN size(_times) = 0 THEN 'missing_timestamp'
            WHEN size(_numbers) = 0 THEN 'missing_temperature'
            WHEN NOT {units_agree_sql("_celsius", "_fahrenheit", tolerance)} THEN 'unit_mismatch'
        END""",
        "_reading": f"""IF(_reason IS NULL, named_struct(
            'city', {normalise_place_name_sql("_city")},
            'timestamp', try_element_at(_times, -1),
            'celsius', coalesce(_celsius, {fahrenheit_to_celsius_sql("_fahrenheit")}),
            'fahrenheit', coalesce(_fahrenheit, {celsius_to_fahrenheit_sql("_celsius")})
        ), NULL)""",
    }


def decode(messages: DataFrame) -> DataFrame:
    """Replace the binary ``value`` column with the decoded ``raw_xml`` and its payload ``id``."""
    decoded_df = messages.withColumn("raw_xml", decode_payload("value")).drop("value")
    return decoded_df.withColumn("id", payload_id("raw_xml"))


def extract_fields(payloads: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the unvalidated fields ``cities``, ``times``, ``numbers`` and ``units``."""
    return (
        payloads.withColumn("_fields", xml_fields("raw_xml"))
        .selectExpr("*", "_fields IS NOT NULL AS well_formed", "_fields.*")
        .drop("_fields")
    )


def parse_payloads(payloads: DataFrame, tolerance: float = UNIT_TOLERANCE) -> DataFrame:
    """Parse ``raw_xml``, adding ``reject_reason`` and the columns in ``READING_COLUMNS``.

    Valid rows have a null reason and all four reading columns set. For rejected rows, the reason
    names the first failed rule and all four are null. If an element repeats, its last occurrence
    is used. Invalid payloads never raise an exception.
    """
    df = payloads.withColumn("_fields", xml_fields("raw_xml"))
    for name, expression in _parsing_rules(tolerance).items():
        df = df.selectExpr("*", f"{expression} AS {name}")

    # Use a generator to block predicate pushdown, which would otherwise duplicate the rule
    # expressions in every downstream filter.
    result_expr = "inline(array(struct(_reason, _reading))) AS (reject_reason, reading)"
    validated_df = df.select(*payloads.columns, F.expr(result_expr))
    return validated_df.select(*payloads.columns, "reject_reason", "reading.*")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode and parse every message, adding its raw XML, id, reject reason and reading."""
    return parse_payloads(decode(messages))


def valid_readings(messages: DataFrame) -> DataFrame:
    """Return the messages that pass validation, with their raw XML, id and reading."""
    return (
        parse_messages(messages).filter("reject_reason IS NULL").drop("reject_reason")
    )


def register_parse_function(
    spark: SparkSession, name: str = "PARSE", tolerance: float = UNIT_TOLERANCE
) -> None:
    """Register the SQL function ``PARSE(text)``, which returns a reading struct, or null if invalid."""
    spark.udf.register("XML_FIELDS", xml_fields)
    body = "_reading"
    bindings = {"_fields": "XML_FIELDS(payload)", **_parsing_rules(tolerance)}
    for alias, expression in reversed(bindings.items()):
        # Bind each value with a lambda over a one-element array so it is evaluated only once.
        body = f"transform(array({expression}), {alias} -> {body})[0]"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(payload STRING) "
        f"RETURNS STRUCT<{READING_SCHEMA}> RETURN {body}"
    )
