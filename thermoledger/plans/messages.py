"""Jobs that parse the topic's messages and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoledger.operators import quality, readings
from thermoledger.sources.archive import read_history, read_messages


def decode_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Decode each payload to text and add its id. Exact duplicates share the same id."""
    return readings.decode(read_messages(spark, archive)).select(
        "msg_offset", "raw_xml", "id"
    )


def extract_xml_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the raw city, time, number and unit strings from each message, without validation."""
    fields_df = readings.extract_fields(readings.decode(read_messages(spark, archive)))
    return fields_df.select(
        "msg_offset", "well_formed", "cities", "times", "numbers", "units"
    )


def validate_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first validation rule that each message fails, or null if it is valid."""
    return readings.parse_messages(read_messages(spark, archive)).select(
        "msg_offset", "reject_reason"
    )


def parse_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Return each message's city, timestamp and temperature in both units, or nulls if rejected."""
    parsed_df = readings.parse_messages(read_messages(spark, archive))
    return parsed_df.select("msg_offset", *readings.READING_COLUMNS)


def sql_parse_function(spark: SparkSession, archive: str) -> DataFrame:
    """Register the SQL function ``PARSE`` and apply it to every payload."""
    readings.register_parse_function(spark)
    return spark.sql(
        "SELECT msg_offset, PARSE(raw_xml) AS reading FROM {payloads}",
        payloads=readings.decode(read_messages(spark, archive)),
    )


def payload_element_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the XML element paths that stations send to detect schema drift and unparsed fields."""
    return quality.profile_element_paths(read_messages(spark, archive))


def reject_report(spark: SparkSession, archive: str) -> DataFrame:
    """Count accepted and rejected messages per day, broken down by reject reason."""
    return quality.daily_validation_summary(read_messages(spark, archive))


def station_quality_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report invalid and duplicate messages per sender to identify stations that need follow-up."""
    return quality.sender_quality(read_messages(spark, archive))


def repeated_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Find resent or already stored payloads, which would create duplicate ids in the history table."""
    return quality.find_duplicate_payloads(
        read_messages(spark, archive), read_history(spark, archive)
    )


def conflicting_readings(spark: SparkSession, archive: str) -> DataFrame:
    """Find the timestamps at which a city's readings conflict and only the tie-breaker selects one."""
    return quality.find_conflicting_readings(read_messages(spark, archive))


def late_arrival_report(spark: SparkSession, archive: str) -> DataFrame:
    """Count the readings per city that arrive out of order, too stale to display, or future-dated."""
    return quality.summarise_late_arrivals(read_messages(spark, archive))


def approx_daily_distinct(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate distinct payloads and cities per day, for sizing the history table and live view state."""
    return quality.estimated_daily_volume(read_messages(spark, archive))


def approx_delivery_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate delivery delay percentiles per day, for evaluating the live view's age limit."""
    return quality.estimated_daily_delays(read_messages(spark, archive))
