"""Batch jobs for the live view and related views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermoledger.functions.times import timestamp_or_now
from thermoledger.operators import live
from thermoledger.operators.readings import parse_messages, valid_readings
from thermoledger.plans.defaults import HISTORY_AS_OF, TOPIC_AS_OF
from thermoledger.plans.population import latest_population
from thermoledger.sources.archive import read_history, read_messages


def latest_reading(spark: SparkSession, archive: str) -> DataFrame:
    """Return each city's latest reading with its full timestamp, regardless of age."""
    return live.latest_per_city(valid_readings(read_messages(spark, archive)))


def live_view(
    spark: SparkSession, archive: str, as_of: datetime = TOPIC_AS_OF
) -> DataFrame:
    """Return each city's latest temperature within the age limit, with its country and population."""
    readings = valid_readings(read_messages(spark, archive))
    temperatures = live.current_temperatures(readings, timestamp_or_now(as_of))
    return live.view(temperatures, latest_population(spark, archive))


def live_view_from_history(
    spark: SparkSession, archive: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Build the live view from the history table's active rows, without reading the topic."""
    active_df = read_history(spark, archive).filter("active_flag AND city IS NOT NULL")
    temperatures = live.current_temperatures(active_df, timestamp_or_now(as_of))
    return live.view(temperatures, latest_population(spark, archive))


def country_live_temperature(
    spark: SparkSession, archive: str, as_of: datetime = TOPIC_AS_OF
) -> DataFrame:
    """Aggregate the live view into each country's population-weighted temperature and warmest city."""
    return live.aggregate_by_country(live_view(spark, archive, as_of))


def live_view_replay(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct end-of-day snapshots of each city's reading in the live view."""
    return live.daily_view_snapshots(parse_messages(read_messages(spark, archive)))
