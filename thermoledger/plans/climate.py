"""Temperature analytics jobs on the history table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from thermoledger.operators import baselines, clusters, forecast, series
from thermoledger.plans.defaults import (
    FIRST_DAY,
    FIRST_HOUR,
    FORECAST_SPLIT,
    LAST_DAY,
    LAST_HOUR,
)
from thermoledger.sources.archive import read_history


def daily_city_temperatures(spark: SparkSession, archive: str) -> DataFrame:
    """Return the min, max, mean and last temperature per city and day."""
    return series.daily_summary(read_history(spark, archive))


def time_weighted_daily_mean(
    spark: SparkSession,
    archive: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute time-weighted daily means, so that bursts of readings do not bias the result."""
    return series.time_weighted_means(read_history(spark, archive), first_day, last_day)


def hourly_temperature_grid(
    spark: SparkSession,
    archive: str,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
) -> DataFrame:
    """Resample to one temperature per city and hour, forward-filling the latest reading."""
    return series.hourly_grid(read_history(spark, archive), first_hour, last_hour)


def reporting_gaps(spark: SparkSession, archive: str, hours: float = 24.0) -> DataFrame:
    """Find outages, defined as gaps longer than ``hours`` between a city's consecutive readings."""
    return series.find_gaps(read_history(spark, archive), hours)


def unchanged_temperature_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Collapse consecutive readings with equal temperatures into intervals to detect stuck sensors."""
    return series.collapse_unchanged_runs(read_history(spark, archive))


def approx_temperature_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute approximate temperature percentiles for each city."""
    return baselines.approx_temperature_percentiles(read_history(spark, archive))


def clipped_city_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each city's baseline temperature and spread, sigma-clipping outliers that pass validation."""
    return baselines.sigma_clipped_baselines(read_history(spark, archive))


def city_climate_clusters(
    spark: SparkSession, archive: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster cities by climate, so that a station can be compared with similar stations."""
    return clusters.cluster_cities_by_climate(
        read_history(spark, archive), num_clusters
    )


def next_reading_forecast(
    spark: SparkSession, archive: str, split_time: datetime = FORECAST_SPLIT
) -> DataFrame:
    """Return each reading from ``split_time`` onwards with a forecast based on earlier readings."""
    return forecast.forecast_readings(read_history(spark, archive), split_time)
