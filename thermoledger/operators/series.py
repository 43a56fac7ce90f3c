"""Per-city temperature time series operations. Stored validity intervals and flags are ignored."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import is_finite
from thermoledger.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    as_utc,
    micros_between,
    periods_since_epoch,
    utc_day,
)
from thermoledger.operators.timeline import max_row_per_key

_EPOCH = date(1970, 1, 1)


def _filter_timestamped(readings: DataFrame) -> DataFrame:
    return readings.filter("city IS NOT NULL AND timestamp IS NOT NULL")


def _filter_finite_temperatures(readings: DataFrame) -> DataFrame:
    return _filter_timestamped(readings).filter(is_finite("celsius"))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on ``city`` and ``timestamp``, keeping the highest finite ``celsius``."""
    return (
        _filter_finite_temperatures(readings)
        .groupBy("city", "timestamp")
        .agg(F.max("celsius").alias("celsius"))
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    """Return the reading count and the min, max, mean and last temperature per city and day."""
    return (
        _filter_finite_temperatures(readings)
        .groupBy("city", utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.min("celsius").alias("min_celsius"),
            F.max("celsius").alias("max_celsius"),
            F.avg("celsius").alias("mean_celsius"),
            F.max(F.struct("timestamp", "celsius")).celsius.alias("last_celsius"),
        )
    )


def _forward_fill(df: DataFrame, first_step: int, last_step: int) -> DataFrame:
    """Forward-fill each row over every ``step`` from its ``since`` until the city's next row.

    The input has at most one row per city and step, which bounds the window partition size.
    """
    next_start = F.lead("since", 1, last_step + 1).over(
        Window.partitionBy("city").orderBy("since")
    )
    return (
        df.withColumns(
            {"_first": F.greatest("since", F.lit(first_step)), "_last": next_start - 1}
        )
        .filter("_first <= _last")
        .withColumn("step", F.explode(F.sequence("_first", "_last")))
    )


def hourly_grid(
    readings: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Return each city's latest reading at or before every whole hour in the period."""
    first_step = math.ceil(as_utc(first_hour).timestamp() / SECONDS_PER_HOUR)
    last_step = math.floor(as_utc(last_hour).timestamp() / SECONDS_PER_HOUR)
    ceil_hour = (
        periods_since_epoch(
            F.timestamp_micros(F.unix_micros("timestamp") - 1), SECONDS_PER_HOUR
        )
        + 1
    )
    bucketed_df = (
        _filter_finite_temperatures(readings)
        .filter(
            F.col("timestamp")
            <= F.timestamp_seconds(F.lit(last_step * SECONDS_PER_HOUR))
        )
        .withColumn("since", F.greatest(ceil_hour, F.lit(first_step)))
    )
    latest_df = max_row_per_key(
        bucketed_df, ["city", "since"], ["timestamp", "celsius"]
    )
    return _forward_fill(latest_df, first_step, last_step).select(
        "city",
        F.timestamp_seconds(F.col("step") * SECONDS_PER_HOUR).alias("hour"),
        F.col("timestamp").alias("measured_at"),
        "celsius",
    )


def time_weighted_means(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the time-weighted mean temperature for each city and day in the period."""
    first_step = (first_day - _EPOCH).days
    last_step = (last_day - _EPOCH).days
    micros_per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    day_end = F.timestamp_seconds((F.col("since") + 1) * SECONDS_PER_DAY)
    day_window = Window.partitionBy("city", "since").orderBy("timestamp")
    interval_end = F.coalesce(F.lead("timestamp").over(day_window), day_end)

    # All days before the period are aggregated into one row per city; only its last value is used.
    daily_df = (
        deduplicate_readings(
            readings.filter(
                F.col("timestamp")
                < F.timestamp_seconds(F.lit((last_step + 1) * SECONDS_PER_DAY))
            )
        )
        .withColumn("since", periods_since_epoch("timestamp", SECONDS_PER_DAY))
        .withColumn("held", micros_between("timestamp", interval_end))
        .groupBy("city", F.greatest("since", F.lit(first_step - 1)).alias("since"))
        .agg(
            F.sum("held").alias("held"),
            F.sum(F.col("celsius") * (F.col("held") / micros_per_day)).alias(
                "weighted"
            ),
            F.max_by("celsius", "timestamp").alias("closing"),
        )
        .withColumn(
            "opening",
            F.lag("closing").over(Window.partitionBy("city").orderBy("since")),
        )
    )

    is_forward_filled = F.col("step") > F.col("since")
    is_first_observed_day = ~is_forward_filled & F.col("opening").isNull()
    day_fraction = F.col("held") / micros_per_day
    mean = (
        F.when(is_forward_filled, F.col("closing"))
        .when(is_first_observed_day, F.col("weighted") / day_fraction)
        .otherwise(F.col("weighted") + F.col("opening") * (1 - day_fraction))
    )
    return _forward_fill(daily_df, first_step, last_step).select(
        "city",
        F.date_from_unix_date(F.col("step").cast("int")).alias("day"),
        F.when(is_first_observed_day, F.col("held") / MICROS_PER_SECOND)
        .otherwise(float(SECONDS_PER_DAY))
        .alias("covered_seconds"),
        mean.alias("mean_celsius"),
    )


def find_gaps(readings: DataFrame, hours: float) -> DataFrame:
    """Find gaps longer than ``hours`` between a city's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's min and max
    timestamps are needed.
    """
    bucket_seconds = math.floor(hours * SECONDS_PER_HOUR)
    if bucket_seconds < 1:
        raise ValueError("a gap must be at least one second long")
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        _filter_timestamped(readings)
        .groupBy(
            "city", periods_since_epoch("timestamp", bucket_seconds).alias("slice")
        )
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
        .withColumn(
            "gap_start", F.lag("last").over(Window.partitionBy("city").orderBy("slice"))
        )
        .filter(gap_micros > round(hours * SECONDS_PER_HOUR * MICROS_PER_SECOND))
        .select(
            "city",
            "gap_start",
            "gap_end",
            (gap_micros / (SECONDS_PER_HOUR * MICROS_PER_SECOND)).alias("gap_hours"),
        )
    )


def _merge_adjacent_runs(
    intervals: DataFrame, partition_cols: list[str], can_merge: Column
) -> DataFrame:
    """Merge each interval into the previous one in its partition if ``can_merge`` and ``celsius`` is equal."""
    window = Window.partitionBy(*partition_cols).orderBy("active_from")
    continues_run = can_merge & F.col("celsius").eqNullSafe(
        F.lag("celsius").over(window)
    )
    return (
        intervals.withColumn("starts_run", ~continues_run)
        .withColumn("run", F.count_if("starts_run").over(window))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("active_to").alias("active_to"),
            F.min_by("celsius", "active_from").alias("celsius"),
            F.sum("times").alias("times"),
        )
        .withColumn(
            "active_to", F.coalesce("active_to", F.lead("active_from").over(window))
        )
    )


def collapse_unchanged_runs(readings: DataFrame) -> DataFrame:
    """Collapse each run of equal temperatures in a city into one interval (gaps and islands).

    Runs are computed within each day first. Only a day's first and last runs can cross a day
    boundary, so only those are merged in a second pass partitioned by city.
    """
    intervals = deduplicate_readings(readings).select(
        "city",
        periods_since_epoch("timestamp", SECONDS_PER_DAY).alias("day"),
        F.col("timestamp").alias("active_from"),
        F.lit(None).cast("timestamp_ltz").alias("active_to"),
        "celsius",
        F.lit(1).alias("times"),
    )
    daily_runs = _merge_adjacent_runs(intervals, ["city", "day"], F.lit(True))
    is_first_run = F.col("run") == 1
    is_boundary_run = is_first_run | F.col("active_to").isNull()
    merged_runs = _merge_adjacent_runs(
        daily_runs.filter(is_boundary_run), ["city"], is_first_run
    )

    columns = ["city", "active_from", "active_to", "celsius", "times"]
    return (
        daily_runs.filter(~is_boundary_run)
        .select(*columns)
        .unionByName(merged_runs.select(*columns))
    )
