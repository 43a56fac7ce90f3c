"""Per-city temperature baselines: percentiles, and sigma-clipped mean and standard deviation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import is_finite
from thermoledger.storage import materialize

# Outlier threshold in standard deviations from the mean, plus a margin for rounding error.
_CLIP_SIGMAS = 3.0
_MARGIN = 1e-6

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _valid_temperatures(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("city").isNotNull() & is_finite("celsius")).select(
        "city", "celsius"
    )


def approx_temperature_percentiles(readings: DataFrame) -> DataFrame:
    """Return the approximate 5th, 50th and 95th temperature percentiles for each city."""
    quantiles = F.percentile_approx("celsius", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        _valid_temperatures(readings)
        .groupBy("city")
        .agg(F.count("*").alias("readings"), quantiles.alias("q"))
        .selectExpr("city", "readings", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def sigma_clipped_baselines(readings: DataFrame) -> DataFrame:
    """Return each city's mean and standard deviation after sigma clipping until no outliers remain.

    Readings are pre-aggregated into value counts. Each pass then narrows the bounds of the cities
    that have not converged, so a city's readings never need to be collected in a single task.
    """
    value_counts = materialize(
        _valid_temperatures(readings)
        .groupBy("city", "celsius")
        .agg(F.count("*").alias("times")),
        "values",
    )
    unconverged = value_counts.groupBy("city").agg(
        F.sum("times").alias("total"),
        F.lit(0).alias("rounds"),
        F.min("celsius").alias("low"),
        F.max("celsius").alias("high"),
        F.max(F.struct("times", -F.abs("celsius"), "celsius"))["celsius"].alias(
            "centre"
        ),
    )
    unconverged = materialize(unconverged, "clipping-start")
    pass_results = []
    while True:
        pass_results.append(
            materialize(_clipping_pass(value_counts, unconverged), "clipping-pass")
        )
        unconverged = pass_results[-1].filter("NOT settled")
        if unconverged.isEmpty():
            converged = reduce(DataFrame.unionByName, pass_results).filter("settled")
            return converged.selectExpr(
                "city",
                "kept",
                "total - kept AS discarded",
                "rounds",
                "mean_celsius",
                "stddev_celsius",
            )


def _clipping_pass(value_counts: DataFrame, city_state: DataFrame) -> DataFrame:
    """Compute each city's statistics between ``low`` and ``high``, then tighten those bounds around the mean.

    Sums use offsets from ``centre``, one of the retained values, so a constant series has exactly zero
    variance. If the previous pass clipped the centre itself, this pass only selects a new one.
    """
    celsius = F.col("celsius")
    weight = F.col("times")
    retained_count = F.sum("times")
    offset = celsius - F.col("centre")
    mean_offset = F.sum(weight * offset) / retained_count
    stats = (
        value_counts.join(city_state, "city")
        .filter("celsius BETWEEN low AND high")
        # Grouping by a struct forces a new shuffle of the partial sums, which lets Spark split skewed join partitions.
        .groupBy(F.struct("city", "total", "rounds", "centre").alias("state"))
        .agg(
            retained_count.alias("kept"),
            (F.first("centre") + mean_offset).alias("mean_celsius"),
            F.sqrt(
                F.greatest(
                    F.sum(weight * offset * offset) / retained_count
                    - mean_offset * mean_offset,
                    F.lit(0),
                )
            ).alias("stddev_celsius"),
            F.min(celsius).alias("coldest"),
            F.max(celsius).alias("warmest"),
            F.min(F.struct(F.expr("abs(celsius - low / 2 - high / 2)"), celsius))[
                "celsius"
            ].alias("middle"),
        )
        .select("state.*", "*")
    )
    mean = F.col("mean_celsius")
    max_deviation = _CLIP_SIGMAS * F.col("stddev_celsius") + _MARGIN
    centre_in_range = F.expr("centre BETWEEN coldest AND warmest")
    has_outlier = (F.col("coldest") < mean - max_deviation) | (
        F.col("warmest") > mean + max_deviation
    )
    should_clip = centre_in_range & is_finite("stddev_celsius") & has_outlier
    return stats.select(
        *("city", "total", "kept", "mean_celsius", "stddev_celsius"),
        (F.col("rounds") + should_clip.cast("int")).alias("rounds"),
        F.greatest("coldest", F.when(should_clip, mean - max_deviation)).alias("low"),
        F.least("warmest", F.when(should_clip, mean + max_deviation)).alias("high"),
        F.when(centre_in_range, F.col("centre"))
        .otherwise(F.col("middle"))
        .alias("centre"),
        (centre_in_range & ~should_clip).alias("settled"),
    )
