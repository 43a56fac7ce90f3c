"""Tests for sigma clipping, clustering and forecasting on synthetic series."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, create_df, collect_rows, utc
from thermoledger.operators.baselines import sigma_clipped_baselines
from thermoledger.operators.clusters import cluster_cities_by_climate
from thermoledger.operators.forecast import forecast_readings
from thermoledger.plans.climate import next_reading_forecast

SERIES_SCHEMA = "city STRING, timestamp TIMESTAMP, celsius DOUBLE"
SPLIT_TIME = utc("2024-01-10")


def values(spark, **cities):
    return create_df(
        spark,
        [(city, float(temp)) for city, temps in cities.items() for temp in temps],
        "city STRING, celsius DOUBLE",
    )


def test_sigma_clipping_removes_outliers_iteratively(spark):
    readings_df = values(
        spark,
        layered=[0, 1] * 20 + [50, 1e3, 1e5, math.nan],
        constant=[0.1] * 30,
        single=[7],
        stuck_at_times=[n / 100 for n in range(101)] + [1e15] * 2,
        nothing=[math.inf],
    )
    columns = ["city", "kept", "discarded", "rounds", "mean_celsius", "stddev_celsius"]
    expected = [
        ("layered", 40, 3, 3, 0.5, 0.5),
        ("constant", 30, 0, 0, 0.1, 0.0),
        ("single", 1, 0, 0, 7.0, 0.0),
    ]
    expected.append(("stuck_at_times", 101, 2, 1, 0.5, math.sqrt(0.085)))
    assert_same_rows(
        sigma_clipped_baselines(readings_df),
        [dict(zip(columns, row)) for row in expected],
    )


def test_long_constant_series_of_large_values_has_zero_stddev(spark):
    sensors = [
        ("a", 100_001, 999999.9),
        ("b", 1_000_000, 99999.9),
        ("c", 100_000, 9999999.9),
    ]
    readings_df = create_df(spark, sensors, "city STRING, times INT, celsius DOUBLE")
    actual = sigma_clipped_baselines(
        readings_df.selectExpr("city", "celsius", "explode(sequence(1, times))")
    ).collect()
    assert sorted(actual) == [
        (city, count, 0, 0, value, 0.0) for city, count, value in sensors
    ]


@pytest.mark.parametrize(
    ("means", "clusters"),
    [
        ([3] * 12, [0] * 12),
        ([1, 1, 1, 1, 2, 2, 9], [0, 0, 0, 0, 1, 1, 2]),
        ([0] * 30 + [10, 20, 30, 40], [0] * 30 + [1, 2, 3, 4]),
    ],
)
def test_clusters_are_non_empty_and_identical_cities_share_a_cluster(
    spark, means, clusters
):
    readings_df = values(
        spark, **{f"city{i:02}": [mean] for i, mean in enumerate(means)}
    )
    assert [
        row.cluster
        for row in cluster_cities_by_climate(readings_df).orderBy("city").collect()
    ] == clusters


def error_ratio_to_naive_forecast(rows: list[dict]) -> float:
    model_error, naive_error = (
        sum(abs(row[prediction_col] - row["celsius"]) for row in rows)
        for prediction_col in ("predicted_celsius", "previous_celsius")
    )
    return model_error / naive_error


def test_forecast_beats_naive_baseline_on_holdout_set(spark, samples):
    assert (
        error_ratio_to_naive_forecast(
            collect_rows(next_reading_forecast(spark, f"{samples}/sf0.01"))
        )
        <= 0.85
    )


def test_forecast_fits_different_climate_without_data_leakage(spark):
    rng = random.Random(3)
    series = [
        (
            city,
            utc("2024-01-01") + timedelta(hours=hour),
            8 * math.cos(hour / 24 * math.tau) + rng.gauss(mean_celsius, 0.3),
        )
        for mean_celsius, city in enumerate("abcd")
        for hour in rng.sample(range(13 * 24), 110)
    ]
    rows = collect_rows(
        forecast_readings(create_df(spark, series, SERIES_SCHEMA), SPLIT_TIME)
    )
    assert error_ratio_to_naive_forecast(rows) < 0.3

    change_point = sorted(row["timestamp"] for row in rows)[len(rows) // 2]
    perturbed_series = [
        (city, timestamp, celsius + 20 * (timestamp >= change_point))
        for city, timestamp, celsius in series
    ]
    perturbed_rows = collect_rows(
        forecast_readings(create_df(spark, perturbed_series, SERIES_SCHEMA), SPLIT_TIME)
    )
    assert_same_rows(
        *(
            [
                row | {"celsius": None}
                for row in forecast
                if row["timestamp"] <= change_point
            ]
            for forecast in (rows, perturbed_rows)
        )
    )


def test_forecast_falls_back_to_previous_value_without_training_data(spark):
    series = [("a", SPLIT_TIME, 4.0), ("a", SPLIT_TIME + timedelta(hours=5), 9.0)]
    assert [
        row.predicted_celsius
        for row in forecast_readings(
            create_df(spark, series, SERIES_SCHEMA), SPLIT_TIME
        ).collect()
    ] == [4.0]
