"""Forecast a city's next temperature from its most recent readings.

The previous reading is adjusted in two steps, each a least-squares fit over all cities. The first
adjusts lagged readings for daily seasonality; stations report local time, so one seasonal model
applies to all cities. The second blends in earlier lags, mainly to smooth out spikes.
"""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import is_plausible
from thermoledger.functions.times import SECONDS_PER_DAY, timestamp_or_now
from thermoledger.operators.series import deduplicate_readings
from thermoledger.operators.timeline import with_lead_lag
from thermoledger.storage import materialize

_LAGS = (1, 2, 3)

# Maximum deviation from the recent median, in degrees, treated as normal variation rather than a spike.
_ORDINARY_STEP = 3.0

# L2 regularisation shrinks the coefficients towards zero when there is little or no training data.
_RIDGE_PENALTY = 1.0


def forecast_readings(readings: DataFrame, split_time: datetime) -> DataFrame:
    """Train on the readings before ``split_time`` and predict the rest from their lagged values.

    Returns ``celsius``, ``previous_celsius`` and ``predicted_celsius`` per city and timestamp.
    """
    features_df = materialize(_with_lags(readings), "forecast-points")
    is_training = F.col("timestamp") < timestamp_or_now(split_time)

    cycle_weights = _fit_ridge(
        features_df.filter(is_training), _cycle_features(1), "celsius - celsius_1"
    )
    features_df = features_df.selectExpr(
        "*",
        *(
            f"celsius_{n} + {_weighted_sum_sql(_cycle_features(n), cycle_weights)} AS guess_{n}"
            for n in _LAGS
        ),
    )

    median_delta = "greatest(least(guess_1, guess_2), least(greatest(guess_1, guess_2), guess_3)) - guess_1"
    blend_features = [
        median_delta,
        f"greatest(-{_ORDINARY_STEP}D, least({_ORDINARY_STEP}D, {median_delta}))",
        "guess_2 - guess_1",
        "guess_3 - guess_1",
    ]
    blend_weights = _fit_ridge(
        features_df.filter(is_training), blend_features, "celsius - guess_1"
    )
    return features_df.filter(~is_training).selectExpr(
        "city",
        "timestamp",
        "celsius",
        "celsius_1 AS previous_celsius",
        f"guess_1 + {_weighted_sum_sql(blend_features, blend_weights)} AS predicted_celsius",
    )


def _with_lags(readings: DataFrame) -> DataFrame:
    """Add lag columns and drop each city's first reading. Missing lags fall back to lag 1."""
    lag_specs = {
        f"{column}_{n}": (column, -n)
        for column in ("timestamp", "celsius")
        for n in _LAGS
    }
    series = deduplicate_readings(readings.filter(is_plausible("celsius")))
    return (
        with_lead_lag(series, ["city"], "timestamp", **lag_specs)
        .filter("timestamp_1 IS NOT NULL")
        .withColumns(
            {
                name: F.coalesce(name, f"{column}_1")
                for name, (column, _) in lag_specs.items()
            }
        )
    )


def _cycle_features(lag: int) -> list[str]:
    """Return SQL expressions for the change in the daily sine and cosine terms since the given lag."""
    omega = f"{2 * math.pi / SECONDS_PER_DAY!r}D"
    return [
        f"{trig_fn}({omega} * unix_seconds(timestamp)) - {trig_fn}({omega} * unix_seconds(timestamp_{lag}))"
        for trig_fn in ("sin", "cos")
    ]


def _fit_ridge(train_df: DataFrame, features: list[str], target: str) -> list[float]:
    """Fit a ridge regression in one aggregation, collecting only the small normal-equation matrix."""
    terms = [*features, target]
    terms_df = train_df.selectExpr(*(f"{term} AS x{n}" for n, term in enumerate(terms)))
    products = (
        f"sum(x{i} * x{j})" for i in range(len(features)) for j in range(len(terms))
    )
    sums = terms_df.selectExpr(*products).first()
    matrix = np.array([value or 0.0 for value in sums]).reshape(
        len(features), len(terms)
    )
    return np.linalg.solve(
        matrix[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), matrix[:, -1]
    ).tolist()


def _weighted_sum_sql(features: list[str], weights: list[float]) -> str:
    return " + ".join(
        f"{weight!r}D * ({feature})" for feature, weight in zip(features, weights)
    )
