"""Time-bucketed operators must match standard windows without shuffling a hot key into one partition."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.support import assert_same_rows, create_df, utc
from thermoledger.functions.times import SECONDS_PER_DAY, periods_since_epoch
from thermoledger.operators.timeline import (
    as_of_join,
    max_row_per_key,
    with_lead_lag,
    with_running_max,
)

SCHEMA = "key STRING, time TIMESTAMP, value INT"


def random_points(
    seed: int, keys=("dense",) * 6 + ("medium",) * 2 + ("sparse",)
) -> list[dict]:
    """Generate points before and after the epoch, with zero to dozens of points per time bucket."""
    rng = random.Random(seed)
    start = utc("1969-12-25")
    key_times = {
        (rng.choice(keys), start + timedelta(hours=rng.randrange(400)))
        for _ in range(260)
    }
    values = [None, *range(20)]
    return [
        {"key": key, "time": time, "value": rng.choice(values)}
        for key, time in sorted(key_times, key=str)
    ]


@pytest.mark.parametrize("offsets", [[1], [-1], [-1, -2, -3], [2, -1]])
def test_lead_lag_matches_unbucketed_window(spark, offsets):
    df = create_df(
        spark, random_points(1, ["dense"] * 6 + ["medium"] * 2 + [None]), SCHEMA
    )
    key_window = Window.partitionBy("key").orderBy("time")
    assert_same_rows(
        with_lead_lag(
            df,
            ["key"],
            "time",
            **{f"n{i}": ("value", n) for i, n in enumerate(offsets)},
        ),
        df.withColumns(
            {
                f"n{i}": F.lead("value", n).over(key_window)
                for i, n in enumerate(offsets)
            }
        ),
    )


def test_running_max_matches_unbucketed_window(spark):
    df = create_df(spark, random_points(2), SCHEMA)
    assert_same_rows(
        with_running_max(
            df,
            "key",
            "time",
            periods_since_epoch("time", SECONDS_PER_DAY),
            "value",
            "best",
        ),
        df.withColumn(
            "best", F.max("value").over(Window.partitionBy("key").orderBy("time"))
        ),
    )


def test_as_of_join_matches_brute_force_search(spark):
    null_rows = [
        {"key": None, "time": utc("1970-01-01"), "value": 1},
        {"key": "dense", "time": None, "value": 1},
    ]
    right_rows = random_points(3) + random_points(4) + null_rows
    left_rows = [
        {"key": p["key"], "at": p["time"]}
        for p in random_points(5, ["dense", "sparse", "new"]) + null_rows
    ] * 2

    def get_expected_row(left_row):
        candidates = (
            r
            for r in right_rows
            if r["time"] and all(left_row.values()) and r["key"] == left_row["key"]
        )
        latest = max(
            (r for r in candidates if r["time"] <= left_row["at"]),
            key=bf.make_sort_key("time", "value"),
            default={},
        )
        return left_row | {"time": latest.get("time"), "value": latest.get("value")}

    left_df = create_df(spark, left_rows, "key STRING, at TIMESTAMP")
    joined_df = as_of_join(
        left_df, create_df(spark, right_rows, SCHEMA), "key", "at", ["time", "value"]
    )
    assert_same_rows(joined_df, [get_expected_row(left_row) for left_row in left_rows])


def test_nulls_rank_lowest_and_nan_highest(spark):
    nan = float("nan")
    rows = [
        ("a", None, 9.0),
        ("a", 1.0, None),
        ("b", nan, 0.0),
        ("b", float("inf"), 1.0),
        (None, None, None),
    ]
    max_rows_df = max_row_per_key(
        create_df(spark, rows, "key STRING, x DOUBLE, y DOUBLE"), ["key"], ["x", "y"]
    )
    assert_same_rows(
        max_rows_df, [dict(zip(["key", "x", "y"], rows[n])) for n in (1, 2, 4)]
    )
