"""Check each job on full archives against its SQL statement, a brute-force reference or its stated tolerance."""

from __future__ import annotations

import math
import statistics

import duckdb
import pytest

from tests import brute_force as bf
from tests.expected import column, delay, expected, get_temperatures_by_city
from tests.support import assert_same_rows, collect_rows, utc
from thermoledger.plans import climate, messages, streams
from thermoledger.plans.statements import load_statement


def test_unique_payload_stream(spark, archive):
    emitted_rows = collect_rows(streams.unique_payload_stream(spark, archive))
    messages_by_offset = {
        message["msg_offset"]: message for message in expected(archive).messages
    }
    assert sorted(column(emitted_rows, "id")) == sorted(
        set(column(messages_by_offset.values(), "id"))
    )
    assert_same_rows(
        emitted_rows,
        [
            bf.select_columns(messages_by_offset[row["msg_offset"]], *row)
            for row in emitted_rows
        ],
    )


def test_live_view_change_feed(spark, archive):
    view = {}
    change_feed = collect_rows(
        streams.live_view_change_feed(spark, archive, deliveries=3)
    )
    for row in sorted(change_feed, key=bf.make_sort_key("refresh")):
        key = (row["city"], row["country"])
        change_type = row.pop("change")
        del row["refresh"]
        previous_row = view.pop(key, None)
        assert (previous_row is None) == (change_type == "insert")
        assert (repr(previous_row) == repr(row)) == (change_type == "delete")
        if change_type != "delete":
            view[key] = row
    assert_same_rows(list(view.values()), expected(archive).live_view())


def _assert_quantiles(
    row: dict, values: list, quantiles: dict[str, float], rank_tolerance: float
):
    assert row["readings"] == len(values)
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)
    for name, quantile in quantiles.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (
            quantile + rank_tolerance
        ) * len(values)
        assert sum(value <= row[name] for value in values) >= (
            quantile - rank_tolerance
        ) * len(values)


def test_approx_temperature_quantiles(spark, archive):
    temperatures_by_city = get_temperatures_by_city(
        expected(archive).history, math.isfinite
    )
    rows = collect_rows(climate.approx_temperature_quantiles(spark, archive))
    assert sorted(column(rows, "city")) == sorted(temperatures_by_city)
    for row in rows:
        _assert_quantiles(
            row,
            temperatures_by_city[row["city"]],
            {"p05": 0.05, "p50": 0.5, "p95": 0.95},
            0.01,
        )


def test_approx_delivery_delay(spark, archive):
    messages_by_day = bf.group_by(expected(archive).valid, "day")
    rows = collect_rows(messages.approx_delivery_delay(spark, archive))
    assert len(rows) == len(messages_by_day)
    for row in rows:
        delays = [delay(message) for message in messages_by_day[row["day"],]]
        _assert_quantiles(row, delays, {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.002)


def test_approx_daily_distinct(spark, archive):
    messages_by_day = bf.group_by(expected(archive).messages, "day")
    rows = collect_rows(messages.approx_daily_distinct(spark, archive))
    assert len(rows) == len(messages_by_day)
    for row in rows:
        daily_messages = messages_by_day[row["day"],]
        assert row["messages"] == len(daily_messages)
        assert row["payloads"] == pytest.approx(
            len(set(column(daily_messages, "id"))), rel=0.05, abs=2
        )
        assert row["cities"] == pytest.approx(
            len(set(column(daily_messages, "city")) - {None}), rel=0.05, abs=2
        )


def _compute_centroids_and_cost(
    points: list[tuple], labels: list[int]
) -> tuple[dict, float]:
    clusters = {
        label: [p for p, point_label in zip(points, labels) if point_label == label]
        for label in sorted(set(labels))
    }
    centroids = {
        label: tuple(map(statistics.fmean, zip(*members)))
        for label, members in clusters.items()
    }
    return centroids, sum(
        math.dist(p, centroids[label]) ** 2 for p, label in zip(points, labels)
    )


def test_city_climate_clusters(spark, archive):
    temperatures_by_city = get_temperatures_by_city(
        expected(archive).history, lambda degrees: -90 <= degrees <= 60
    )
    rows = sorted(
        collect_rows(climate.city_climate_clusters(spark, archive)),
        key=bf.make_sort_key("mean_celsius", "city"),
    )
    assert_same_rows(
        [
            bf.select_columns(row, "city", "mean_celsius", "stddev_celsius")
            for row in rows
        ],
        [
            {
                "city": city,
                "mean_celsius": statistics.fmean(temperatures),
                "stddev_celsius": statistics.pstdev(temperatures),
            }
            for city, temperatures in temperatures_by_city.items()
        ],
    )

    points = [(row["mean_celsius"], row["stddev_celsius"]) for row in rows]
    centroids, cost = _compute_centroids_and_cost(points, column(rows, "cluster"))
    _, baseline_cost = _compute_centroids_and_cost(
        points, [5 * n // len(points) for n in range(len(points))]
    )
    nearest_labels = [
        min(centroids, key=lambda label: math.dist(point, centroids[label]))
        for point in points
    ]
    assert list(centroids) == list(range(min(5, len(set(points)))))
    assert list(centroids.values()) == sorted(centroids.values())
    assert cost <= baseline_cost + 1e-9
    assert sum(
        label == row["cluster"] for label, row in zip(nearest_labels, rows)
    ) >= 0.99 * len(rows)


def test_next_reading_forecast(spark, archive):
    valid_rows = [
        row
        for row in expected(archive).history
        if None not in (row["city"], row["timestamp"], row["celsius"])
        and -90 <= row["celsius"] <= 60
    ]
    points = [
        max(tied_rows, key=bf.make_sort_key("celsius"))
        for tied_rows in bf.group_by(valid_rows, "city", "timestamp").values()
    ]
    points.sort(key=bf.make_sort_key("city", "timestamp"))
    expected_rows = [
        bf.select_columns(point, "city", "timestamp", "celsius")
        | {"previous_celsius": previous_point["celsius"]}
        for previous_point, point in zip(points, points[1:])
        if previous_point["city"] == point["city"]
        and point["timestamp"] >= utc("2024-01-10")
    ]
    rows = collect_rows(climate.next_reading_forecast(spark, archive))
    assert all(math.isfinite(row.pop("predicted_celsius")) for row in rows)
    assert_same_rows(rows, expected_rows)
