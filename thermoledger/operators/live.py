"""The live view: each city's latest recent reading, with its country and population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import is_finite
from thermoledger.functions.times import RECENT_DAYS, recency_cutoff, utc_day
from thermoledger.operators.timeline import max_row_per_key
from thermoledger.storage import materialize

# Readings are ranked by timestamp. Temperatures break ties, so results do not depend on arrival order.
READING_RANK = ("timestamp", "celsius", "fahrenheit")
VIEW_COLUMNS = ("timestamp", "country", "city", "population", "celsius", "fahrenheit")
VIEW_SCHEMA = (
    "timestamp STRING, country STRING, city STRING, population DOUBLE, celsius DOUBLE, "
    "fahrenheit DOUBLE"
)


def is_recent(now: Column | str, days: int = RECENT_DAYS) -> Column:
    """Check whether ``timestamp`` is after midnight ``days`` days before ``now``. Future timestamps pass."""
    return F.col("timestamp") > recency_cutoff(now, days)


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Return the latest reading per city by ``READING_RANK``. Supports batch and streaming input."""
    return max_row_per_key(readings, ["city"], READING_RANK)


def with_date_text(readings: DataFrame) -> DataFrame:
    """Format ``timestamp`` as the UTC date string used in the view."""
    return readings.withColumn("timestamp", utc_day("timestamp").cast("string"))


def current_temperatures(
    readings: DataFrame, now: Column, days: int = RECENT_DAYS
) -> DataFrame:
    """Return each city's latest recent reading, formatted for the view."""
    return with_date_text(latest_per_city(readings.filter(is_recent(now, days))))


def join_population(readings: DataFrame, population: DataFrame) -> DataFrame:
    """Left join ``country`` and ``population`` on city name: one row per match, or nulls if unmatched.

    Both sides grow with the number of cities, so Spark is left to choose the join strategy by size.
    """
    places = population.select(F.col("city_p").alias("city"), "country", "population")
    return readings.join(places, "city", "left")


def view(temperatures: DataFrame, population: DataFrame) -> DataFrame:
    """Build the live view from the output of :func:`current_temperatures`."""
    return join_population(temperatures, population).select(*VIEW_COLUMNS)


def diff_views(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two views, with ``insert``, ``update`` or ``delete`` in ``change``."""

    def to_key_value(df: DataFrame, value_column: str) -> DataFrame:
        return df.select(
            F.struct("city", "country").alias("key"),
            F.struct(*VIEW_COLUMNS).alias(value_column),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        to_key_value(before, "old")
        .join(to_key_value(after, "new"), "key", "full")
        .filter(~old.eqNullSafe(new))
        .select(change_type.alias("change"), F.coalesce(new, old).alias("shown"))
        .select("change", "shown.*")
    )


def aggregate_by_country(live_view: DataFrame) -> DataFrame:
    """Aggregate a view by country. The weighted mean uses only finite, positive populations."""
    weight = F.when(
        is_finite("population") & (F.col("population") > 0), F.col("population")
    )
    warmest_first = F.struct(-F.col("celsius"), F.col("city"))
    return live_view.groupBy("country").agg(
        F.count("*").alias("cities"),
        F.sum(weight).alias("population"),
        (F.sum(weight * F.col("celsius")) / F.sum(weight)).alias("weighted_celsius"),
        F.max("celsius").alias("max_celsius"),
        F.min_by("city", warmest_first).alias("warmest_city"),
    )


def daily_view_snapshots(parsed_messages: DataFrame) -> DataFrame:
    """Return each city's end-of-day reading in the view, for every day with messages.

    Recency is evaluated at arrival time, and each city's reading is forward-filled to later days.
    """
    # Keep rejected and stale messages with a null city, so their days still get a snapshot.
    arrivals = parsed_messages.select(
        utc_day("received_at").alias("since"),
        F.when(is_recent("received_at"), F.col("city")).alias("city"),
        *READING_RANK,
    )
    daily_latest = materialize(
        max_row_per_key(arrivals, ["city", "since"], READING_RANK), "daily-latest"
    )
    snapshot_days = daily_latest.agg(F.sort_array(F.collect_set("since"))).scalar()

    city_window = Window.partitionBy("city").orderBy("since")
    start_pos = F.array_position("days", F.col("since"))
    end_pos = F.coalesce(F.array_position("days", F.col("until")), F.size("days") + 1)
    active_days = F.slice(
        "days", start_pos.cast("int"), (end_pos - start_pos).cast("int")
    )
    return (
        daily_latest.filter("city IS NOT NULL")
        .select(
            "city",
            "since",
            F.lead("since").over(city_window).alias("until"),
            F.max(F.struct(*READING_RANK)).over(city_window).alias("shown"),
        )
        .withColumn("days", snapshot_days)
        .select(F.explode(active_days).alias("day"), "city", "shown.*")
    )
