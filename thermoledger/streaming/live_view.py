"""Streaming queries that maintain the live view and its change feed."""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoledger.functions.times import RECENT_DAYS, timestamp_or_now
from thermoledger.operators import live, population
from thermoledger.operators.readings import (
    READING_COLUMNS,
    READING_SCHEMA,
    valid_readings,
)
from thermoledger.operators.timeline import max_row_per_key
from thermoledger.session import overridden
from thermoledger.sinks.versioned import RankedTable, VersionedTable
from thermoledger.storage import staged
from thermoledger.streaming.queries import build_stream_writer

_PRINTED_ROWS = 20

# Readings and population updates share only the city column, so one aggregation ranks each by its own columns.
_FEED_KEYS = ("city", "is_reading", "country")
_FEED_RANK = (*live.READING_RANK, *population.UPDATE_RANK)
_FEED_STATE_SCHEMA = f"{READING_SCHEMA}, is_reading BOOLEAN, country STRING, population DOUBLE, updated_at_ts STRING"


class LiveView:
    """Maintains each city's latest recent reading, enriched with country and population.

    Each batch upserts only the cities it contains, and :meth:`read` joins all cities to the current
    version of ``population_table``. Recency is checked on arrival, so an inactive city stays in the
    view unless ``expire`` is set. ``as_of`` overrides the current time. Each refresh prints up to
    20 rows, or passes the full view to the ``show`` callback if one is provided.
    """

    def __init__(
        self,
        folder: str,
        population_table: VersionedTable,
        as_of: datetime | None = None,
        recent_days: int = RECENT_DAYS,
        expire: bool = False,
        show: Callable[[DataFrame], None] | None = None,
    ):
        spark = population_table.spark
        self.readings = RankedTable(
            spark, f"{folder}/readings", READING_SCHEMA, ["city"], live.READING_RANK
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._population = population_table
        self._recent_days = recent_days
        self._is_recent = live.is_recent(timestamp_or_now(as_of), recent_days)
        self._is_shown = self._is_recent if expire else F.lit(True)
        self._show = show
        self._shown_population: int | None = None
        self._refreshing = threading.RLock()

    def start(self, messages: DataFrame) -> StreamingQuery:
        # Event time is not a grouping key, so the watermark drops no rows and evicts no state, making
        # no-data micro-batches unnecessary. It only adds event-time metrics to the progress reports.
        readings = valid_readings(messages).withWatermark(
            "timestamp", f"{self._recent_days} days"
        )
        latest = live.latest_per_city(readings.filter(self._is_recent))
        with overridden(
            messages.sparkSession,
            {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        ):
            return (
                build_stream_writer(latest, "live_view", self._checkpoint, "update")
                .foreachBatch(self._store)
                .start()
            )

    def read(self) -> DataFrame:
        """Return the full live view."""
        return live.view(
            live.with_date_text(self.readings.read().filter(self._is_shown)),
            self._population.read(),
        )

    def catch_up(self) -> None:
        """Refresh the view if the population table has changed, without waiting for a new reading."""
        with self._refreshing:
            if (
                self.readings.current().number
                and self._shown_population != self._population.current().number
            ):
                self._refresh(self.readings.read())

    def _store(self, batch_df: DataFrame, _: int) -> None:
        with self._refreshing:
            self._refresh(self.readings.append(batch_df))

    def _refresh(self, latest_readings: DataFrame) -> None:
        self._shown_population = self._population.current().number
        if self._show:
            self._show(self.read())
            return
        # Select the cities first to avoid joining every city just to print a few rows.
        cities = self._some_cities(latest_readings)
        if len(cities) < _PRINTED_ROWS:
            cities += self._some_cities(self.readings.every_row())
        self.read().filter(F.col("city").isin(cities)).show(
            _PRINTED_ROWS, truncate=False
        )

    def _some_cities(self, readings: DataFrame) -> list[str]:
        return [row.city for row in readings.filter(self._is_shown).take(_PRINTED_ROWS)]


def _view_from_state(state: DataFrame) -> DataFrame:
    temperatures = live.with_date_text(
        state.filter("is_reading").select(*READING_COLUMNS)
    )
    return live.view(
        temperatures, state.filter("NOT is_reading").withColumnRenamed("city", "city_p")
    )


class LiveViewChangeFeed:
    """Appends the live view's changed rows to ``table`` on every refresh.

    Readings and population updates share one query, so either triggers a refresh. ``change`` is
    ``insert``, ``update`` or ``delete``; a delete is emitted when a previously unmatched city gets
    a country. Applying the feed in ``refresh`` order rebuilds the view. Only the cities present
    in a batch are compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        recent_days: int = RECENT_DAYS,
    ):
        schema = f"refresh BIGINT, change STRING, {live.VIEW_SCHEMA}"
        self.table = VersionedTable(spark, f"{folder}/table", schema)
        self._state = RankedTable(
            spark, f"{folder}/state", _FEED_STATE_SCHEMA, _FEED_KEYS, _FEED_RANK
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._is_recent = live.is_recent(timestamp_or_now(as_of), recent_days)

    def start(self, messages: DataFrame, updates: DataFrame) -> StreamingQuery:
        readings = (
            valid_readings(messages).filter(self._is_recent).select(*READING_COLUMNS)
        )
        places = population.normalise_places(updates).withColumnRenamed(
            "city_p", "city"
        )
        events = readings.unionByName(places, allowMissingColumns=True).withColumn(
            "is_reading", F.isnotnull("timestamp")
        )
        state = max_row_per_key(events, _FEED_KEYS, _FEED_RANK)
        return (
            build_stream_writer(state, "live_view_changes", self._checkpoint, "update")
            .foreachBatch(self._refresh)
            .start()
        )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, "changed-cities") as state_updates:
            # Commit the feed before the state. If the query fails between the two, the retried
            # batch finds its ID in the feed's commit metadata and writes only the state.
            if self.table.current().notes.get("refresh") != batch_id:
                previous_state = self._state.every_row().join(
                    state_updates.select("city"), "city", "left_semi"
                )
                before, after = (
                    _view_from_state(max_row_per_key(state, _FEED_KEYS, _FEED_RANK))
                    for state in (
                        previous_state,
                        previous_state.unionByName(state_updates),
                    )
                )
                changes = live.diff_views(before, after).withColumn(
                    "refresh", F.lit(batch_id).cast("bigint")
                )
                self.table.append(changes, refresh=batch_id)
            self._state.append(state_updates)
