"""Weather service that runs the population, history and live view streams concurrently."""

from __future__ import annotations

import time
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermoledger.session import streaming_defaults
from thermoledger.settings import Settings
from thermoledger.sinks.history_database import HistoryDatabase
from thermoledger.sinks.history_table import HistoryTable
from thermoledger.sources.population_folder import watch_population_folder
from thermoledger.sources.topic import subscribe
from thermoledger.storage import checkpoint_root
from thermoledger.streaming.history import start_history_stream
from thermoledger.streaming.live_view import LiveView
from thermoledger.streaming.population import PopulationStream
from thermoledger.streaming.queries import running


def state_folder(spark: SparkSession, settings: Settings) -> str:
    return settings.state_folder or f"{checkpoint_root(spark)}/weather-service"


class WeatherService:
    """Context manager that starts and stops three streaming queries.

    - ``population`` publishes the ``statistics`` table from the watched folder.
    - ``history`` stores every payload from the topic with its validity interval.
    - ``live_view`` prints each city's latest temperature from the same topic.

    Checkpoints and state are stored under the state folder, so a new service using the same
    folder resumes all three queries.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self._folder = state_folder(spark, settings)
        self._queries: list[StreamingQuery] = []
        self._started = ExitStack()

        self.population = PopulationStream(spark, f"{self._folder}/population")
        self.history = (
            HistoryDatabase(spark, settings.database)
            if settings.database.url
            else HistoryTable(spark, f"{self._folder}/history/table")
        )
        self.live_view = LiveView(
            f"{self._folder}/live-view",
            self.population.table,
            settings.as_of,
            settings.recent_days,
        )

    def __enter__(self) -> WeatherService:
        spark, settings = self._spark, self._settings
        if isinstance(self.history, HistoryDatabase):
            self.history.create()
        population_updates_df = watch_population_folder(
            spark, settings.population_folder
        )
        messages_df = subscribe(spark, settings.topic, f"{self._folder}/subscription")
        history_checkpoint = f"{self._folder}/history/checkpoint"
        query_factories = (
            lambda: self.population.start(population_updates_df),
            lambda: start_history_stream(
                messages_df, self.history, history_checkpoint, settings.history_interval
            ),
            lambda: self.live_view.start(messages_df),
        )
        with ExitStack() as stack:
            stack.enter_context(streaming_defaults(spark, self._folder))
            self._queries = [
                stack.enter_context(running(start())) for start in query_factories
            ]
            self._started = stack.pop_all()
        return self

    def __exit__(self, *_) -> None:
        self._started.close()

    def drain(self) -> None:
        """Block until all three outputs reflect all available input, propagating query failures."""
        for query in self._queries:
            query.processAllAvailable()
        self.live_view.catch_up()

    def wait(self, poll_seconds: float = 1.0) -> None:
        """Block until any query terminates, and raise its exception if it failed.

        While waiting, apply population updates to the live view even if no new readings arrive.
        """
        while all(query.isActive for query in self._queries):
            self.live_view.catch_up()
            time.sleep(poll_seconds)
        for query in self._queries:
            if not query.isActive:
                query.awaitTermination()
