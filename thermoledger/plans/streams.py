"""Run the streaming jobs to completion by replaying an archive.

Each job publishes the archived rows to a watched folder in ``deliveries`` batches, processes them
in order with the production stream, and returns the stored output. Jobs that restart midway
resume from their checkpoint, which exercises recovery. ``folder`` must be new.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.operators.history import LINKS_CHANGED, VALUE_COLUMNS
from thermoledger.operators.population_files import parse_updates as updates_in
from thermoledger.plans.defaults import TOPIC_AS_OF
from thermoledger.plans.population import read_population_files
from thermoledger.session import streaming_defaults
from thermoledger.settings import DatabaseConfig, Settings, TopicConfig
from thermoledger.sinks.history_database import HistoryDatabase, chosen_database
from thermoledger.sinks.history_table import HistoryTable
from thermoledger.sinks.population_table import PopulationTable
from thermoledger.sources.archive import (
    UPDATE_SCHEMA,
    read_broker_topic,
    read_files,
    read_history,
    read_messages,
    read_updates,
)
from thermoledger.sources.population_folder import watch_population_folder
from thermoledger.sources.replay import Replay, replay_file_name
from thermoledger.sources.topic import subscribe, watch_parquet
from thermoledger.storage import materialize, create_work_folder
from thermoledger.streaming.drift import DriftReport
from thermoledger.streaming.exports import EnrichedReadings, Quarantine, UniquePayloads
from thermoledger.streaming.history import HistoryStore, start_history_stream
from thermoledger.streaming.live_view import LiveView, LiveViewChangeFeed
from thermoledger.streaming.monitors import (
    HourlyTemperatures,
    LatestReadings,
    SilentCities,
)
from thermoledger.streaming.population import PopulationStream
from thermoledger.streaming.queries import process_deliveries, running
from thermoledger.streaming.service import WeatherService

_log = logging.getLogger(__name__)

# Replays do not need to wait between micro-batches.
_IMMEDIATE_TRIGGER = "0 seconds"


@contextmanager
def _workspace(spark: SparkSession, folder: str | None) -> Iterator[str]:
    root = folder or create_work_folder(spark, "replay")
    with streaming_defaults(spark, root):
        yield root


def _create_replay_topic(
    spark: SparkSession,
    archive: str,
    root: str,
    deliveries: int,
    name: str = TopicConfig.name,
) -> tuple[DataFrame, Replay]:
    """Return a stream subscribed to an empty folder topic, and the replay that publishes to it."""
    topic = TopicConfig("folder", f"{root}/topics", name)
    replay = Replay.of_messages(read_messages(spark, archive), topic, deliveries)
    return subscribe(spark, topic, f"{root}/subscription"), replay


def _create_population_table(
    spark: SparkSession, archive: str, root: str
) -> PopulationTable:
    table = PopulationTable(spark, f"{root}/population")
    table.upsert(read_updates(spark, archive))
    return table


def weather_service(
    spark: SparkSession,
    archive: str,
    as_of: datetime = TOPIC_AS_OF,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Run the full service with one restart, and union its three final tables, labeled by ``output``."""
    with _workspace(spark, folder) as root:
        topic = TopicConfig("folder", f"{root}/topics")
        file_replay = Replay.of_files(read_files(spark, archive), root, deliveries)
        combined_replay = zip(
            file_replay,
            Replay.of_messages(read_messages(spark, archive), topic, deliveries),
        )
        settings = Settings(
            root,
            topic,
            file_replay.watched_folder,
            history_interval=_IMMEDIATE_TRIGGER,
            as_of=as_of,
        )
        for run_deliveries in (islice(combined_replay, 1), combined_replay):
            with WeatherService(spark, settings) as service:
                for _ in run_deliveries:
                    service.drain()

    statistics = service.population.read().withColumnRenamed("city_p", "city")
    history = service.history.read().drop("timestamp")
    live = service.live_view.read().withColumnRenamed("timestamp", "day")
    return (
        statistics.withColumn("output", F.lit("statistics"))
        .unionByName(
            history.withColumn("output", F.lit("history")), allowMissingColumns=True
        )
        .unionByName(live.withColumn("output", F.lit("live")), allowMissingColumns=True)
        .select(
            *(
                "output",
                "id",
                "country",
                "city",
                "population",
                "day",
                "celsius",
                "fahrenheit",
            ),
            *("active_from", "active_to", "active_flag"),
        )
    )


def topic_subscription(
    spark: SparkSession,
    archive: str,
    topic: str = TopicConfig.name,
    as_of: datetime = TOPIC_AS_OF,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Subscribe from the latest offset, and summarize the history and live view per city.

    The messages are published after subscribing, so all of them are consumed. The row with a null
    city counts the rejected payloads.
    """
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries, topic)
        history = HistoryTable(spark, f"{root}/history")
        view = LiveView(
            f"{root}/live-view", PopulationTable(spark, f"{root}/population"), as_of
        )
        with (
            running(
                start_history_stream(
                    messages, history, f"{root}/checkpoint", _IMMEDIATE_TRIGGER
                )
            ) as history_query,
            running(view.start(messages)) as view_query,
        ):
            for _ in replay:
                history_query.processAllAvailable()
                view_query.processAllAvailable()

    history_summary = (
        history.read()
        .groupBy("city")
        .agg(
            F.count("*").alias("stored_payloads"),
            F.min("timestamp").alias("first_reading"),
            F.max("timestamp").alias("last_reading"),
        )
    )
    live_readings = view.read().selectExpr(
        "city", "timestamp AS live_day", "celsius AS live_celsius"
    )
    return history_summary.join(live_readings, "city", "left")


def population_dimension_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Stream a folder of JSON files with one restart, and return the ``statistics`` table."""
    with _workspace(spark, folder) as root:
        replay = Replay.of_files(read_files(spark, archive), root, deliveries)
        updates = watch_population_folder(spark, replay.watched_folder)
        for run_deliveries in (islice(replay, 1), replay):
            process_deliveries(
                PopulationStream(spark, root).start(updates), run_deliveries
            )
    return spark.table("statistics")


def _first_update_time(files: DataFrame) -> datetime:
    """Return the earliest modification time of a file with a readable update, or the epoch if there is none."""
    micros = (
        updates_in(files)
        .filter("readable")
        .agg(F.min(F.unix_micros("modified_at")))
        .first()[0]
    )
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)


def population_drift_stream(
    spark: SparkSession,
    archive: str,
    started_at: datetime | None = None,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Report population files that are unreadable or drift from the schema inferred at startup.

    The stream starts at ``started_at``, which defaults to the arrival time of the first update.
    """
    files = read_files(spark, archive)
    with _workspace(spark, folder) as root:
        replay = Replay.of_files(
            files, root, deliveries, started_at or _first_update_time(files)
        )
        next(replay)
        report = DriftReport(spark, root)
        process_deliveries(report.start(replay.watched_folder), replay)
    file_names = files.select("file_name", replay_file_name().alias("replayed"))
    return file_names.join(
        report.table.read().withColumnRenamed("file_name", "replayed"), "replayed"
    ).drop("replayed")


def latest_population_stream(
    spark: SparkSession, archive: str, deliveries: int = 3, folder: str | None = None
) -> DataFrame:
    """Upsert typed updates into the ``statistics`` table, querying it after each batch."""
    with _workspace(spark, folder) as root:
        replay = Replay.of_updates(read_updates(spark, archive), root, deliveries)
        updates = watch_parquet(spark, replay.watched_folder, UPDATE_SCHEMA)
        with running(PopulationStream(spark, root).start(updates)) as query:
            for delivery in replay:
                query.processAllAvailable()
                place_count = spark.sql("SELECT count(*) FROM statistics").first()[0]
                _log.info(
                    "statistics has %d places after delivery %d", place_count, delivery
                )
    return spark.table("statistics")


def history_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Stream the messages into an empty history table, and return the table."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        table = HistoryTable(spark, f"{root}/history")
        process_deliveries(
            start_history_stream(
                messages, table, f"{root}/checkpoint", _IMMEDIATE_TRIGGER
            ),
            replay,
        )
    return table.read()


class _CrashAfterWrite:
    """Store wrapper that fails the stream after a batch is written but before its checkpoint is committed."""

    def __init__(self, store: HistoryStore):
        self._store = store
        self.has_written = False

    def merge(self, messages: DataFrame) -> None:
        self._store.merge(messages)
        self.has_written = True
        raise RuntimeError("planned stop of the recovery rehearsal")


def history_stream_restart(
    spark: SparkSession, archive: str, deliveries: int = 3, folder: str | None = None
) -> DataFrame:
    """Simulate a history stream crash on a copy of the stored history, and return the recovered table.

    The stream fails after writing its first batch. More messages arrive while it is down. On
    restart, Spark reprocesses the written batch and then processes the remaining messages.
    """
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        checkpoint = f"{root}/checkpoint"
        table = HistoryTable(spark, f"{root}/history")
        table.load(read_history(spark, archive))

        failing_store = _CrashAfterWrite(table)
        try:
            process_deliveries(
                start_history_stream(
                    messages, failing_store, checkpoint, _IMMEDIATE_TRIGGER
                ),
                replay,
            )
        except StreamingQueryException:
            if not failing_store.has_written:
                raise
        next(replay, None)
        process_deliveries(
            start_history_stream(messages, table, checkpoint, _IMMEDIATE_TRIGGER),
            replay,
        )
    return table.read().drop("raw_xml")


def history_database_takeover(
    spark: SparkSession,
    archive: str,
    database: DatabaseConfig | None = None,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Adopt a database table of readings, stream the messages into it, and return each row with its ``change``.

    If the table does not exist, it is first seeded with the archived history to simulate a legacy
    service's table. Without ``database`` or ``POSTGRESQL_URL``, an embedded database is used.
    """
    archived = read_history(spark, archive)
    with chosen_database(spark, database) as target, _workspace(spark, folder) as root:
        table = HistoryDatabase(spark, target)
        if not table.exists():
            table.create_bare()
            table.load(archived)
        table.adopt()
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        process_deliveries(
            start_history_stream(
                messages, table, f"{root}/checkpoint", _IMMEDIATE_TRIGGER
            ),
            replay,
        )
        after = materialize(table.read().drop("raw_xml"), "database-rows")
    before = archived.selectExpr(
        "id",
        "true AS stored",
        "active_to AS old_active_to",
        "active_flag AS old_active_flag",
    )
    change = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.expr(LINKS_CHANGED), "updated")
        .otherwise("unchanged")
    )
    return after.join(before.hint("merge"), "id", "left").select(
        "id", change.alias("change"), *VALUE_COLUMNS
    )


def live_view_stream(
    spark: SparkSession,
    archive: str,
    as_of: datetime = TOPIC_AS_OF,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Print the live view on every refresh, and return the full final snapshot."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        view = LiveView(root, _create_population_table(spark, archive, root), as_of)
        process_deliveries(view.start(messages), replay)
    return view.read()


def live_view_restart(
    spark: SparkSession,
    archive: str,
    as_of: datetime = TOPIC_AS_OF,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Stop the live view, upsert the population files, restart the view, and return its final snapshot."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        population = _create_population_table(spark, archive, root)
        process_deliveries(
            LiveView(root, population, as_of).start(messages), islice(replay, 1)
        )

        population.upsert(read_population_files(spark, archive))
        view = LiveView(root, population, as_of)
        process_deliveries(view.start(messages), replay)
        view.catch_up()
    return view.read()


def live_view_change_feed(
    spark: SparkSession,
    archive: str,
    as_of: datetime = TOPIC_AS_OF,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Stream both readings and population updates, and return the live view rows changed by each refresh."""
    with _workspace(spark, folder) as root:
        messages, message_replay = _create_replay_topic(
            spark, archive, root, deliveries
        )
        update_replay = Replay.of_updates(
            read_updates(spark, archive), root, deliveries
        )
        updates = watch_parquet(spark, update_replay.watched_folder, UPDATE_SCHEMA)
        feed = LiveViewChangeFeed(spark, root, as_of)
        # Start after both deliveries so they land in the same refresh and the feed is deterministic.
        for _ in zip(message_replay, update_replay):
            process_deliveries(feed.start(messages, updates))
    return feed.table.read()


def latest_reading_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Return the latest reading per city, ignoring readings that were already stale on arrival."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        job = LatestReadings(spark, root)
        process_deliveries(job.start(messages), replay)
    return job.table.read()


def silent_cities_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Return the cities that have stopped reporting, each with the stale reading it would display."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        job = SilentCities(spark, root)
        process_deliveries(job.start(messages), replay)
    return job.read()


def hourly_temperature_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Return hourly aggregates per city, updated by readings that arrive up to three days late."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        job = HourlyTemperatures(spark, root)
        process_deliveries(job.start(messages), replay)
    return job.table.read()


def quarantine_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Split the topic into valid and rejected messages with one restart, and return the rejected ones."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        job = Quarantine(spark, root)
        for run_deliveries in (islice(replay, 1), replay):
            process_deliveries(job.start(messages), run_deliveries)
    return job.rejected().drop("msg_partition")


def broker_quarantine_stream(
    spark: SparkSession,
    archive: str,
    topic: str = TopicConfig.name,
    deliveries: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Quarantine a partitioned broker topic's invalid messages, and return them with partition and offset."""
    with _workspace(spark, folder) as root:
        source = TopicConfig("folder", f"{root}/topics", topic)
        replay = Replay.of_messages(
            read_broker_topic(spark, archive, topic), source, deliveries
        )
        job = Quarantine(spark, root)
        process_deliveries(
            job.start(subscribe(spark, source, f"{root}/subscription")), replay
        )
    return job.rejected()


def unique_payload_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Deduplicate and parse payloads, preserving the deduplication state across a restart."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        job = UniquePayloads(spark, root)
        for run_deliveries in (islice(replay, 1), replay):
            process_deliveries(job.start(messages), run_deliveries)
    return job.read().drop("msg_partition")


def enriched_readings_stream(
    spark: SparkSession, archive: str, deliveries: int = 2, folder: str | None = None
) -> DataFrame:
    """Enrich valid readings with country and population and append them to a folder, with one restart."""
    with _workspace(spark, folder) as root:
        messages, replay = _create_replay_topic(spark, archive, root, deliveries)
        population = _create_population_table(spark, archive, root).read()
        job = EnrichedReadings(spark, root)
        for run_deliveries in (islice(replay, 1), replay):
            process_deliveries(job.start(messages, population), run_deliveries)
    return job.read().drop("msg_partition")
