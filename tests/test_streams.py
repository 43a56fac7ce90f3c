"""Streaming tests covering multiple micro-batches, restarts and failures. All input is synthetic."""

from __future__ import annotations

import json
import os
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as bf
from tests.awkward_archive import write_table
from tests.support import (
    assert_same_rows,
    celsius,
    create_df,
    make_message_rows,
    collect_rows,
    utc,
)
from thermoledger.operators.readings import decode, register_parse_function
from thermoledger.session import overridden, streaming_defaults
from thermoledger.settings import DatabaseConfig, Settings, TopicConfig
from thermoledger.sinks.population_table import PopulationTable
from thermoledger.sources.archive import FILE_SCHEMA, UPDATE_SCHEMA
from thermoledger.sources.population_folder import (
    read_existing_files,
    watch_population_folder,
)
from thermoledger.sources.replay import Replay
from thermoledger.sources.topic import from_kafka, kafka_options, subscribe
from thermoledger.storage import Folder
from thermoledger.streaming.drift import DriftReport
from thermoledger.streaming.exports import Quarantine, UniquePayloads
from thermoledger.streaming.live_view import LiveView, LiveViewChangeFeed
from thermoledger.streaming.monitors import (
    HourlyTemperatures,
    LatestReadings,
    SilentCities,
)
from thermoledger.streaming.population import PopulationStream
from thermoledger.streaming.queries import (
    process_deliveries,
    running,
    build_stream_writer,
)
from thermoledger.streaming.service import WeatherService

AS_OF = utc("2024-01-30T15:00:00")


class StreamHarness:
    """Provide a folder-backed topic and a population folder for publishing test data."""

    def __init__(self, spark, root):
        self._spark = spark
        self._root = root
        self._published = 0
        self.state = str(root / "state")
        self.topic = TopicConfig("folder", str(root))
        self.population_folder = root / "population"
        self.population_folder.mkdir()
        (root / self.topic.name).mkdir()

    def publish(self, *payloads, **options):
        write_table(
            self._root / "draft",
            "station_messages",
            make_message_rows(payloads, self._published, **options),
        )
        self._published += len(payloads)
        (self._root / "draft").rename(
            self._root / self.topic.name / f"{self._published}.parquet"
        )

    def drop_file(self, *updates, body=None):
        records = [
            dict(zip(["city", "country", "population_M", "updated_at_ts"], row))
            for row in updates
        ]
        (self._root / "draft").write_text(
            body or json.dumps(records if records[1:] else records[0], indent=2)
        )
        self._published += 1
        (self._root / "draft").rename(
            self.population_folder / f"{self._published}.json"
        )

    def messages(self, topic=None):
        return subscribe(self._spark, topic or self.topic, f"{self.state}/subscription")

    def updates(self):
        return watch_population_folder(self._spark, str(self.population_folder))

    def settings(self, **overrides):
        folder = str(self.population_folder)
        return Settings(
            self.state,
            self.topic,
            folder,
            history_interval="0 seconds",
            as_of=AS_OF,
            **overrides,
        )

    def drained(self, stream_df) -> list[dict]:
        rows = []
        writer = build_stream_writer(stream_df, "drained", f"{self.state}/drained")
        process_deliveries(
            writer.foreachBatch(
                lambda batch_df, _: rows.extend(collect_rows(batch_df))
            ).start()
        )
        return rows


@pytest.fixture
def world(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_statistics_tracks_population_files_across_restarts(spark, world):
    def collect_statistics():
        return sorted(
            spark.sql("SELECT country, city_p, population FROM statistics").collect()
        )

    world.drop_file(
        ("COPENHAGEN", "DENMARK", 5.8, "2020-08-02T18:00:00"),
        ("LONDON", "UNITED KINGDOM", 66.5, "2020-08-02T18:00:00"),
        ("COPENHAGEN", "DENMARK", 5.7, "2020-08-03T18:00:00"),
    )
    with running(PopulationStream(spark, world.state).start(world.updates())) as query:
        query.processAllAvailable()
        assert collect_statistics() == [
            ("Denmark", "Copenhagen", 5.7),
            ("United Kingdom", "London", 66.5),
        ]
        world.drop_file(body='{"city": "cut o')
        world.drop_file(("COPENHAGEN", "DENMARK", 5.5, "2020-08-04T18:00:00"))
        query.processAllAvailable()
        assert collect_statistics() == [
            ("Denmark", "Copenhagen", 5.5),
            ("United Kingdom", "London", 66.5),
        ]

    world.drop_file(("london", "united kingdom", 66.4, "2020-08-05T18:00:00"))
    world.drop_file(("LONDON", "UNITED KINGDOM", 66.7, "2020-08-04T18:00:00"))
    process_deliveries(PopulationStream(spark, world.state).start(world.updates()))
    assert collect_statistics() == [
        ("Denmark", "Copenhagen", 5.5),
        ("United Kingdom", "London", 66.4),
    ]


def test_live_view_keeps_latest_recent_reading(spark, world, capsys):
    long_name = "Llanfair" * 6
    population = PopulationTable(spark, f"{world.state}/population")
    view = LiveView(world.state, population, AS_OF)
    with running(view.start(world.messages())) as query:
        world.publish(
            celsius("copenhagen", "2024-01-30T09:00:00", 5),
            celsius("london", "2024-01-27T00:00:01", 0),
            celsius("paris", "2024-01-27T00:00:00", 15),
            celsius(long_name, "2024-02-05T00:00:00", -5),
        )
        query.processAllAvailable()
        assert query.lastProgress.eventTime["max"].startswith("2024-02-05")
        population.upsert(
            create_df(
                spark,
                [("LONDON", c, 1.0, "2024") for c in ("canada", "england")],
                UPDATE_SCHEMA,
            )
        )
        world.publish(celsius("copenhagen", "2024-01-29T09:00:00", 10), "junk")
        query.processAllAvailable()

    assert set(view.read().collect()) == {
        ("2024-01-30", None, "Copenhagen", None, 5.0, 41.0),
        ("2024-01-27", "Canada", "London", 1.0, 0.0, 32.0),
        ("2024-01-27", "England", "London", 1.0, 0.0, 32.0),
        ("2024-02-05", None, long_name.capitalize(), None, -5.0, 23.0),
    }
    assert capsys.readouterr().out.count(long_name.capitalize()) == 2


@pytest.mark.parametrize(
    ("expire", "cities"), [(False, ["Active", "Silent"]), (True, ["Active"])]
)
def test_live_view_retains_silent_city_unless_expiry_is_enabled(
    spark, world, expire, cities
):
    population = PopulationTable(spark, f"{world.state}/population")
    messages_df = world.messages()
    for city, now in [
        ("silent", "2024-01-10T00:00:00"),
        ("active", "2024-01-20T00:00:00"),
    ]:
        world.publish(celsius(city, now, 1))
        view = LiveView(world.state, population, utc(now), expire=expire)
        process_deliveries(view.start(messages_df))
    assert sorted(row.city for row in view.read().collect()) == cities


def test_live_view_uses_current_time_without_as_of(spark, world):
    view = LiveView(world.state, PopulationTable(spark, f"{world.state}/population"))
    messages_df = world.messages()
    for city, age_days in [("fresh", 1), ("stale", 5)]:
        world.publish(
            celsius(city, (datetime.now(UTC) - timedelta(age_days)).isoformat(), 1)
        )
    process_deliveries(view.start(messages_df))
    assert [row.city for row in view.read().collect()] == ["Fresh"]


@pytest.mark.parametrize(("start", "offsets"), [("latest", [1]), ("earliest", [0, 1])])
def test_starting_offsets_apply_only_to_first_run(world, start, offsets):
    topic = TopicConfig("folder", world.topic.address, start=start)
    world.publish("before")
    messages_df = world.messages(topic)
    world.publish("after")
    assert sorted(row["msg_offset"] for row in world.drained(messages_df)) == offsets
    world.publish("during the stop")
    assert [row["msg_offset"] for row in world.drained(world.messages(topic))] == [2]


def test_source_options_limit_batch_size(world):
    env = {"TOPIC_OPTIONS": '{"maxFilesPerTrigger": "1"}'}
    messages_df = world.messages(world.settings().with_environment(env).topic)
    world.publish("a")
    world.publish("b")
    sizes = []
    process_deliveries(
        build_stream_writer(messages_df, "sizes", world.state)
        .foreachBatch(lambda df, _: sizes.append(df.count()))
        .start()
    )
    assert sizes == [1, 1]


def test_kafka_default_options_and_record_conversion(spark):
    assert kafka_options(TopicConfig()) == {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "temperatures",
        "startingOffsets": "latest",
    }
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    kafka_df = create_df(
        spark,
        [(b"station", b"<r/>", "temperatures", 3, 7, utc("2024-01-30T12:00:00"))],
        schema,
    )
    assert collect_rows(from_kafka(kafka_df)) == [
        make_message_rows(["<r/>"], first_offset=7)[0] | {"msg_partition": 3}
    ]


def test_parse_sql_function_supports_streaming(spark, world):
    register_parse_function(spark)
    cities_df = spark.sql(
        "SELECT PARSE(raw_xml).city AS city FROM {topic}",
        topic=decode(world.messages()),
    )
    world.publish(celsius("oslo", "2024-01-29T09:00:00", 1), None)
    assert_same_rows(world.drained(cities_df), [{"city": "Oslo"}, {"city": None}])


def test_quarantine_routes_each_message_to_exactly_one_output(spark, world):
    job = Quarantine(spark, world.state)
    messages_df = world.messages()
    for batch in (["junk", celsius("a", "2024-01-29T09:00:00", 1)], [None, "junk"]):
        world.publish(*batch)
        process_deliveries(job.start(messages_df))
    assert sorted(row.msg_offset for row in job.rejected().collect()) == [0, 2, 3]
    assert collect_rows(
        job.clean().filter("msg_partition = 0").drop("msg_partition")
    ) == [
        {
            "msg_offset": 1,
            "city": "A",
            "timestamp": utc("2024-01-29T09:00:00"),
            "celsius": 1.0,
            "fahrenheit": 33.8,
        }
    ]


def test_deduplicates_payloads_regardless_of_lateness(spark, world):
    job = UniquePayloads(spark, world.state)
    with running(job.start(world.messages())) as query:
        for payload, day in [("a", "01"), ("a", "03"), ("b", "20"), ("a", "21")]:
            world.publish(payload, received_at=f"2024-01-{day}")
            query.processAllAvailable()
    assert sorted(row.msg_offset for row in job.read().collect()) == [0, 2]


def test_silent_city_is_flagged_after_timeout_and_cleared_by_new_message(spark, world):
    old_reading = celsius("a", "2024-01-01T00:00:00", 1)
    steps = [
        (old_reading, "2024-01-01T00:00:00", 0),
        ("junk", "2024-01-04T00:00:00", 0),
        ("junk", "2024-01-04T00:00:00.000001", 1),
        (old_reading, "2024-01-03T00:00:00", 0),
    ]
    with running(SilentCities(spark, world.state).start(world.messages())) as query:
        for payload, received_at, expected_count in steps:
            world.publish(payload, received_at=received_at)
            query.processAllAvailable()
            assert spark.table("silent_cities").count() == expected_count


def test_late_reading_updates_hourly_aggregate_despite_clock_skew(spark, world):
    job = HourlyTemperatures(spark, world.state)
    first_reading = celsius("a", "2024-01-29T09:00:00", 1)
    with running(job.start(world.messages())) as query:
        world.publish(first_reading, celsius("b", "2025-01-01T00:00:00", 0))
        query.processAllAvailable()
        world.publish(first_reading, celsius("a", "2024-01-29T09:59:59", 3))
        query.processAllAvailable()
    assert job.table.read().filter("city = 'A'").drop("city", "hour").collect() == [
        (2, 1.0, 3.0, 2.0)
    ]


def test_change_feed_has_no_duplicates_after_failure_between_commits(
    spark, world, monkeypatch
):
    def start_change_feed():
        return LiveViewChangeFeed(spark, world.state, AS_OF).start(
            messages_df, world.updates()
        )

    messages_df = world.messages()
    world.publish(
        celsius("a", "2024-01-29T09:00:00", 1), celsius("b", "2024-01-29T09:00:00", 1)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            "thermoledger.sinks.versioned.RankedTable.append", lambda *_: 1 / 0
        )
        process_deliveries(start_change_feed())
    world.drop_file(("A", "land", 2.0, "2024"))
    process_deliveries(start_change_feed())

    feed_df = LiveViewChangeFeed(spark, world.state).table.read()
    assert sorted(feed_df.select("refresh", "change", "city", "country").collect()) == [
        (0, "insert", "A", None),
        (0, "insert", "B", None),
        (1, "delete", "A", None),
        (1, "insert", "A", "Land"),
    ]


def test_service_ingests_files_with_old_modification_times(spark, world, tmp_path):
    def publish_backdated_file(path, folder):
        os.utime(path, (time.time() - 30 * 86_400,) * 2)
        path.rename(folder / path.name)

    payloads = [
        celsius("a", "2024-01-29T09:00:00", 1),
        celsius("b", "2024-01-29T09:00:00", 2),
    ]
    (tmp_path / "old.json").write_text('{"city": "b"}')
    write_table(
        tmp_path / "old.parquet",
        "station_messages",
        make_message_rows(payloads[1:], first_offset=50),
    )
    with WeatherService(spark, world.settings()) as service:
        world.publish(payloads[0])
        world.drop_file(("a", "land", 2.0, "2024"))
        service.drain()
        publish_backdated_file(tmp_path / "old.json", world.population_folder)
        publish_backdated_file(tmp_path / "old.parquet", tmp_path / world.topic.name)
        service.drain()
    assert sorted(row.city_p for row in spark.table("statistics").collect()) == [
        "A",
        "B",
    ]
    assert_same_rows(service.history.read(), bf.merge_history([], payloads))


def test_batch_writes_only_affected_cities(spark, world):
    def count_last_segment_rows(table, folder):
        return spark.read.parquet(
            f"{world.state}/{folder}/{list(table.current().segments)[-1]}"
        ).count()

    population = PopulationStream(spark, f"{world.state}/places")
    latest = LatestReadings(spark, f"{world.state}/latest")
    view = LiveView(f"{world.state}/view", population.table, AS_OF)
    messages_df = world.messages()
    for cities, batch_num in (("abc", 1), ("a", 2)):
        world.publish(
            *(
                celsius(city, f"2024-01-29T0{batch_num}:00:00", batch_num)
                for city in cities
            )
        )
        world.drop_file(
            *(
                (city, "land", batch_num, f"202{batch_num}")
                for city in cities.replace("a", "c")
            )
        )
        for job, source_df in (
            (population, world.updates()),
            (latest, messages_df),
            (view, messages_df),
        ):
            process_deliveries(job.start(source_df))
    assert (
        count_last_segment_rows(population.table, "places/table")
        == count_last_segment_rows(latest.table, "latest/table")
        == 1
    )
    assert count_last_segment_rows(view.readings, "view/readings") == 1
    assert spark.table("latest_readings").count() == 3
    view_rows = sorted(view.read().select("city", "celsius", "population").collect())
    assert view_rows == [("A", 2, None), ("B", 1, 1), ("C", 1, 2)]


def test_observed_metrics_count_unreadable_files(spark, world):
    world.drop_file(body='{"city": "cut o')
    world.drop_file(body='{"city": "a", "nested": ' + "[" * 1200 + "]" * 1200 + "}")
    world.drop_file(("a", "land", 2.0, "2024"))
    query = PopulationStream(spark, world.state).start(world.updates())
    process_deliveries(query)
    assert query.recentProgress[0].observedMetrics["population_files"].unreadable == 2


def test_drift_report_persists_schema_across_restarts_and_detects_empty_files(
    spark, world
):
    world.drop_file(body='{"city": "a", "size": 1.5}')
    process_deliveries(
        DriftReport(spark, world.state).start(str(world.population_folder))
    )
    world.drop_file(body='[{"city": 7, "size": 2}, {"size": 3, "Size": null}]')
    (world.population_folder / "a b+%é.json").write_text(
        '{"city": "a", "size": "large"}'
    )
    (world.population_folder / "empty 1.json").touch()
    report = DriftReport(spark, world.state)
    with overridden(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        process_deliveries(report.start(str(world.population_folder)))
    assert sorted(report.table.read().collect()) == [
        ("2.json", "Size", "new_field", None, "string"),
        ("2.json", "city", "missing", "string", "bigint"),
        ("a b+%é.json", "size", "wrong_type", "double", "string"),
        ("empty 1.json", None, "unreadable", None, None),
    ]


def test_replay_fails_if_executor_output_is_not_visible_to_driver(
    spark, tmp_path, monkeypatch
):
    files_df = create_df(
        spark, [(f"{n}.json", f"[{n}]", AS_OF) for n in range(3)], FILE_SCHEMA
    )
    monkeypatch.setattr(
        Folder, "mounted_path", lambda _: str(tmp_path / "another disk")
    )
    with pytest.raises(OSError, match="0 of 3 files"):
        Replay.of_files(files_df, str(tmp_path), 1)

    monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    remote_replay = Replay.of_files(files_df, str(tmp_path), 1)
    assert list(remote_replay) == [0]
    file_rows = read_existing_files(spark, remote_replay.watched_folder).collect()
    assert sorted(row.body.strip() for row in file_rows) == ["[0]", "[1]", "[2]"]


def test_subscription_starts_after_latest_offset_per_partition(spark, world, tmp_path):
    def publish_offsets(name, *partition_offsets):
        offsets_df = create_df(
            spark, partition_offsets, "msg_partition INT, msg_offset BIGINT"
        )
        offsets_df.write.parquet(str(tmp_path / world.topic.name / name))

    publish_offsets("before", (0, 2**40), (1, 5))
    messages_df = world.messages()
    publish_offsets("after", (0, 2**40 + 1), (1, 6), (2, 0))
    consumed_offsets = sorted(
        (row["msg_partition"], row["msg_offset"]) for row in world.drained(messages_df)
    )
    assert consumed_offsets == [(0, 2**40 + 1), (1, 6), (2, 0)]


def test_service_stops_and_propagates_stream_failure(spark, world):
    service = WeatherService(spark, world.settings())
    service.history.merge = lambda _: 1 / 0
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"), service:
        world.publish("anything")
        service.wait(poll_seconds=0.1)
    assert not spark.streams.active


def test_streaming_defaults_respect_and_restore_session_config(spark):
    original_conf = spark.conf.getAll
    with streaming_defaults(spark):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert "RocksDB" in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
    assert spark.conf.getAll == original_conf


def test_checkpoint_manager_is_overridden_only_for_local_checkpoints(spark, tmp_path):
    conf_key = "spark.sql.streaming.checkpointFileManagerClass"
    with streaming_defaults(spark, str(tmp_path)):
        assert "FileSystemBased" in spark.conf.get(conf_key)
    with streaming_defaults(spark):
        assert spark.conf.get(conf_key, None) is None


def test_environment_variables_override_settings():
    # The hosts and password are dummy test values.
    env = {
        "KAFKA_BOOTSTRAP_SERVERS": "broker.example:9092",
        "TOPIC_START": "earliest",
        "POSTGRESQL_URL": "jdbc:postgresql://db.example/weather",
        "POSTGRESQL_PWD": "made-up",
        "GEO_DATA_LOCATION": "/dropped",
        "AS_OF": "2024-01-30T15:00:00Z",
    }
    settings = Settings(state_folder="/state").with_environment(env)
    assert settings == Settings(
        "/state",
        TopicConfig(address="broker.example:9092", start="earliest"),
        "/dropped",
        DatabaseConfig("jdbc:postgresql://db.example/weather", password="made-up"),
        as_of=AS_OF,
    )
    assert "made-up" not in repr(settings)
    folder_settings = Settings().with_environment(
        env | {"TOPIC_SOURCE": "folder", "TOPIC_FOLDER": "/in"}
    )
    assert folder_settings.topic == TopicConfig("folder", "/in", start="earliest")
