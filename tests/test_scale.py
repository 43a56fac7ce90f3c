"""Scalability tests that inspect Spark's executed physical plans."""

from __future__ import annotations

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.support import celsius, messages
from thermoledger import storage
from thermoledger.functions import markup
from thermoledger.operators import history, maintenance
from thermoledger.settings import TopicConfig
from thermoledger.sinks.history_table import HistoryTable
from thermoledger.sources.topic import subscribe
from thermoledger.streaming.exports import EnrichedReadings
from thermoledger.streaming.queries import running


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and lower AQE size thresholds so Spark plans small inputs like large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df_or_query) -> str:
        capsys.readouterr()
        df_or_query.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def reading_shuffles(monkeypatch, capsys):
    """Return a function that counts shuffles of temperature data in all history table writes since its last call."""
    original_write = storage._written
    original_save = HistoryTable._save
    monkeypatch.setattr(
        storage,
        "_written",
        lambda df, path: df.explain("formatted") or original_write(df, path),
    )
    monkeypatch.setattr(
        HistoryTable,
        "_save",
        lambda *args: args[1].explain("formatted") or original_save(*args),
    )
    return lambda: len(
        re.findall(r"\) Exchange\nInput .*celsius#", capsys.readouterr().out)
    )


@pytest.fixture
def stuck_clock(spark):
    """Return a skewed single-city history in which 90% of rows share one timestamp."""
    timestamp_expr = "timestamp_seconds(IF(id % 10 = 0, id * 60, 0))"
    return spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id",
        "'Hot' AS city",
        *(
            f"{timestamp_expr} AS {name}"
            for name in ("timestamp", "active_from", "active_to")
        ),
        *(f"double(id) AS {name}" for name in ("celsius", "fahrenheit")),
        "false AS active_flag",
    )


@pytest.fixture
def hot_topic(spark, tmp_path):
    text = celsius("hot", "2024-01-29T09:00:00", 1)
    messages_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS msg_offset", f"binary('{text}') AS value"
    )
    messages_df.write.parquet(str(tmp_path / "topic"))
    return subscribe(
        spark,
        TopicConfig("folder", str(tmp_path), "topic", "earliest"),
        str(tmp_path / "subscription"),
    )


def test_history_table_prunes_columns_and_pushes_down_filters(spark, tmp_path, capsys):
    def capture_plan() -> str:
        table.read().filter("city = 'A'").drop("raw_xml").explain("formatted")
        return capsys.readouterr().out

    table = HistoryTable(spark, tmp_path)
    for hour in (1, 2):
        table.merge(messages(spark, [celsius("a", f"2024-01-29T0{hour}:00:00", 1)]))
    assert "raw_xml" not in capture_plan() and "SortMergeJoin" not in capture_plan()
    table.compact()
    assert "EqualTo(city,A)" in capture_plan()


def test_recompute_intervals_uses_skew_join_for_repeated_timestamps(
    as_if_large, stuck_clock, plan_of
):
    intervals_df = history.recompute_intervals(stuck_clock)
    assert sum(row.active_flag for row in intervals_df.collect()) == 1
    assert "skew=true" in plan_of(intervals_df)


def test_lookup_uses_skew_join_for_repeated_keys(as_if_large, stuck_clock, plan_of):
    lookups_df = stuck_clock.selectExpr(
        "id AS lookup_id", "city", "timestamp AS asked_for"
    )
    result_df = history.look_up(stuck_clock, lookups_df)
    assert sum(row.celsius == 19_999 for row in result_df.collect()) == 18_001
    assert "skew=true" in plan_of(result_df)


def _build_merge_changes(stored, added):
    affected_cities_df = storage.materialize(history.touched_cities(added), "touched")
    return history.build_merge_changes(
        history.get_affected_rows(stored, affected_cities_df), added, affected_cities_df
    )


def _build_reparse_corrections(stored, _):
    text = celsius("hot", "1970-01-01T00:00:00", 1)
    reading_exprs = {
        "timestamp": "timestamp_seconds(0)",
        "celsius": "IF(celsius = 5, 5D, 1D)",
        "fahrenheit": "33.8D",
    }
    columns = {name: F.expr(expr) for name, expr in reading_exprs.items()}
    return maintenance.reparse_corrections(
        stored.withColumns(columns | {"raw_xml": F.lit(text)})
    )


@pytest.mark.parametrize(
    ("operation", "keys", "kind"),
    [
        (_build_merge_changes, ["city"], "Inner"),
        (
            lambda stored, _: maintenance.build_retractions(stored, low=1, high=1e6),
            ["city"],
            "LeftSemi",
        ),
        (_build_reparse_corrections, ["city"], "LeftSemi"),
        (history.closed_predecessors, ["city", "active_from"], "Inner"),
        (
            lambda stored, _: history.summarise_batch_impact(stored, stored),
            ["city"],
            "LeftOuter",
        ),
    ],
    ids=["merge", "retract", "reparse", "close_previous", "touched_cities"],
)
def test_hot_key_joins_split_skewed_partitions(
    as_if_large, stuck_clock, plan_of, operation, keys, kind
):
    batch_df = messages(
        stuck_clock.sparkSession, [celsius("hot", "1970-01-01T00:00:05", 1)]
    )
    result_df = operation(
        storage.materialize(stuck_clock, "stored"), history.distinct_readings(batch_df)
    )
    assert result_df.collect()
    join_key_pattern = ", ".join(rf"{key}#\d+" for key in keys)
    joins = re.findall(
        rf"SortMergeJoin(\S*) \[{join_key_pattern}\], \[{join_key_pattern}\], {kind}",
        plan_of(result_df).partition("Initial Plan")[0],
    )
    assert set(joins) == {"(skew=true)"}


def test_stream_enrichment_uses_skew_join_for_hot_key(
    spark, as_if_large, hot_topic, tmp_path, plan_of
):
    population_df = spark.range(2).selectExpr(
        "string(id) AS country", "elt(int(id) + 1, 'Hot', 'Cold') AS city_p"
    )
    job = EnrichedReadings(spark, str(tmp_path))
    with running(
        job.start(hot_topic, population_df.selectExpr("*", "1D AS population"))
    ) as query:
        query.processAllAvailable()
        assert "skew=true" in plan_of(query)
    assert job.read().count() == 20_000


def _count_payload_shuffles(plan: str) -> int:
    """Count exchanges whose input includes a message body, its XML, or the ``first`` buffer of a partial deduplication."""
    return len(re.findall(r"\) Exchange\nInput .*(?:raw_xml|value|first)#", plan))


def test_merge_shuffles_each_reading_once(spark, tmp_path, reading_shuffles):
    table = HistoryTable(spark, tmp_path)
    table.backfill(messages(spark, [celsius("a", "2024-01-29T01:00:00", 1)]))
    reading_shuffles()
    table.merge(
        messages(
            spark, [celsius("a", f"2024-01-29T0{hour}:00:00", 1) for hour in (1, 2, 2)]
        )
    )
    assert (reading_shuffles(), table.read().count()) == (1, 2)


def test_history_read_shuffles_only_updated_rows(spark, as_if_large, tmp_path, capsys):
    table = HistoryTable(spark, tmp_path)
    table.backfill(
        messages(
            spark, [celsius(f"city {n}", "2024-01-29T01:00:00", 1) for n in range(500)]
        )
    )
    table.merge(messages(spark, [celsius("city 7", "2024-01-29T02:00:00", 2)]))
    history_df = table.read()
    assert sorted(row.active_flag for row in history_df.collect()) == [
        False,
        *[True] * 500,
    ]
    history_df.explain("formatted")
    assert set(
        re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out)
    ) == {"1"}


def test_first_batch_shuffles_each_reading_once(spark, tmp_path, reading_shuffles):
    table = HistoryTable(spark, tmp_path)
    table.merge(
        messages(
            spark, [celsius("a", f"2024-01-29T0{hour}:00:00", 1) for hour in (1, 2, 2)]
        )
    )
    assert (reading_shuffles(), table.read().count()) == (1, 2)


def test_udfs_run_without_package_installed_on_executors(tmp_path):
    pickled_udfs = cloudpickle.dumps([markup.xml_fields.func, markup.xml_paths.func])
    worker_script = (
        "import pickle, sys, pyarrow as pa; sys.modules['thermoledger'] = None;"
        "fields, paths = pickle.load(sys.stdin.buffer);"
        "fields(pa.array(['<r/>', '&'])), paths(pa.array(['<r/>', '&']))"
    )
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_udfs,
        cwd=tmp_path,
        check=True,
    )
