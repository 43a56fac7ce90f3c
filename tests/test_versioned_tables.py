from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from thermoledger.sinks.population_table import PopulationTable
from thermoledger.sinks.versioned import RankedTable, VersionedTable
from thermoledger.sources.archive import UPDATE_SCHEMA
from thermoledger.storage import Folder, checkpoint_root, materialize, staged


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def numbers(spark, start, end):
    return spark.range(start, end, numPartitions=1)


def test_commits_are_visible_to_other_readers_but_not_earlier_snapshots(
    spark, tmp_path
):
    writer, reader = (VersionedTable(spark, tmp_path, "id BIGINT") for _ in range(2))
    assert ids(reader.read()) == []
    writer.replace(numbers(spark, 0, 2))
    snapshot_df = reader.read()
    assert ids(writer.append(numbers(spark, 2, 3))) == [2]
    assert ids(reader.read()) == [0, 1, 2]
    writer.replace(numbers(spark, 7, 8))
    assert (ids(snapshot_df), ids(reader.read())) == ([0, 1], [7])


def test_failed_write_rolls_back_without_orphan_files(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id BIGINT")
    table.replace(numbers(spark, 0, 2))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(8).filter(
                F.assert_true(F.col("id") < 7, "made to fail").isNull()
            )
        )
    assert (ids(table.read()), table.leftovers()) == ([0, 1], [])


def test_rejects_commit_based_on_stale_version(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id BIGINT")
    base_version = table.current()
    VersionedTable(spark, tmp_path, "id BIGINT").append(numbers(spark, 0, 1))
    with pytest.raises(FileExistsError):
        table.append(numbers(spark, 1, 2), base_version)
    assert ids(table.read()) == [0]


def test_compacts_small_segments_without_rewriting_large_segment(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id BIGINT", max_segments=3)
    table.replace(numbers(spark, 0, 20_000))
    (large_segment,) = table.current().segments
    for n in range(20_000, 20_005):
        table.append(numbers(spark, n, n + 1))
        assert len(table.current().segments) <= 3
    assert large_segment in table.current().segments
    assert ids(table.read()) == list(range(20_005))


def test_cleanup_removes_only_superseded_files_from_same_run(spark, tmp_path):
    VersionedTable(spark, tmp_path, "id BIGINT").replace(numbers(spark, 0, 1))
    previous_run_paths = sorted(
        str(tmp_path / name) for name in Folder(spark, tmp_path).names()
    )
    (tmp_path / "notes.txt").write_text("not the table's")

    table = VersionedTable(spark, tmp_path, "id BIGINT", retention_seconds=0)
    for n in range(3):
        table.replace(numbers(spark, n, n + 1))
    assert table.leftovers() == previous_run_paths
    assert (tmp_path / "notes.txt").exists()
    assert ids(VersionedTable(spark, tmp_path, "id BIGINT").read()) == [2]


def test_stale_reader_finds_latest_version_after_cleanup(spark, tmp_path):
    VersionedTable(spark, tmp_path, "id BIGINT").replace(numbers(spark, 0, 1))
    reader = VersionedTable(spark, tmp_path, "id BIGINT")
    assert ids(reader.read()) == [0]
    writer = VersionedTable(spark, tmp_path, "id BIGINT", retention_seconds=0)
    for n in (1, 2):
        writer.replace(numbers(spark, n, n + 1))
    assert ids(reader.read()) == [2]


def test_ranked_table_keeps_top_row_per_key_regardless_of_append_order(spark, tmp_path):
    table = RankedTable(spark, tmp_path, "score INT, id BIGINT", ["id"], ["score"])
    for end, score in [(2, 5), (3, 1), (1, 9)]:
        table.append(numbers(spark, 0, end).withColumn("score", F.lit(score)))
    assert sorted(table.read().collect()) == [(1, 2), (5, 1), (9, 0)]
    table.compact()
    assert len(table.current().segments) == 1
    assert sorted(table.read().collect()) == [(1, 2), (5, 1), (9, 0)]


def test_population_upsert_ignores_stale_updates_and_is_idempotent(spark, tmp_path):
    table = PopulationTable(spark, tmp_path)
    table.upsert(
        create_df(
            spark,
            [("a", None, 1.0, "2024-02"), ("b", "x", 1.0, "2024-02")],
            UPDATE_SCHEMA,
        )
    )
    updates = [
        ("A", None, None, "2024-03"),
        ("B", "X", 9.0, "2024-01"),
        ("b", None, 2.0, None),
    ]
    changes_df = table.upsert(create_df(spark, updates, UPDATE_SCHEMA))
    assert sorted(changes_df.select("city_p", "change").collect()) == [
        ("A", "updated"),
        ("B", "inserted"),
    ]
    assert table.upsert(create_df(spark, updates, UPDATE_SCHEMA)).count() == 0
    assert set(table.read().collect()) == {
        (None, "A", None, "2024-03"),
        ("X", "B", 1.0, "2024-02"),
        (None, "B", 2.0, None),
    }


def test_intermediate_data_is_written_to_shared_checkpoint_folder(spark):
    def get_single_input_file(df) -> Path:
        (uri,) = df.inputFiles()
        return Path(uri.removeprefix("file:"))

    root = Path(checkpoint_root(spark).removeprefix("file:"))
    assert get_single_input_file(
        materialize(numbers(spark, 0, 1), "test")
    ).is_relative_to(root)
    with staged(numbers(spark, 0, 1), "test") as staged_df:
        staged_file = get_single_input_file(staged_df)
        assert staged_file.is_relative_to(root) and staged_file.exists()
    assert not staged_file.parent.exists()
