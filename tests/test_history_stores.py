"""Tests for the Parquet and database history stores. All payloads are synthetic."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import duckdb
import pytest

from tests import brute_force as bf
from tests.support import assert_same_rows, celsius, create_df, messages, utc
from thermoledger.operators.history import (
    HISTORY_SCHEMA,
    city_states,
    build_merge_changes,
    touched_cities,
    get_affected_rows,
)
from thermoledger.operators.maintenance import audit_history
from thermoledger.sinks import history_table
from thermoledger.sinks.history_archive import HistoryArchive
from thermoledger.sinks.history_table import HistoryTable


def at(city: str, hour: int, degrees: float) -> str:
    return celsius(city, f"2024-01-{1 + hour // 24:02}T{hour % 24:02}:00:00", degrees)


def history(spark, rows):
    return create_df(spark, rows, HISTORY_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return HistoryTable(spark, tmp_path)


@pytest.fixture(params=["table", "database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("options", "small_batch"), [({}, 0), ({"max_segments": 2}, 1000)]
)
def test_merge_is_independent_of_order_and_batching(
    spark, tmp_path, monkeypatch, options, small_batch
):
    monkeypatch.setattr(history_table, "_SMALL_BATCH", small_batch)
    rng = random.Random(len(options))
    payloads = [
        at(rng.choice("aaabc"), rng.randrange(0, 120, 6), rng.randrange(3))
        for _ in range(90)
    ] + ["", "x"]
    rng.shuffle(payloads)
    table = HistoryTable(spark, tmp_path, **options)
    for batch in (payloads[:50], payloads[50:55], payloads[52:80], payloads[80:]):
        table.merge(messages(spark, batch))
    assert_same_rows(table.read(), bf.merge_history([], payloads))
    table.compact()
    assert_same_rows(table.read(), bf.merge_history([], payloads))


def test_merge_handles_skewed_cities_and_saturated_id_filter(spark, table, monkeypatch):
    monkeypatch.setattr("thermoledger.operators.history._CROWDED_ROWS", 25)
    monkeypatch.setattr("thermoledger.operators.sieve._WORDS", 1)
    rng = random.Random(5)
    payloads = [
        at(rng.choice("aaaabc"), rng.randrange(0, 600, 12), rng.randrange(3))
        for _ in range(200)
    ] + ["x", "x"]
    stored_rows = bf.merge_history([], payloads[:40])
    stored_rows[0] |= {"id": bf.compute_payload_id(payloads[-1]).upper()}
    table.load(history(spark, stored_rows))
    for batch in (payloads[30:130], payloads[120:]):
        table.merge(messages(spark, batch))
    assert_same_rows(table.read(), bf.merge_history(stored_rows, payloads[30:]))


def test_compacting_recent_commits_preserves_updates_to_older_rows(spark, tmp_path):
    payloads = [at(f"city {n}", 0, 1) for n in range(8000)] + [at("city 0", 9, 999)]
    table = HistoryTable(spark, tmp_path, max_segments=2)
    table.load(history(spark, bf.merge_history([], payloads)), sound=True)
    (base_segment,) = table.current().segments
    table.retract()
    table.merge(messages(spark, [at("city 1", 5, 2)]))
    assert (
        base_segment in table.current().segments and len(table.current().segments) == 2
    )
    assert_same_rows(
        table.read(), bf.merge_history([], [*payloads[:-1], at("city 1", 5, 2)])
    )


def test_merge_writes_only_changed_rows(spark, table, tmp_path):
    batch_df = messages(spark, [at("oslo", 50, 1)])
    table.backfill(messages(spark, [at("oslo", hour, 1) for hour in range(40)]))
    table.merge(batch_df)
    version = table.current()
    segment_df = spark.read.parquet(str(tmp_path / list(version.segments)[-1]))
    assert sorted((r.change, r.raw_xml is None) for r in segment_df.collect()) == [
        ("insert", False),
        ("update", True),
    ]
    table.merge(batch_df)
    assert table.current() == version


def test_consistent_history_is_recomputed_only_from_earliest_new_reading(spark):
    stored_df = history(
        spark,
        bf.merge_history(
            [], [at(city, hour, hour) for city in "ab" for hour in (0, 2, 4, 6)]
        ),
    )
    new_df = history(spark, bf.build_new_rows([], [at("a", 4, 0), at("a", 9, 0)]))
    affected_cities_df = touched_cities(new_df, city_states(stored_df, sound=True))
    assert sorted(
        row.celsius
        for row in get_affected_rows(stored_df, affected_cities_df).collect()
    ) == [4, 6]
    assert get_affected_rows(stored_df, touched_cities(new_df)).count() == 4


def test_very_late_reading_does_not_affect_intervening_weeks(spark):
    stored_df = history(
        spark, bf.merge_history([], [at("a", hour, 1) for hour in range(30 * 24)])
    )
    new_df = history(
        spark,
        bf.build_new_rows(
            [], [celsius("a", f"{year}-06-01T00:00:00", 1) for year in (2000, 2024)]
        ),
    )
    assert (
        get_affected_rows(
            stored_df, touched_cities(new_df, city_states(stored_df, sound=True))
        ).count()
        == 1
    )


def test_merge_prunes_unaffected_week_partitions(spark, table, tmp_path):
    payloads = [at(city, hour, 1) for city in "ab" for hour in range(0, 30 * 24, 6)]
    table.backfill(messages(spark, payloads))
    table.merge(messages(spark, [at("a", 7 * 24 + 1, 2)]))
    # Weeks are numbered from Thursday, 1 January 1970, so week 2821 starts on 25 January 2024.
    unaffected_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/*week-*/*.parquet")
        if "week-2821" not in str(file)
    }
    assert len({file.parent.name for file in unaffected_files}) == 5
    for file in unaffected_files:
        file.write_bytes(b"made unreadable for the test")

    batch = [
        at("a", 27 * 24 + 1, 3),
        at("b", 27 * 24, 1),
        at("c", 27 * 24, 1),
        celsius("b", "2000-01-01T00:00:00", 4),
    ]
    table.merge(messages(spark, batch))
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert_same_rows(
        table.read(), bf.merge_history([], [*payloads, at("a", 7 * 24 + 1, 2), *batch])
    )


def test_merge_finds_cross_week_and_misdated_rows(spark, table):
    misdated_payload = at("a", 28 * 24, 1)
    outlier_payload = at("b", 1, 999)
    stored_rows = bf.merge_history(
        [],
        [
            at("a", 0, 1),
            at("a", 20 * 24, 1),
            at("b", 0, 1),
            outlier_payload,
            at("b", 20 * 24, 1),
        ],
    )
    stored_rows[0] |= {"active_to": utc("2024-01-01T05:00:00")}
    stored_rows.append(
        stored_rows[0]
        | {
            "id": bf.compute_payload_id(misdated_payload),
            "raw_xml": misdated_payload,
            "city": "Elsewhere",
        }
    )
    batches = [
        [at("a", 21 * 24, 1)],
        [at("a", 12 * 24, 1), at("b", 12 * 24, 1), misdated_payload],
        [at("a", 5 * 24, 1)],
    ]
    table.load(history(spark, stored_rows))
    table.merge(messages(spark, [*batches[0], at("b", 21 * 24, 1)]))
    table.retract()
    for batch in batches[1:]:
        table.merge(messages(spark, batch))
    remaining_rows = [row for row in stored_rows if row["raw_xml"] != outlier_payload]
    assert_same_rows(
        table.read(),
        bf.merge_history(remaining_rows, [*sum(batches, []), at("b", 21 * 24, 1)]),
    )


@pytest.mark.parametrize("seed", range(2))
def test_merge_changes_with_week_pruning_match_brute_force(spark, seed):
    rng = random.Random(seed)

    def generate_payloads(count: int, days: range) -> list[str]:
        timestamps = (
            utc("1970-01-01") + timedelta(rng.choice(days), hours=rng.choice([0, 12]))
            for _ in range(count)
        )
        return [
            celsius(f"city {rng.randrange(60)}", ts.isoformat(), rng.randrange(3))
            for ts in timestamps
        ]

    stored_rows = bf.merge_history([], generate_payloads(2000, range(-30, 30)))
    batch = generate_payloads(150, range(-50, 50))
    new_df = history(spark, bf.build_new_rows(stored_rows, batch))
    affected_cities_df = touched_cities(
        new_df, city_states(history(spark, stored_rows), sound=True)
    )
    changes_df = build_merge_changes(
        get_affected_rows(history(spark, stored_rows), affected_cities_df),
        new_df,
        affected_cities_df,
    )
    stored_by_id = {row["id"]: row for row in stored_rows}
    expected_rows = [
        bf.select_columns(row, "id", *bf.VALIDITY_COLUMNS)
        for row in bf.merge_history(stored_rows, batch)
        if row != stored_by_id.get(row["id"])
    ]
    assert_same_rows(changes_df.select("id", *bf.VALIDITY_COLUMNS), expected_rows)


def test_backfill_overwrites_table(spark, table):
    table.backfill(messages(spark, [at("a", 0, 1), at("b", 0, 1)]))
    table.backfill(messages(spark, [at("a", 0, 1)]))
    assert_same_rows(table.read(), bf.merge_history([], [at("a", 0, 1)]))


def test_repair_fixes_validity_intervals_and_is_idempotent(spark, table):
    expected_rows = bf.merge_history(
        [], [at("a", hour, 1) for hour in (0, 30, 60)] + ["junk"]
    )
    table.load(
        history(
            spark,
            [
                expected_rows[0] | {"active_to": None, "active_flag": True},
                *expected_rows[1:],
            ],
        )
    )
    assert not audit_history(table.read()).first().sound
    assert table.repair().count() == 1
    assert_same_rows(table.read(), expected_rows)
    assert table.repair().count() == 0


def test_reparse_reassigns_cities_and_supports_subsequent_merges(spark, table):
    payloads = [at("a", 0, 1), at("a", 12, 2), at("a", 20, 3), at("b", 5, 4), "junk"]
    stored_rows = bf.build_new_rows([], payloads)
    stored_rows[1] |= {"city": "B"}
    stored_rows[2] |= dict.fromkeys([*bf.READING_COLUMNS, *bf.VALIDITY_COLUMNS])
    stored_rows[4] |= bf.select_columns(
        stored_rows[0], *bf.READING_COLUMNS, *bf.VALIDITY_COLUMNS
    )
    table.load(
        history(spark, bf.recompute_validity(stored_rows, {"A", "B"})), sound=True
    )

    changes = sorted(row.change for row in table.reparse().collect())
    assert changes == ["corrected", "recovered", "rejected", "relinked", "relinked"]
    assert table.reparse().count() == 0
    next_batch = [at("a", 13, 0), at("b", 6, 0)]
    table.merge(messages(spark, next_batch))
    assert_same_rows(table.read(), bf.merge_history([], payloads + next_batch))


def test_retract_reopens_predecessor_and_prevents_reingestion(spark, table):
    valid_payload = at("a", 0, 1)
    outlier_payload = at("a", 5, -999)
    table.backfill(messages(spark, [valid_payload, outlier_payload]))
    assert sorted(row.change for row in table.retract().collect()) == [
        "delete",
        "update",
    ]
    assert table.retract().count() == 0
    table.compact()
    table.merge(messages(spark, [outlier_payload]))
    assert_same_rows(table.read(), bf.merge_history([], [valid_payload]))


def test_interrupted_archiving_resumes_without_data_loss_or_duplicates(
    spark, table, tmp_path_factory, monkeypatch
):
    payloads = [at("a", 24 * day, 1) for day in range(6)] + ["junk"]
    table.backfill(messages(spark, payloads))
    archive = HistoryArchive(spark, tmp_path_factory.mktemp("archive"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "remove", lambda *_, **__: 1 / 0)
        archive.take_from(table, utc("2024-01-02"))
    archive.take_from(table, utc("2024-01-04"))
    versions = (table.current(), archive.current())
    archive.take_from(table, utc("2024-01-04"))
    table.merge(messages(spark, payloads))

    assert (table.current(), archive.current()) == versions
    assert sorted(row.day.day for row in archive.read().collect()) == [2, 3, 4]
    assert_same_rows(
        table.read().union(archive.read().drop("day")), bf.merge_history([], payloads)
    )
