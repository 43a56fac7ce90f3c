from __future__ import annotations

import pytest

from tests.expected import expected
from tests.support import assert_same_rows
from thermoledger import cli


@pytest.fixture
def tables(spark, samples, monkeypatch) -> str:
    monkeypatch.setattr(cli, "open_session", lambda _: spark)
    return f"{samples}/sf0.001"


def test_job_writes_full_result_and_fails_if_output_exists(spark, tables, tmp_path):
    command = ["run", "latest_reading", tables, "--output", str(tmp_path / "out")]
    cli.main(command)
    assert_same_rows(spark.read.parquet(command[-1]), expected(tables).latest_reading())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_job_parameters_are_parsed_by_type(spark, tables, tmp_path):
    command = [
        "run",
        "time_weighted_daily_mean",
        tables,
        "--output",
        str(tmp_path / "out"),
    ]
    for invalid_param in ("first_day=soon", "no_such_thing=1"):
        with pytest.raises(SystemExit, match=invalid_param.partition("=")[0]):
            cli.main([*command, "--set", invalid_param])
    cli.main(
        [*command, "--set", "first_day=2024-01-03", "--set", "last_day=2024-01-04"]
    )
    assert {str(row.day) for row in spark.read.parquet(command[-1]).collect()} == {
        "2024-01-03",
        "2024-01-04",
    }


def test_history_commands_update_table_in_place(spark, tables, tmp_path):
    history_path = str(tmp_path / "history")
    audit_path = str(tmp_path / "audit")
    with pytest.raises(SystemExit, match="no history table"):
        cli.main(["history", history_path, "repair"])
    cli.main(["history", history_path, "load", f"{tables}/reading_history.parquet"])
    cli.main(["history", history_path, "repair"])
    cli.main(["history", history_path, "merge", f"{tables}/station_messages.parquet"])
    cli.main(["history", history_path, "compact"])
    cli.main(["history", history_path, "audit", "--output", audit_path])

    audit_rows = spark.read.parquet(audit_path).collect()
    assert all(row.sound for row in audit_rows)
    assert sum(row.versions for row in audit_rows) == sum(
        bool(r["city"]) for r in expected(tables).history_merge()
    )


def test_drift_checks_only_files_added_since_last_run(
    spark, tables, tmp_path, monkeypatch
):
    input_dir = tmp_path / "population"
    input_dir.mkdir()
    monkeypatch.setenv("GEO_DATA_LOCATION", str(input_dir))
    monkeypatch.setenv("STATE_FOLDER", str(tmp_path / "state"))
    # The second file is intentionally truncated.
    for name, content in (("good", '{"city": "a"}'), ("cut", '{"city": ')):
        (input_dir / f"{name}.json").write_text(content)
        cli.main(["drift", "--output", str(tmp_path / name)])
    assert spark.read.parquet(str(tmp_path / "cut")).collect() == [
        ("cut.json", None, "unreadable", None, None)
    ]
