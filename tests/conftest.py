from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_archive import write_edge_case_archive


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        help="run the job tests on this folder under TEST_DATA_DIR, or on 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        archive_names = metafunc.config.getoption("archive", None) or [
            "sf0.001",
            "awkward",
        ]
        metafunc.parametrize("archive", archive_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def samples() -> str:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001"
    )


@pytest.fixture(scope="session")
def archive(request, tmp_path_factory) -> str:
    if request.param in ("awkward", "empty"):
        return write_edge_case_archive(
            tmp_path_factory.mktemp("archive"), request.param == "empty"
        )
    return os.path.join(request.getfixturevalue("samples"), request.param)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
