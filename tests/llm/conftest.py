from __future__ import annotations

import os

import pytest

from thermoledger.session import overridden


@pytest.fixture(autouse=True, scope="module")
def several_small_tasks(spark):
    """Split even small inputs across multiple partitions and Arrow batches to mimic large inputs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder with the tokenizer files"
    )
