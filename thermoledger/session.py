"""Spark session creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from thermoledger.storage import Folder, is_local_mode

_DEFAULT_PARTITIONS = 200
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Recommended at session startup. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One merge generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Generated classes are cached per class loader, and isolation gives every stream a new one.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregate in a task zeroes a full memory page (up to 64 MB by default), regardless of row count.
    "spark.buffer.pageSize": "4m",
    # Recording a Python call site for every column slows down building each batch's plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(local: bool = False) -> SparkSession:
    """Get or create the CLI's Spark session. The library itself works with any session and time zone."""
    builder = SparkSession.builder.appName("thermoledger").config(
        map=RECOMMENDED_SETTINGS
    )
    if local:
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    return builder.getOrCreate()


@contextmanager
def streaming_defaults(
    spark: SparkSession, folder: str | None = None
) -> Iterator[None]:
    """Temporarily apply defaults for streaming settings that the session leaves unset.

    State is stored in RocksDB because it grows with the number of cities or payloads and must stay
    off-heap. A stateful query's partition count is fixed on its first run, so use one partition per
    core, but at least Spark's default on a cluster, which may scale out later. ``folder`` is where
    the streams store their checkpoints.
    """
    cores = spark.sparkContext.defaultParallelism
    parallelism = str(
        cores if is_local_mode(spark) else max(cores, _DEFAULT_PARTITIONS)
    )
    defaults = {
        "spark.sql.shuffle.partitions": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if folder and is_local_mode(spark) and Folder(spark, folder).mounted_path():
        # On a local disk, the default checkpoint file manager spawns several processes for every rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    with overridden(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    ):
        yield


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
