"""Replay archived rows, unchanged, into a watched folder to run a streaming job on historical data."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from thermoledger.functions.times import timestamp_or_now
from thermoledger.settings import TopicConfig
from thermoledger.storage import Folder

# Each delivery is split into one file per core for parallel parsing, subject to this minimum split size.
_MIN_ROWS_PER_FILE = 10_000


class Replay:
    """Splits rows into batches (*deliveries*) and publishes them one at a time by atomic rename.

    Each iteration publishes the next pending delivery.
    """

    def __init__(self, folder: Folder, name: str, deliveries: int):
        self._folder = folder
        self._name = name
        self._staged = folder.new_name("staged")
        self._pending = iter(range(deliveries))
        self.watched_folder = folder.path_of(name)
        folder.create(name)

    @classmethod
    def of_messages(
        cls, messages: DataFrame, topic: TopicConfig, deliveries: int
    ) -> Replay:
        """Stage messages for a folder topic, batched by offset, or by arrival time if they are partitioned."""
        spark = messages.sparkSession
        order_key = (
            F.unix_micros("received_at")
            if "msg_partition" in messages.columns
            else F.col("msg_offset")
        )
        row_count, delivery_id = _bucket_by_range(messages, order_key, deliveries)
        rows_per_core = math.ceil(
            row_count / deliveries / spark.sparkContext.defaultParallelism
        )
        replay = cls(Folder(spark, topic.address), topic.name, deliveries)
        replay._stage(
            messages.withColumn("delivery", delivery_id),
            "parquet",
            max(rows_per_core, _MIN_ROWS_PER_FILE),
        )
        return replay

    @classmethod
    def of_updates(cls, updates: DataFrame, folder: str, deliveries: int) -> Replay:
        """Stage typed population updates, hash-partitioned into deliveries because they have no arrival order."""
        delivery_id = F.pmod(F.hash(*updates.columns), deliveries)
        replay = cls(Folder(updates.sparkSession, folder), "updates", deliveries)
        replay._stage(updates.withColumn("delivery", delivery_id), "parquet")
        return replay

    @classmethod
    def of_files(
        cls,
        files: DataFrame,
        folder: str,
        deliveries: int,
        first_cutoff: datetime | None = None,
    ) -> Replay:
        """Stage population files, batched by modification time, each ``body`` under its :func:`replay_file_name`.

        If ``first_cutoff`` is set, the first delivery contains exactly the files modified at or before it.
        """
        file_count, delivery_id = _bucket_by_range(
            files, F.unix_micros("modified_at"), deliveries
        )
        if first_cutoff:
            delivery_id = F.when(
                F.col("modified_at") <= timestamp_or_now(first_cutoff), 0
            ).otherwise(delivery_id + 1)
            deliveries += 1
        replay = cls(Folder(files.sparkSession, folder), "population-files", deliveries)
        replay._stage_bodies(files.withColumn("delivery", delivery_id), file_count)
        return replay

    def _stage(self, df: DataFrame, file_format: str, rows_per_file: int = 0) -> None:
        path = self._folder.path_of(self._staged)
        codec = "zstd" if file_format == "parquet" else "none"
        df.write.save(
            path,
            file_format,
            partitionBy="delivery",
            maxRecordsPerFile=rows_per_file,
            compression=codec,
        )

    def _stage_bodies(self, files: DataFrame, expected: int) -> None:
        mount_path = self._folder.mounted_path()
        staging_name = self._staged
        if mount_path is None:
            self._stage(files.select("body", "delivery"), "text", rows_per_file=1)
            return

        # Write directly from the tasks, because Hadoop spawns two processes per file on a mounted disk.
        # Task retries are idempotent: they overwrite the same files.
        def write_partition(rows: Iterator[Row]) -> None:
            for delivery_id, file_name, body in rows:
                path = Path(
                    mount_path, staging_name, f"delivery={delivery_id}", file_name
                )
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(body.encode())

        files.select("delivery", replay_file_name(), "body").foreachPartition(
            write_partition
        )
        if (actual := self._folder.file_count(staging_name)) != expected:
            raise OSError(
                f"{actual} of {expected} files arrived in {mount_path}; every executor must share that folder"
            )

    def __iter__(self) -> Replay:
        return self

    def __next__(self) -> int:
        delivery_id = next(self._pending)
        delivery_path = f"{self._staged}/delivery={delivery_id}"
        if self._folder.has(delivery_path):
            self._folder.move(delivery_path, f"{self._name}/delivery-{delivery_id}")
        return delivery_id


def replay_file_name() -> Column:
    """Hash the archived ``file_name`` into a portable file name that Spark does not treat as hidden."""
    return F.concat(F.sha1("file_name"), F.lit(".json"))


def _bucket_by_range(
    df: DataFrame, order_key: Column, num_buckets: int
) -> tuple[int, Column]:
    """Return the row count and an expression that assigns rows to equal-width buckets of ``order_key``."""
    row_count, min_key, max_key = df.agg(
        F.count("*"), F.min(order_key), F.max(order_key)
    ).first()
    if not row_count:
        return 0, F.lit(0)
    fraction = (order_key.cast("double") - float(min_key)) / float(
        max_key - min_key + 1
    )
    return row_count, F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1))
