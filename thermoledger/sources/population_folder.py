"""Batch and streaming readers for the landing folder of JSON population files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.functions.payloads import decode_payload
from thermoledger.operators.population_files import parse_updates
from thermoledger.sources.topic import ANY_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)


def _decode_files(files: DataFrame) -> DataFrame:
    return files.select("path", decode_payload("content").alias("body"))


def read_existing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and full ``body`` of the files currently under a folder."""
    return _decode_files(
        spark.read.load(
            folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream existing and new files from a folder, regardless of file age.

    Spark emits no row for an empty file and treats names starting with ``_`` or ``.`` as hidden.
    """
    reader = spark.readStream.options(**ANY_FILE_AGE)
    return _decode_files(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True)
    )


def watch_population_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream typed population updates from the folder's files. Multiline JSON is supported.

    Unreadable files are skipped. They are counted in the query's observed metric
    ``population_files`` and listed by :class:`~thermoledger.streaming.drift.DriftReport`.
    """
    updates = parse_updates(watch_files(spark, folder).select("body"))
    observed_updates = updates.observe(
        "population_files", F.count_if(~F.col("readable")).alias("unreadable")
    )
    return observed_updates.filter("readable").drop("readable")
