"""Readers for the archive, which stores each table as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoledger.operators.history import HISTORY_SCHEMA

MESSAGE_SCHEMA = (
    "msg_offset BIGINT, msg_key STRING, value BINARY, received_at TIMESTAMP_LTZ"
)
RECORD_SCHEMA = "topic STRING, partition_id INT, partition_offset BIGINT, msg_key STRING, value BINARY, received_at TIMESTAMP_LTZ"
UPDATE_SCHEMA = "city STRING, country STRING, population_m DOUBLE, updated_at_ts STRING"
FILE_SCHEMA = "file_name STRING, body STRING, modified_at TIMESTAMP_LTZ"
LOOKUP_SCHEMA = "lookup_id BIGINT, city STRING, asked_for TIMESTAMP_LTZ"


def _read_table(
    spark: SparkSession, archive_path: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{archive_path}/{table_name}.parquet")


def read_messages(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the messages that stations published to the topic."""
    return _read_table(spark, archive_path, "station_messages", MESSAGE_SCHEMA)


def read_broker_topic(spark: SparkSession, archive_path: str, topic: str) -> DataFrame:
    """Read one topic from the broker log as messages. Offsets are unique within each ``msg_partition``."""
    records = _read_table(spark, archive_path, "broker_records", RECORD_SCHEMA)
    column_mapping = {"partition_id": "msg_partition", "partition_offset": "msg_offset"}
    return (
        records.filter(records.topic == topic)
        .drop("topic")
        .withColumnsRenamed(column_mapping)
    )


def read_history(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read an existing history table, which may have been written by other tools or by hand."""
    return _read_table(spark, archive_path, "reading_history", HISTORY_SCHEMA)


def read_updates(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read population updates that have already been parsed into rows."""
    return _read_table(spark, archive_path, "population_updates", UPDATE_SCHEMA)


def read_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read raw population files, one per row."""
    return _read_table(spark, archive_path, "population_files", FILE_SCHEMA)


def read_lookups(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read point-in-time temperature lookups, each specifying a city and a timestamp."""
    return _read_table(spark, archive_path, "history_lookups", LOOKUP_SCHEMA)
