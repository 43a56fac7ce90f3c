"""Append-only streaming exports to Parquet folders.

Exports use Spark's file sink, which commits each batch's files atomically to a metadata log. Reading
the folder through Spark therefore returns every row exactly once, even after failures and restarts.
Each row identifies its source message by ``msg_partition`` and ``msg_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoledger.operators.live import VIEW_COLUMNS, join_population
from thermoledger.operators.readings import (
    READING_COLUMNS,
    READING_SCHEMA,
    parse_messages,
    valid_readings,
)
from thermoledger.streaming.queries import build_stream_writer
from thermoledger.streaming.repeats import deduplicate_stream

_POSITION_COLUMNS = ("msg_partition", "msg_offset")
_POSITION_SCHEMA = "msg_partition INT, msg_offset BIGINT"


class _Export:
    name: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self.output_folder = f"{folder}/output"

    def read(self) -> DataFrame:
        """Read all rows exported so far."""
        return self._spark.read.schema(self.schema).parquet(self.output_folder)

    def _append(self, df: DataFrame, *partition_columns: str) -> StreamingQuery:
        writer = build_stream_writer(df, self.name, self._checkpoint)
        return writer.start(
            self.output_folder, "parquet", partitionBy=list(partition_columns)
        )


class Quarantine(_Export):
    """Routes messages to the ``outcome=clean`` and ``outcome=quarantine`` partitions.

    A single sink writes both, so each message is parsed once and the partitions are committed together.
    """

    name = "quarantine"
    schema = (
        f"{_POSITION_SCHEMA}, received_at TIMESTAMP_LTZ, {READING_SCHEMA}, reject_reason STRING, "
        "raw_xml STRING, outcome STRING"
    )

    def start(self, messages: DataFrame) -> StreamingQuery:
        is_rejected = F.col("reject_reason").isNotNull()
        classified_messages = parse_messages(messages).select(
            *_POSITION_COLUMNS,
            "received_at",
            *READING_COLUMNS,
            "reject_reason",
            F.when(is_rejected, F.col("raw_xml")).alias("raw_xml"),
            F.when(is_rejected, "quarantine").otherwise("clean").alias("outcome"),
        )
        return self._append(classified_messages, "outcome")

    def clean(self) -> DataFrame:
        return (
            self.read()
            .filter("outcome = 'clean'")
            .select(*_POSITION_COLUMNS, *READING_COLUMNS)
        )

    def rejected(self) -> DataFrame:
        quarantined = self.read().filter("outcome = 'quarantine'")
        return quarantined.select(
            *_POSITION_COLUMNS, "received_at", "reject_reason", "raw_xml"
        )


class UniquePayloads(_Export):
    """Exports parsed messages, deduplicated by exact payload.

    Duplicates can arrive arbitrarily late, so ids are kept in state indefinitely.
    """

    name = "unique_payloads"
    schema = f"id STRING, {_POSITION_SCHEMA}, {READING_SCHEMA}"

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._append(
            deduplicate_stream(
                parse_messages(messages).select(
                    "id", *_POSITION_COLUMNS, *READING_COLUMNS
                )
            )
        )


class EnrichedReadings(_Export):
    """Exports each valid reading joined with the country and population of every place with that city name."""

    name = "enriched_readings"
    schema = (
        f"{_POSITION_SCHEMA}, timestamp TIMESTAMP_LTZ, country STRING, city STRING, "
        "population DOUBLE, celsius DOUBLE, fahrenheit DOUBLE"
    )

    def start(self, messages: DataFrame, population: DataFrame) -> StreamingQuery:
        """Start the export. ``population`` is re-evaluated for every batch, so pass a materialized table."""
        enriched = join_population(valid_readings(messages), population)
        return self._append(enriched.select(*_POSITION_COLUMNS, *VIEW_COLUMNS))
