"""Streaming source for station messages, backed by Kafka or a folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.settings import TopicConfig
from thermoledger.sources.archive import MESSAGE_SCHEMA
from thermoledger.storage import Folder

# By default Spark silently ignores files modified over a week before the newest one that it has seen.
ANY_FILE_AGE = {"maxFileAge": "365000d"}

_START_FILE = "start.json"


def subscribe(
    spark: SparkSession, topic: TopicConfig, offsets_folder: str
) -> DataFrame:
    """Stream the topic's messages with columns msg_offset, msg_key, value, received_at and msg_partition.

    Offsets are unique within a partition; folder messages without a partition default to partition 0.
    ``offsets_folder`` must be durable, as a folder subscription persists its starting offsets there.
    """
    if topic.source == "kafka":
        return from_kafka(
            spark.readStream.format("kafka").options(**kafka_options(topic)).load()
        )
    if topic.source == "folder":
        return _subscribe_to_folder(spark, topic, Folder(spark, offsets_folder))
    raise ValueError(f"a topic's source is 'kafka' or 'folder', not {topic.source!r}")


def kafka_options(topic: TopicConfig) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": topic.address,
        "subscribe": topic.name,
        "startingOffsets": topic.start,
        **topic.options,
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        "value",
        F.col("timestamp").alias("received_at"),
        F.col("partition").alias("msg_partition"),
    )


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Stream rows from Parquet files anywhere under a folder, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(**ANY_FILE_AGE | options)
        .parquet(folder, recursiveFileLookup=True)
    )


def _subscribe_to_folder(
    spark: SparkSession, topic: TopicConfig, offsets_folder: Folder
) -> DataFrame:
    if topic.start not in ("earliest", "latest"):
        raise ValueError(
            f"a folder topic starts at 'earliest' or 'latest', not {topic.start!r}"
        )
    topic_path = f"{topic.address}/{topic.name}"
    schema = f"{MESSAGE_SCHEMA}, msg_partition INT"
    default_partition = {"msg_partition": 0}
    if not offsets_folder.has(_START_FILE):
        after_offsets = []
        if topic.start == "latest":
            backlog = (
                spark.read.schema(schema)
                .parquet(topic_path, recursiveFileLookup=True)
                .fillna(default_partition)
            )
            after_offsets = backlog.groupBy("msg_partition").max("msg_offset").collect()
        offsets_folder.publish_text(
            _START_FILE, json.dumps({"after_offsets": after_offsets})
        )

    after_offsets = json.loads(offsets_folder.read_text(_START_FILE))["after_offsets"]
    messages = watch_parquet(spark, topic_path, schema, **topic.options).fillna(
        default_partition
    )
    if not after_offsets:
        return messages
    last_skipped_offset = F.create_map(
        *(F.lit(x) for pair in after_offsets for x in pair)
    )[F.col("msg_partition")]
    return messages.filter(
        last_skipped_offset.isNull() | (F.col("msg_offset") > last_skipped_offset)
    )
