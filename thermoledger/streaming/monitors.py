"""Streaming queries that maintain tables of per-city metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoledger.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    RECENT_DAYS,
    micros_between,
    utc_hour,
)
from thermoledger.operators.live import READING_RANK, is_recent, latest_per_city
from thermoledger.operators.readings import (
    READING_SCHEMA,
    parse_messages,
    valid_readings,
)
from thermoledger.sinks.versioned import RankedTable
from thermoledger.streaming.queries import publish_updates, build_stream_writer
from thermoledger.streaming.repeats import deduplicate_stream


class LatestReadings:
    """Maintains each city's latest reading in ``table``, exposed as the temp view ``latest_readings``.

    A reading is accepted if it was recent on arrival. Rows for inactive cities never expire.
    """

    def __init__(
        self, spark: SparkSession, folder: str, recent_days: int = RECENT_DAYS
    ):
        self.table = RankedTable(
            spark, f"{folder}/table", READING_SCHEMA, ["city"], READING_RANK
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._recent_days = recent_days

    def start(self, messages: DataFrame) -> StreamingQuery:
        recent_readings = valid_readings(messages).filter(
            is_recent("received_at", self._recent_days)
        )
        latest = latest_per_city(recent_readings)
        return publish_updates(
            latest, self.table, self.table.read, "latest_readings", self._checkpoint
        )


class SilentCities:
    """Tracks cities that have been inactive for more than ``hours``, exposed as the temp view ``silent_cities``.

    Inactivity is measured against the latest arrival time of any message, so a topic-wide pause flags
    no additional cities. A city is removed from the list as soon as it sends another valid reading.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 72):
        schema = (
            "city STRING, last_heard TIMESTAMP_LTZ, timestamp TIMESTAMP_LTZ, celsius DOUBLE, "
            "fahrenheit DOUBLE"
        )
        self._heard = RankedTable(
            spark, f"{folder}/table", schema, ["city"], ["last_heard", *READING_RANK]
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._hours = hours

    def start(self, messages: DataFrame) -> StreamingQuery:
        # Rejected messages are grouped under a null city, whose row only advances the latest arrival time.
        last_seen = (
            parse_messages(messages)
            .groupBy("city")
            .agg(
                F.max("received_at").alias("last_heard"),
                F.max(F.struct(*READING_RANK)).alias("last"),
            )
            .select("city", "last_heard", "last.*")
        )
        return publish_updates(
            last_seen, self._heard, self.read, "silent_cities", self._checkpoint
        )

    def read(self) -> DataFrame:
        last_seen = self._heard.read()
        idle_micros = micros_between(
            "last_heard", last_seen.agg(F.max("last_heard")).scalar()
        )
        return last_seen.filter(
            F.col("city").isNotNull()
            & (idle_micros > self._hours * SECONDS_PER_HOUR * MICROS_PER_SECOND)
        )


class HourlyTemperatures:
    """Maintains the reading count and min, max and mean temperature per city and hour in ``table``.

    Each payload is counted once if it arrives within ``max_delay_hours`` of its event time. Lateness is
    checked per message, because with a watermark one fast clock could cause every station's readings
    to be dropped. Each batch writes only the hours it updates.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 72):
        schema = (
            "city STRING, hour TIMESTAMP_LTZ, readings BIGINT, min_celsius DOUBLE, "
            "max_celsius DOUBLE, mean_celsius DOUBLE"
        )
        # An hour's reading count increases with every update, so the latest aggregate ranks highest.
        rank_columns = ["readings", "min_celsius", "max_celsius", "mean_celsius"]
        self.table = RankedTable(
            spark, f"{folder}/table", schema, ["city", "hour"], rank_columns
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._hours_late = max_delay_hours

    def start(self, messages: DataFrame) -> StreamingQuery:
        is_on_time = (
            micros_between("timestamp", "received_at")
            <= self._hours_late * SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        readings = (
            valid_readings(messages)
            .filter(is_on_time)
            .select("id", "city", utc_hour("timestamp").alias("hour"), "celsius")
        )
        hourly_stats = (
            deduplicate_stream(readings)
            .groupBy("city", "hour")
            .agg(
                F.count("*").alias("readings"),
                F.min("celsius").alias("min_celsius"),
                F.max("celsius").alias("max_celsius"),
                F.avg("celsius").alias("mean_celsius"),
            )
        )
        return (
            build_stream_writer(
                hourly_stats, "hourly_temperatures", self._checkpoint, "update"
            )
            .foreachBatch(lambda batch_df, _: self.table.append(batch_df))
            .start()
        )
