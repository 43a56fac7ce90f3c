"""Data quality reports for the topic: rejections, duplicates, conflicts, delays and XML structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.functions.markup import xml_paths
from thermoledger.functions.times import utc_day, whole_seconds_between
from thermoledger.operators.history import distinct_readings, stored_ids
from thermoledger.operators.live import is_recent
from thermoledger.operators.readings import (
    READING_COLUMNS,
    decode,
    parse_messages,
    valid_readings,
)
from thermoledger.operators.timeline import with_running_max
from thermoledger.storage import materialize

# Offsets are unique, so this also bounds the number of messages per slice.
OFFSETS_PER_SLICE = 1 << 20

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# Approximate delay percentiles have a relative rank error of at most 1 / accuracy.
_DELAY_ACCURACY = 5_000


def profile_element_paths(messages: DataFrame) -> DataFrame:
    """Return each XML element path in the well-formed payloads, with counts and first and last seen times."""
    return (
        decode(messages)
        .select("received_at", F.inline_outer(xml_paths("raw_xml")))
        .filter("path IS NOT NULL")
        .groupBy("path")
        .agg(
            F.count("*").alias("messages"),
            F.sum("occurrences").alias("elements"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def daily_validation_summary(messages: DataFrame) -> DataFrame:
    """Return the daily message count, distinct payload count and share for each reject reason and ``valid``."""
    per_payload = parse_messages(messages).groupBy(
        utc_day("received_at").alias("day"),
        F.coalesce("reject_reason", F.lit("valid")).alias("outcome"),
        "id",
    )
    return (
        per_payload.count()
        .groupBy("day", "outcome")
        .agg(F.sum("count").alias("messages"), F.count("*").alias("payloads"))
        .withColumn(
            "share",
            F.col("messages") / F.sum("messages").over(Window.partitionBy("day")),
        )
    )


def sender_quality(messages: DataFrame) -> DataFrame:
    """Report rejected and duplicate counts, top reject reason and last valid message time per ``msg_key``."""
    per_outcome = (
        parse_messages(messages)
        .groupBy("msg_key", "reject_reason")
        .agg(
            F.count("*").alias("sent"),
            F.count_distinct("id").alias("payloads"),
            F.max("received_at").alias("last_at"),
        )
    )
    sent_count = F.col("sent")
    is_rejected = F.col("reject_reason").isNotNull()
    most_frequent_first = F.when(
        is_rejected, F.struct(-sent_count, F.col("reject_reason"))
    )
    # Each payload has exactly one outcome, so distinct payload counts are additive across outcomes.
    return per_outcome.groupBy("msg_key").agg(
        F.sum(sent_count).alias("messages"),
        F.sum(F.when(is_rejected, sent_count).otherwise(0)).alias("rejected"),
        F.sum(sent_count - F.col("payloads")).alias("repeats"),
        F.min_by("reject_reason", most_frequent_first).alias("top_reason"),
        F.max(F.when(~is_rejected, F.col("last_at"))).alias("last_valid_at"),
    )


def find_duplicate_payloads(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return the payloads that were delivered more than once or already exist in the history."""
    deliveries = (
        decode(messages)
        .groupBy("id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return (
        deliveries.join(
            stored_ids(history).withColumn("already_stored", F.lit(True)), "id", "left"
        )
        .fillna({"already_stored": False})
        .filter("deliveries > 1 OR already_stored")
    )


def find_conflicting_readings(messages: DataFrame) -> DataFrame:
    """Return the (city, timestamp) pairs for which distinct payloads report different temperatures."""
    readings = distinct_readings(messages).filter("city IS NOT NULL")
    return (
        readings.groupBy(*READING_COLUMNS)
        .count()
        .groupBy("city", "timestamp")
        .agg(
            F.sum("count").alias("payloads"),
            F.count("*").alias("variants"),
            F.min("celsius").alias("min_celsius"),
            F.max("celsius").alias("max_celsius"),
        )
        .filter("variants > 1")
    )


def summarise_late_arrivals(
    messages: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Count the readings per city that arrived out of order, too old for the live view, or future-dated."""
    readings = materialize(
        valid_readings(messages).select(
            "city", "msg_offset", "timestamp", "received_at"
        ),
        "arrivals",
    )
    offset_slice = F.expr(f"msg_offset DIV {int(offsets_per_slice)}")
    event_time = F.col("timestamp")
    return (
        with_running_max(
            readings, "city", "msg_offset", offset_slice, "timestamp", "newest_so_far"
        )
        .groupBy("city")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(event_time < F.col("newest_so_far")).alias("out_of_order"),
            F.count_if(~is_recent("received_at")).alias("too_old"),
            F.count_if(event_time > F.col("received_at")).alias("in_future"),
            F.max(whole_seconds_between(event_time, "received_at")).alias(
                "max_delay_seconds"
            ),
        )
    )


def estimated_daily_volume(messages: DataFrame) -> DataFrame:
    """Return daily message counts and HyperLogLog estimates of the distinct payloads and cities."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_PRECISION_BITS))

    return (
        parse_messages(messages)
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            estimate_distinct("id").alias("payloads"),
            estimate_distinct("city").alias("cities"),
        )
    )


def estimated_daily_delays(messages: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 arrival delay per day, in seconds."""
    delay = whole_seconds_between("timestamp", "received_at")
    return (
        valid_readings(messages)
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(delay, [0.5, 0.95, 0.99], _DELAY_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "day",
            "readings",
            "delays[0] AS p50",
            "delays[1] AS p95",
            "delays[2] AS p99",
        )
    )
