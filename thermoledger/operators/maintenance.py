"""Audit a stored history and build change sets to correct it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import (
    MIN_PLAUSIBLE_CELSIUS,
    MAX_PLAUSIBLE_CELSIUS,
)
from thermoledger.functions.times import timestamp_or_now
from thermoledger.operators.history import (
    LINKS_CHANGED,
    ON_TIMELINE,
    VALUE_COLUMNS,
    recompute_intervals,
    with_open_interval,
)
from thermoledger.operators.readings import READING_COLUMNS, parse_payloads
from thermoledger.operators.timeline import join_per_key_results, with_lead_lag
from thermoledger.storage import materialize

# Absolute tolerance for comparing reparsed temperatures with stored values.
_TEMPERATURE_TOLERANCE = 1e-9


def audit_history(history: DataFrame) -> DataFrame:
    """Count the rows per city that leave a gap, overlap their successor or have a stale ``active_flag``.

    A city is ``sound`` if it has no such rows and exactly one active row.
    """
    timeline_rows = history.filter(ON_TIMELINE)
    keys = ["city", "active_from"]
    successors = with_lead_lag(
        timeline_rows.select(*keys).distinct(),
        ["city"],
        "active_from",
        successor=("active_from", 1),
    )
    end = F.col("active_to")
    next_start = F.col("successor")
    is_active = F.col("active_flag")
    return (
        join_per_key_results(timeline_rows, successors, keys)
        .groupBy("city")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(
                end.isNotNull() & (next_start.isNull() | (end < next_start))
            ).alias("gap_rows"),
            F.count_if(
                next_start.isNotNull() & (end.isNull() | (end > next_start))
            ).alias("overlap_rows"),
            F.count_if(is_active).alias("flagged"),
            F.count_if(is_active & next_start.isNotNull()).alias("stale_flags"),
        )
        .withColumn(
            "sound", F.expr("gap_rows + overlap_rows + stale_flags = 0 AND flagged = 1")
        )
    )


def repairs(history: DataFrame) -> DataFrame:
    """Return an ``update``, including the old values, for every row with an incorrect interval or flag."""
    recomputed = recompute_intervals(history.select("id", *VALUE_COLUMNS))
    return recomputed.filter(LINKS_CHANGED).withColumn("change", F.lit("update"))


def build_retractions(
    history: DataFrame,
    low: float = MIN_PLAUSIBLE_CELSIUS,
    high: float = MAX_PLAUSIBLE_CELSIUS,
) -> DataFrame:
    """Build a ``delete`` for each NaN or out-of-range temperature, plus ``update`` rows to close the gaps."""
    celsius = F.col("celsius")
    is_implausible = celsius.isNotNull() & (
        F.isnan(celsius) | ~celsius.between(low, high)
    )
    deletes = history.filter(is_implausible).select(
        "id", *VALUE_COLUMNS, F.lit("delete").alias("change")
    )
    affected_cities = materialize(deletes.select("city").distinct(), "touched-cities")
    remaining = history.filter(~is_implausible).join(
        affected_cities, "city", "left_semi"
    )
    return deletes.unionByName(repairs(remaining).select(*deletes.columns))


def get_expired_rows(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the inactive rows whose validity interval ended at or before ``cutoff``."""
    return history.filter(
        (F.col("active_to") <= timestamp_or_now(cutoff))
        & ~F.col("active_flag").eqNullSafe(True)
    )


def _same_temperature(unit: str) -> Column:
    new, old = F.col(unit), F.col(f"old_{unit}")
    return new.eqNullSafe(old) | (
        F.abs(new - old) <= _TEMPERATURE_TOLERANCE
    ).eqNullSafe(True)


def _find_misparsed_rows(history: DataFrame) -> DataFrame:
    """Return the rows that parse differently under the current rules, with open intervals and ``old_city``."""
    stored = history.select(
        "id", "raw_xml", *(F.col(c).alias(f"old_{c}") for c in READING_COLUMNS)
    )
    is_unchanged = (
        F.expr("city <=> old_city AND timestamp <=> old_timestamp")
        & _same_temperature("celsius")
        & _same_temperature("fahrenheit")
    )
    change_type = (
        F.when(F.col("city").isNull(), "rejected")
        .when(F.col("old_city").isNull(), "recovered")
        .otherwise("corrected")
    )
    misparsed = with_open_interval(parse_payloads(stored).filter(~is_unchanged))
    return misparsed.select(
        "id", *VALUE_COLUMNS, change_type.alias("change"), "old_city"
    )


def reparse_corrections(history: DataFrame) -> DataFrame:
    """Reparse every stored payload and return the changed rows with their new values.

    ``change`` is ``rejected``, ``recovered`` or ``corrected`` for rows whose reading differs, and
    ``relinked`` for other rows in their old or new cities whose interval or flag changes.
    """
    misparsed = materialize(_find_misparsed_rows(history), "misread-rows")
    affected_cities = misparsed.select(
        F.explode(F.array("old_city", "city")).alias("city")
    ).distinct()
    corrections = misparsed.drop("old_city")
    other_rows = (
        history.select("id", *VALUE_COLUMNS, F.lit("relinked").alias("change"))
        .join(materialize(affected_cities, "touched-cities"), "city", "left_semi")
        .join(corrections.select("id"), "id", "left_anti")
    )
    return (
        recompute_intervals(corrections.unionByName(other_rows))
        .filter(f"change != 'relinked' OR {LINKS_CHANGED}")
        .select(*corrections.columns)
        .unionByName(corrections.filter(f"NOT {ON_TIMELINE}"))
    )
