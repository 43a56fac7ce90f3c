"""Time-ordered per-key operations that stay parallel under key skew.

A window partitioned only by key sorts all of a key's rows in one task. These operators split each
key's rows into time buckets that are sorted independently. A second, small window over a few rows
per bucket then propagates values across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermoledger.functions.times import SECONDS_PER_DAY, periods_since_epoch
from thermoledger.storage import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``order_cols`` of each key's maximum row. Nulls sort lowest, NaN highest.

    This is a plain aggregation, so it is partially aggregated before the shuffle and keeps one
    state row per key when streaming.
    """
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_greatest"))
    return max_df.select(*keys, "_greatest.*")


def join_per_key_results(
    df: DataFrame, results_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join ``df`` to results computed once per distinct value of ``join_keys``.

    The results grow with the input, so they are never broadcast. Adaptive query execution splits
    skewed partitions, such as those caused by a stuck clock repeating one timestamp.
    """
    return df.join(results_df.hint("merge"), join_keys, "left")


def with_lead_lag(
    df: DataFrame, keys: Sequence[str], time: str, **offset_specs: tuple[str, int]
) -> DataFrame:
    """Add columns equivalent to ``lead`` and ``lag`` partitioned by ``keys`` and ordered by ``time``.

    Each ``name=(column, offset)`` adds the column's value that many rows later, or earlier if the
    offset is negative. Rows must be unique by key and non-null time, so at whole-second precision
    a daily bucket never exceeds 86,400 rows.
    """
    offsets = [offset for _, offset in offset_specs.values()]
    max_lag = -min(0, *offsets)
    max_lead = max(0, *offsets)
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time)
    # Rows near a bucket boundary are regrouped into a single window partition per key.
    boundary_window = Window.partitionBy(
        *keys, F.when(~F.col("_near_cut"), F.col("_slice"))
    ).orderBy(time)

    def is_near_boundary(lag_offset: int, lead_offset: int) -> Column:
        return (
            F.lag(time, lag_offset).over(bucket_window).isNull()
            | F.lead(time, lead_offset).over(bucket_window).isNull()
        )

    def get_offset_value(name: str, window: WindowSpec) -> Column:
        return F.lead(*offset_specs[name]).over(window)

    first_pass_cols = {
        name: get_offset_value(name, bucket_window) for name in offset_specs
    }
    second_pass_cols = {
        name: F.when(
            F.col("_looks_past_cut"), get_offset_value(name, boundary_window)
        ).otherwise(F.col(name))
        for name in offset_specs
    }
    margin = max_lag + max_lead
    boundary_flags = {
        "_looks_past_cut": is_near_boundary(max_lag, max_lead),
        "_near_cut": is_near_boundary(margin, margin),
    }
    return (
        df.withColumn("_slice", periods_since_epoch(time, SECONDS_PER_DAY))
        .withColumns(boundary_flags | first_pass_cols)
        .withColumns(second_pass_cols)
        .drop("_slice", *boundary_flags)
    )


def with_running_max(
    df: DataFrame,
    key: str,
    order_col: str,
    bucket_expr: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of ``value_col`` per key, up to and including the current row.

    ``order_col`` must be unique within a key, and ``bucket_expr`` must be non-decreasing in that
    order. The input is scanned twice: once for the running maximum within each bucket, and once
    for the maximum of the preceding buckets.
    """
    bucketed_df = df.withColumn("_slice", bucket_expr)
    bucket_window = Window.partitionBy(key, "_slice").orderBy(order_col)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        bucketed_df.groupBy(key, "_slice")
        .agg(F.max(value_col).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_window))
    )
    return (
        bucketed_df.withColumn(output_col, F.max(value_col).over(bucket_window))
        .join(preceding_max_df.hint("merge"), [key, "_slice"], "left")
        .withColumn(output_col, F.greatest(output_col, "_carried"))
        .drop("_slice", "_carried")
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    time_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time_col``.

    ``order_cols`` lists the columns to add from ``right_df``: the timestamp first, then any
    tie-breakers. They are null for unmatched rows. Both sides are unioned and grouped by key and
    timestamp, which avoids a pairwise range join and keeps the work linear in both inputs.
    ``right_df`` is scanned once and ``left_df`` twice.
    """
    right_time_col = order_cols[0]
    left_events = left_df.select(key, time_col, F.lit(True).alias("_asked"))
    right_events = right_df.select(
        key, F.col(right_time_col).alias(time_col), F.struct(*order_cols).alias("_fact")
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True).filter(
        F.isnotnull(key) & F.isnotnull(time_col)
    )
    timeline_df = materialize(
        events.groupBy(key, time_col).agg(
            *(F.max(c).alias(c) for c in ("_asked", "_fact"))
        ),
        "moments",
    )
    results_df = with_running_max(
        timeline_df,
        key,
        time_col,
        periods_since_epoch(time_col, SECONDS_PER_DAY),
        "_fact",
        "_answer",
    ).filter("_asked")
    return join_per_key_results(
        left_df, results_df.select(key, time_col, "_answer.*"), [key, time_col]
    )
