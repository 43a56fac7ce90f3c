"""Prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.scratch import ScratchSpace


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_column``, the sum of ``value`` over the preceding rows in the group (0 for the first row).

    Rows are range-partitioned and each range is summed separately, so a large group is spread over
    many tasks and only its per-range subtotals are combined in a single task. ``df`` is read twice,
    first to find the range boundaries. Null keys form their own group, and rows that tie in
    ``order_by`` are accumulated one at a time.
    """
    partitioned = scratch.write(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.struct(*group_by, F.spark_partition_id().alias("_number"))
        ),
        "ranges",
    )

    def sum_preceding(column: Column, window) -> Column:
        return (
            F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - column
        )

    group_window = Window.partitionBy(
        *(F.col("_range")[key] for key in group_by)
    ).orderBy("_range._number")
    subtotals = partitioned.groupBy("_range").agg(F.sum(value).alias("_subtotal"))
    range_offsets = subtotals.select(
        "_range", sum_preceding(F.col("_subtotal"), group_window).alias("_start")
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    summed = partitioned.join(range_offsets, "_range").withColumn(
        output_column, F.col("_start") + sum_preceding(value, range_window)
    )
    return summed.drop("_range", "_start")
