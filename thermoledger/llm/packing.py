"""Bin-packs pieces into as few fixed-capacity sequences as possible, using exact fills and best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, whose
size is bounded by the capacity regardless of corpus size. Spark then numbers the pieces of each
length and joins them to their planned slots.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.columns import stash_columns, restore_columns, row_hash
from thermoledger.llm.ordering import with_exclusive_prefix_sum
from thermoledger.llm.scratch import ScratchSpace


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences: (length, count) pairs in ``contents`` and ``gap`` unused tokens."""

    gap: int
    sequences: int
    contents: tuple[tuple[int, int], ...]


class _SumIndex:
    """Available piece counts by length, with lookup tables for sums of one, two and three lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(histogram)] = list(histogram.values())
        # _ways[n][total] is the number of ordered n-tuples of available lengths that sum to total.
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in histogram:
            self._change(length, 1)

    def _change(self, length: int, sign: int) -> None:
        """Add (``sign`` 1) or remove (``sign`` -1) a length, updating the sum tables by binomial expansion."""
        previous_ways = self._ways.copy()
        for size, multiplicity, coefficient in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            shifted = self._ways[size, multiplicity * length :]
            shifted += (
                coefficient
                * sign**multiplicity
                * previous_ways[size - multiplicity, : len(shifted)]
            )

    def consume(self, length: int, count: int) -> None:
        self.available[length] -= count
        if not self.available[length]:
            self._change(length, -1)

    def _choices(
        self, total: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples of ``size`` lengths that sum to ``total``.

        The most balanced tuples come first, which saves short pieces for small gaps.
        """
        if not size:
            yield ()
        elif self._ways[size, total]:
            candidates = np.arange(-(-total // size), min(total, max_length) + 1)
            for first in candidates[
                (self._ways[1, candidates] > 0)
                & (self._ways[size - 1, total - candidates] > 0)
            ].tolist():
                for rest in self._choices(total - first, size - 1, first):
                    yield first, *rest

    def complement(self, gap: int, reserved: Counter) -> tuple[int, ...] | None:
        """Return the fewest lengths (at most three) that fill ``gap`` exactly with unreserved pieces, or None."""
        if not gap:
            return ()
        for size in (1, 2, 3):
            for combination in self._choices(gap, size, gap):
                if all(
                    reserved[length] + combination.count(length)
                    <= self.available[length]
                    for length in combination
                ):
                    return combination
        return None


def _find_exact_fill(
    index: _SumIndex, max_length: int, capacity: int
) -> Counter | None:
    """Greedily select pieces, longest first, until at most three more fill the remaining gap exactly."""
    selected, gap = Counter(), capacity
    for length in np.flatnonzero(index.available[: max_length + 1])[::-1].tolist():
        while length <= gap and selected[length] < index.available[length]:
            selected[length] += 1
            gap -= length
            if (complement := index.complement(gap, selected)) is not None:
                return selected + Counter(complement)
    return None


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits, updating identical sequences in bulk."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            position = bisect_left(patterns, (length,))
            gap, num_sequences, contents = (
                patterns.pop(position)
                if position < len(patterns)
                else (capacity, remaining, ())
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    gap - per_sequence * length,
                    num_filled,
                    (*contents, (length, per_sequence)),
                ),
            )
            if contents and num_filled < num_sequences:
                insort(
                    patterns, PackingPattern(gap, num_sequences - num_filled, contents)
                )
            remaining -= num_filled * per_sequence
    return patterns


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover a length histogram: exact fills first, then best fit for the rest.

    Each exact pattern is repeated until it has at least halved the remaining count of some length,
    so the number of patterns is bounded by the capacity times the bit length of a count.
    """
    index = _SumIndex(histogram, capacity)
    patterns = []
    unmatched_counts = {}
    for max_length in sorted(histogram, reverse=True):
        while remaining := int(index.available[max_length]):
            selected = _find_exact_fill(index, max_length, capacity)
            if selected is None:
                unmatched_counts[max_length] = remaining
                index.consume(max_length, remaining)
                break
            num_sequences = min(
                int(index.available[length]) // per_sequence
                for length, per_sequence in selected.items()
            )
            for length, per_sequence in selected.items():
                index.consume(length, num_sequences * per_sequence)
            patterns.append(PackingPattern(0, num_sequences, tuple(selected.items())))
    return patterns + _best_fit_decreasing(unmatched_counts, capacity)


def _build_slot_ranges(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table that maps each length's consecutive piece-number ranges to sequences and offsets."""
    column_names = (
        "slot_length",
        "first_number",
        "end_number",
        "each",
        "first_sequence",
        "first_offset",
    )
    slot_ranges = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.contents:
            start = assigned_counts[length]
            assigned_counts[length] += per_sequence * pattern.sequences
            slot_ranges.append(
                (
                    length,
                    start,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += pattern.sequences
    return pa.table(
        dict(
            zip(
                column_names,
                np.array(slot_ranges, np.int64).reshape(-1, len(column_names)).T,
            )
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, both gapless from 0.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned to slots in
    content-hash order, so the result is deterministic and adjacent pieces are shuffled. Duplicate
    rows each get a slot, other columns may contain nulls, and empty input produces empty output.
    Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces.sparkSession
    scratch = ScratchSpace(spark, "packing")
    stashed = scratch.write(
        stash_columns(
            pieces, length=F.col("length").cast("long"), turn=row_hash(pieces)
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = spark.createDataFrame(
        _build_slot_ranges(plan_patterns(histogram, capacity))
    )

    numbered = with_exclusive_prefix_sum(
        stashed, "number", F.lit(1), ["length"], [F.col("turn")], scratch
    )
    scratch.drop(stashed)
    join_condition = F.expr(
        "length = slot_length AND number >= first_number AND number < end_number"
    )
    return restore_columns(
        numbered.join(F.broadcast(slots), join_condition),
        sequence_id=F.expr("first_sequence + (number - first_number) div each"),
        offset=F.expr("first_offset + (number - first_number) % each * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed pieces into training sequences: (sequence_id, doc_ids, offsets, ids)."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
