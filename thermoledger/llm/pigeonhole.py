"""Finds all pairs of 64-bit fingerprints within a Hamming distance, using the general pigeonhole principle.

If the bits are split into m partitions whose thresholds sum to max_distance - m + 1, then any two
fingerprints within max_distance are within the threshold in some partition; a threshold of -1 skips
a partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every such allocation is
exact, so each fingerprint uses the one with the fewest estimated probes and candidates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.batches import BatchIterator
from thermoledger.llm.scratch import ScratchSpace

FINGERPRINT_BITS = 64
_HISTOGRAM_BITS = 11
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 16
_PROBE_BATCH_SIZE = 500_000
_QUERIES_PER_TASK = 500_000
_TILE_SIZE = 256


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _bit_flip_masks(bits: list[int], n_flips: int) -> np.ndarray:
    """Return all masks with exactly ``n_flips`` of the given bits set."""
    return np.array(
        [sum(1 << bit for bit in subset) for subset in combinations(bits, n_flips)],
        np.uint64,
    ).view(np.int64)


def _histogram_bin_indices(bit_matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return bit_matrix[:, bits] @ (1 << np.arange(len(bits)))


def _aggregate_counts(
    fingerprints_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    n_counters: int,
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the results into ``n_counters`` totals."""

    def count_batches(batches: BatchIterator) -> BatchIterator:
        counts = np.zeros(n_counters)
        for batch in batches:
            counts += count_fn(_to_bit_matrix(batch["fingerprint"].to_numpy())).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    totals = np.zeros(n_counters)
    for cell, total in (
        fingerprints_df.mapInArrow(count_batches, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        totals[cell] = total
    return totals


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Build equal-width partitions by greedily adding the most correlated unassigned bit to each.

    ``cooccurrence[i, j]`` counts fingerprints with bits i and j set. Keeping correlated bits together
    confines skew to a few partitions, which the threshold allocation can then avoid.
    """
    means = np.diag(cooccurrence) / n_fingerprints
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(
        cooccurrence / n_fingerprints - np.outer(means, means)
    ) / np.outer(std_devs, std_devs)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_partitions in range(n_partitions, 0, -1):
        width = len(unassigned) // remaining_partitions
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[partition, fingerprint, t + 1]`` is the cost of threshold t, for t from -1 to the
    maximum distance. The result is indexed [partition, fingerprint].
    """
    n_partitions, n_fingerprints, n_levels = costs.shape
    min_costs = np.full((n_fingerprints, n_levels), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for partition in range(n_partitions):
        for budget in reversed(range(n_levels)):
            option_costs = min_costs[:, budget::-1] + costs[partition, :, : budget + 1]
            choices[partition, :, budget] = option_costs.argmin(axis=1)
            min_costs[:, budget] = option_costs.min(axis=1)
    thresholds = np.zeros((n_partitions, n_fingerprints), np.int64)
    remaining_budget = np.full(n_fingerprints, n_levels - 1)
    for partition in reversed(range(n_partitions)):
        chosen_levels = choices[partition, np.arange(n_fingerprints), remaining_budget]
        thresholds[partition], remaining_budget = (
            chosen_levels - 1,
            remaining_budget - chosen_levels,
        )
    return thresholds


@dataclass(frozen=True)
class _BitPartition:
    """A partition's bits and, for each slice of them, the fraction of fingerprints by value and distance."""

    bits: list[int]
    slices: list[tuple[np.ndarray, np.ndarray]]

    @property
    def mask(self) -> int:
        return int(_bit_flip_masks(self.bits, len(self.bits))[0])

    def costs(
        self, bit_matrix: np.ndarray, n_fingerprints: int, max_distance: int
    ) -> np.ndarray:
        """Estimate the probe and candidate cost of each threshold, assuming independent slices."""
        distance_probs = np.zeros((len(bit_matrix), max_distance + 1))
        distance_probs[:, 0] = 1
        for bits, distance_table in self.slices:
            slice_probs = distance_table[_histogram_bin_indices(bit_matrix, bits)]
            distance_probs = np.stack(
                [
                    (distance_probs[:, : d + 1] * slice_probs[:, d::-1]).sum(axis=1)
                    for d in range(max_distance + 1)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [comb(len(self.bits), d) for d in range(max_distance + 1)]
        )
        return np.pad(
            np.cumsum(
                n_fingerprints * distance_probs + _PROBE_COST * probe_counts, axis=1
            ),
            ((0, 0), (1, 0)),
        )


def _plan_partitions(
    fingerprints_df: DataFrame,
    n_fingerprints: int,
    n_partitions: int,
    max_distance: int,
) -> list[_BitPartition]:
    cooccurrence = _aggregate_counts(
        fingerprints_df,
        lambda matrix: matrix.T.astype(float) @ matrix.astype(float),
        FINGERPRINT_BITS * FINGERPRINT_BITS,
    )
    groups = group_correlated_bits(
        cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS),
        n_fingerprints,
        n_partitions,
    )
    slices_by_group = [
        np.array_split(group, -(-len(group) // _HISTOGRAM_BITS)) for group in groups
    ]
    slices = [bits for group in slices_by_group for bits in group]
    n_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(bit_matrix: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_histogram_bin_indices(bit_matrix, bits), minlength=n_bins)
                for bits in slices
            ]
        )

    histograms = iter(
        _aggregate_counts(
            fingerprints_df, compute_histograms, len(slices) * n_bins
        ).reshape(-1, n_bins)
        / n_fingerprints
    )

    def build_distance_table(width: int, histogram: np.ndarray) -> np.ndarray:
        values = np.arange(1 << width)[:, None]
        bits = list(range(width))
        return np.stack(
            [
                histogram[values ^ _bit_flip_masks(bits, d)].sum(axis=1)
                for d in range(max_distance + 1)
            ],
            axis=1,
        )

    return [
        _BitPartition(
            group,
            [
                (bits, build_distance_table(len(bits), next(histograms)))
                for bits in group_slices
            ],
        )
        for group, group_slices in zip(groups, slices_by_group)
    ]


def _generate_probes(
    fingerprints_df: DataFrame,
    plan: list[_BitPartition],
    n_fingerprints: int,
    max_distance: int,
) -> DataFrame:
    def emit_probes(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            bit_matrix = _to_bit_matrix(fingerprints)
            allocation = allocate_thresholds(
                np.stack(
                    [
                        partition.costs(bit_matrix, n_fingerprints, max_distance)
                        for partition in plan
                    ]
                )
            )
            for partition_index, (partition, thresholds) in enumerate(
                zip(plan, allocation)
            ):
                for radius in range(thresholds.max(initial=-1) + 1):
                    flip_masks = _bit_flip_masks(partition.bits, radius)
                    queries = fingerprints[thresholds >= radius]
                    for chunk in np.array_split(
                        queries, 1 + len(queries) * len(flip_masks) // _PROBE_BATCH_SIZE
                    ):
                        keys = ((chunk & partition.mask)[:, None] ^ flip_masks).ravel()
                        yield pa.record_batch(
                            {
                                "part": np.full(len(keys), partition_index),
                                "key": keys,
                                "fingerprint": chunk.repeat(len(flip_masks)),
                            }
                        )

    # Each fingerprint fans out into many probes, so input file size is a poor estimate of the work.
    n_tasks = max(
        n_fingerprints // _QUERIES_PER_TASK,
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
    )
    return fingerprints_df.repartition(n_tasks, "fingerprint").mapInArrow(
        emit_probes, "part long, key long, fingerprint long"
    )


def _build_index(fingerprints_df: DataFrame, plan: list[_BitPartition]) -> DataFrame:
    """Index fingerprints by their bits in each partition, splitting hot keys into rows of up to ``_TILE_SIZE`` members."""
    keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(partition.mask).cast("long"))
            for partition in plan
        )
    )
    sort_columns = ("part", "key", "fingerprint")
    return (
        fingerprints_df.select(F.posexplode(keys).alias("part", "key"), "fingerprint")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("tile", F.expr(f"monotonically_increasing_id() div {_TILE_SIZE}"))
        .groupBy("part", "key", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .drop("tile")
    )


def default_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return a bit partition count that gives thresholds of about one.

    Uses one partition fewer when random key collisions would cost more than the extra probes.
    """

    def estimate_uniform_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        levels = [
            len(chunk)
            for chunk in np.array_split(range(max_distance + 1), n_partitions)
        ]
        return sum(comb(width, d) for level in levels for d in range(level)) * (
            _PROBE_COST + n_fingerprints / 2**width
        )

    return min(
        max(max_distance // 2, 1), max_distance // 2 + 1, key=estimate_uniform_cost
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return every (fingerprint, other) pair within ``max_distance`` bits, at least once.

    ``fingerprints_df`` should be materialised and deduplicated.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    n_fingerprints = max(fingerprints_df.count(), 1)
    plan = _plan_partitions(
        fingerprints_df,
        n_fingerprints,
        n_partitions or default_partition_count(n_fingerprints, max_distance),
        max_distance,
    )
    index_df = scratch.write(_build_index(fingerprints_df, plan), "index")
    query = F.col("fingerprint")
    matches = F.filter(
        "members",
        lambda other: (other > query)
        & (F.bit_count(other.bitwiseXOR(query)) <= max_distance),
    )
    probes_df = _generate_probes(fingerprints_df, plan, n_fingerprints, max_distance)
    # Force a sort-merge join: Spark estimates the probes' size from the stored fingerprints and would broadcast them.
    return probes_df.join(index_df.hint("merge"), ["part", "key"]).select(
        query, F.explode(matches).alias("other")
    )
