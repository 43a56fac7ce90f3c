"""Defines and estimates the partitioned tables of a Katz backoff model.

N-grams are bucketed by context and co-located with that context's backoff weight, so a single
lookup returns either a token's probability or the backoff weight.

Frequent contexts would skew the buckets, so their n-grams are spread over all buckets. Those
contexts and the frequent n-grams are broadcast to every task, so any bucket can serve lookups for
them. An entry is frequent if its count exceeds a quarter of the average token count per bucket,
so there are at most four per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.batches import BatchIterator, lengths_to_offsets, splitmix64
from thermoledger.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Columns,
    BucketGroup,
    read_all_records,
    hash_partition,
    route_to_buckets,
    iter_record_chunks,
    pack_bucket,
    map_buckets,
    plan_bucket_groups,
)
from thermoledger.llm.scratch import ScratchSpace
from thermoledger.llm.vocabulary import (
    FIRST_WORD,
    START,
    UNKNOWN,
    TokenBlock,
    WordCounts,
    iter_blocks,
    extend_keys,
    group_indices,
    hash_records,
    sum_by_key,
    merge_counts,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
_BROADCAST_BUCKET = -1


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return Katz discount factors by count, where ``count_of_counts[r]`` is the number of n-grams seen r times.

    Falls back to an absolute discount of 0.5 where the counts of counts are too irregular to give a
    factor between 0 and 1, as in a tiny or heavily duplicated corpus.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
            / count_of_counts[1]
        )
        factors = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
    is_valid = (cutoff_ratio < 1) & (factors > 1e-9) & (factors < 1 - 1e-9)
    return np.concatenate([[0], np.where(is_valid, factors, 1 - 0.5 / counts), [1]])


def _apply_discounts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def _denominators(totals: np.ndarray, discounted_totals: np.ndarray) -> np.ndarray:
    """Return the context totals, adding 1 where nothing was discounted to reserve mass for unseen words."""
    return totals + (discounted_totals >= totals)


def extract_ngrams(block: TokenBlock, order: int) -> Columns:
    """Return the n-gram ending at each token, left-padded with START at the beginning of a document."""
    columns = [block.tokens]
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = START
    return columns


def _filter_records(columns: Columns, selector: np.ndarray) -> Columns:
    return [column[selector] for column in columns]


def _group_indices_by_word(indices: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Reorder ``indices`` so that each common word forms a contiguous run, which compresses well."""
    return indices[
        np.argsort(np.minimum(words[indices], 0xFFFF).astype(np.uint16), kind="stable")
    ]


def _find_record_indices(records: Columns, keys: np.ndarray) -> np.ndarray:
    return pd.Index(hash_records(records)).get_indexer(keys)


@dataclass(frozen=True)
class Unigrams:
    """The unigram model. All probability mass freed by discounting is assigned to the unknown word."""

    words: WordCounts

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        counts = self.words.counts
        words_per_count = self.words.words
        factors = good_turing_discounts(
            np.array(
                [
                    words_per_count[counts == count].sum()
                    for count in range(MAX_DISCOUNTED_COUNT + 2)
                ]
            )
        )
        discounted_total = _apply_discounts(counts, factors) @ words_per_count
        denominator = _denominators(self.words.tokens, discounted_total)
        return (
            np.where(
                ids == UNKNOWN,
                denominator - discounted_total,
                _apply_discounts(self.words.of(ids), factors),
            )
            / denominator
        )

    def frequent(self, threshold: float) -> Columns:
        counts = self.words.counts.repeat(
            self.words.words * (self.words.counts > threshold)
        )
        return [FIRST_WORD + np.arange(len(counts)), counts]


@dataclass(frozen=True)
class OrderMetadata:
    """Per-order metadata sent to every task: discount factors, frequent n-grams and frequent contexts."""

    order: int
    buckets: int
    factors: np.ndarray
    ngrams: Columns
    contexts: Columns

    def ask(
        self,
        ngrams: Columns,
        requester_ids: np.ndarray,
        *extra_columns: np.ndarray,
        share: BucketGroup = BucketGroup(),
    ) -> pa.RecordBatch:
        """Pack (requester_id, *extra_columns, *ngram) lookup requests, routing each to a bucket that can serve it."""
        hashes = hash_records(ngrams[:-1])
        skewed_indices = np.flatnonzero(
            _find_record_indices(self.contexts[: self.order - 1], hashes) >= 0
        )
        words = ngrams[-1][skewed_indices]
        hashes[skewed_indices] = ngram_hashes = extend_keys(
            hashes[skewed_indices], words
        )
        can_use_any_bucket = np.logical_or.reduce(
            [column == UNKNOWN for column in ngrams[:-1]]
        )
        can_use_any_bucket[skewed_indices] = (words == UNKNOWN) | (
            _find_record_indices(self.ngrams[: self.order], ngram_hashes) >= 0
        )
        hashes[can_use_any_bucket] = splitmix64(requester_ids[can_use_any_bucket])
        return hash_partition(
            [requester_ids, *extra_columns, *ngrams], hashes, self.buckets, share
        )


class BucketIndex:
    """In-memory lookup index for one bucket of one order, including the broadcast frequent entries."""

    def __init__(
        self,
        metadata: OrderMetadata,
        ngram_payloads: list[bytes],
        context_payloads: list[bytes],
    ):
        def read_with_frequent(payloads: list[bytes], frequent: Columns) -> Columns:
            return [
                np.concatenate(parts)
                for parts in zip(read_all_records(payloads, len(frequent)), frequent)
            ]

        *ngrams, counts = read_with_frequent(ngram_payloads, metadata.ngrams)
        *contexts, denominators, weights = read_with_frequent(
            context_payloads, metadata.contexts
        )
        self._ngrams = pd.Index(hash_records(ngrams))
        self._contexts = pd.Index(hash_records(contexts))
        # Append a default value to each array for lookup misses (index -1).
        self._counts = np.append(_apply_discounts(counts, metadata.factors), 0)
        self._denominators = np.append(denominators, 1)
        self._weights = np.append(weights.view(np.float64), 1)

    def look_up(self, ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return a hit mask and, per n-gram, its probability on a hit or its context's backoff weight on a miss."""
        keys = hash_records(ngrams[:-1])
        context_indices = self._contexts.get_indexer(keys)
        counts = self._counts[self._ngrams.get_indexer(extend_keys(keys, ngrams[-1]))]
        return counts > 0, np.where(
            counts > 0,
            counts / self._denominators[context_indices],
            self._weights[context_indices],
        )


@dataclass(frozen=True)
class OrderTables:
    """Materialised packed blocks of (*ngram, count) and (*context, denominator, backoff weight) for one order."""

    layout: OrderMetadata
    ngrams: DataFrame
    contexts: DataFrame


def _count_ngrams(
    blocks: DataFrame,
    order: int,
    skewed_counts: Columns,
    num_buckets: int,
    skew_threshold: float,
    min_count: int,
) -> DataFrame:
    """Return packed blocks of (*ngram, count, context total), each with its bucket's counts of counts."""
    *skewed_contexts, skewed_totals = skewed_counts

    def count_and_partition(batches: BatchIterator) -> BatchIterator:
        for block in iter_blocks(batches):
            is_training = block.training > 0
            training_block = block._replace(
                lengths=block.lengths[is_training],
                tokens=block.tokens[is_training.repeat(block.lengths)],
            )
            *ngrams, counts = sum_by_key(
                extract_ngrams(training_block, order),
                np.ones(len(training_block.tokens), np.int64),
            )
            hashes = hash_records(ngrams[:-1])
            skewed_indices = np.flatnonzero(
                _find_record_indices(skewed_contexts, hashes) >= 0
            )
            hashes[skewed_indices] = extend_keys(
                hashes[skewed_indices], ngrams[-1][skewed_indices]
            )
            yield hash_partition([*ngrams, counts], hashes, num_buckets)

    def aggregate_bucket(bucket: int, payloads: Iterator[bytes]) -> BatchIterator:
        merged_counts = merge_counts(payloads)
        # Ordering by context makes the context and total columns compress well.
        by_context, starts = group_indices(hash_records(merged_counts[:-2]))
        *ngrams, counts = _filter_records(merged_counts, by_context)
        match_indices = _find_record_indices(
            skewed_contexts, hash_records(_filter_records(ngrams[:-1], starts))
        )
        totals = np.where(
            match_indices >= 0,
            skewed_totals[match_indices],
            np.add.reduceat(counts, starts),
        )
        totals = totals.repeat(np.diff(starts, append=len(counts)))
        for target_bucket, mask in (
            (bucket, counts <= skew_threshold),
            (_BROADCAST_BUCKET, counts > skew_threshold),
        ):
            if mask.any():
                count_of_counts = np.bincount(
                    np.minimum(counts[mask], MAX_DISCOUNTED_COUNT + 2),
                    minlength=MAX_DISCOUNTED_COUNT + 3,
                )
                indices = _group_indices_by_word(
                    np.flatnonzero(mask & (counts >= min_count)), ngrams[-2]
                )
                yield pack_bucket(
                    target_bucket, _filter_records([*ngrams, counts, totals], indices)
                ).append_column("kinds", [count_of_counts])

    partial_counts = route_to_buckets(
        blocks.select("payload").mapInArrow(count_and_partition, PACKED_BLOCK_SCHEMA),
        num_buckets,
    )
    return map_buckets(
        partial_counts, aggregate_bucket, f"{PACKED_BLOCK_SCHEMA}, kinds array<long>"
    )


def _compute_context_sums(
    ngram_counts: DataFrame,
    factors: np.ndarray,
    lower_order: OrderTables | Unigrams,
    num_buckets: int,
) -> DataFrame:
    """Return packed per-context partial sums of discounted counts and of the same words' lower-order probabilities."""

    def pack_partial_sums(
        context: Columns,
        counts: np.ndarray,
        totals: np.ndarray,
        lower_probs: np.ndarray,
    ) -> pa.RecordBatch:
        *context, totals, discounted_totals, lower_probs = sum_by_key(
            [*context, totals], _apply_discounts(counts, factors), lower_probs
        )
        return hash_partition(
            [
                *context,
                totals,
                discounted_totals.view(np.int64),
                lower_probs.view(np.int64),
            ],
            hash_records(context),
            num_buckets,
        )

    def read_chunks(batches: BatchIterator) -> Iterator[Columns]:
        return iter_record_chunks(
            payload.as_py() for batch in batches for payload in batch["payload"]
        )

    if isinstance(lower_order, Unigrams):

        def sum_map_side(batches: BatchIterator) -> BatchIterator:
            for *context, words, counts, totals in read_chunks(batches):
                yield pack_partial_sums(
                    context, counts, totals, lower_order.probabilities(words)
                )

        return ngram_counts.select("payload").mapInArrow(
            sum_map_side, PACKED_BLOCK_SCHEMA
        )

    metadata = lower_order.layout

    def build_requests(batches: BatchIterator) -> BatchIterator:
        for first_tokens, *suffix, counts, totals in read_chunks(batches):
            yield metadata.ask(suffix, first_tokens, counts, totals)

    def look_up_and_sum(
        _: int, payloads: Iterator[bytes], *table_payloads: list[bytes]
    ) -> BatchIterator:
        # A suffix is at least as frequent as its n-gram, so it is present in the lower-order table.
        index = BucketIndex(metadata, *table_payloads)
        for first_tokens, counts, totals, *suffix in iter_record_chunks(payloads):
            yield pack_partial_sums(
                [first_tokens, *suffix[:-1]], counts, totals, index.look_up(suffix)[1]
            )

    requests = route_to_buckets(
        ngram_counts.select("payload").mapInArrow(build_requests, PACKED_BLOCK_SCHEMA),
        num_buckets,
    )
    return map_buckets(
        requests,
        look_up_and_sum,
        PACKED_BLOCK_SCHEMA,
        lower_order.ngrams,
        lower_order.contexts,
    )


def _merge_context_sums(sums: Columns) -> Columns:
    *context, discounted_totals, lower_probs = sums
    *context, discounted_totals, lower_probs = sum_by_key(
        context, discounted_totals.view(np.float64), lower_probs.view(np.float64)
    )
    return [*context, discounted_totals.view(np.int64), lower_probs.view(np.int64)]


def _sums_to_backoff_weights(sums: Columns) -> Columns:
    """Compute backoff weights that give each context's unseen words exactly the mass freed by discounting."""
    *context, totals = sums[:-2]
    discounted_totals, lower_probs = (column.view(np.float64) for column in sums[-2:])
    denominators = _denominators(totals, discounted_totals)
    weights = (
        (denominators - discounted_totals)
        / denominators
        / np.maximum(1 - lower_probs, np.finfo(float).eps)
    )
    # Most weights repeat, so sorting by weight greatly improves compression.
    return _filter_records(
        [*context, denominators, weights.view(np.int64)], np.argsort(weights)
    )


def _compute_backoff_weights(
    sums: DataFrame, order: int, skewed_counts: Columns
) -> DataFrame:
    """Return packed blocks of backoff weights for one bucket group.

    Frequent contexts also have n-grams in other bucket groups, so they are left as partial sums.
    """

    def compute_bucket_weights(bucket: int, payloads: Iterator[bytes]) -> BatchIterator:
        merged_sums = _merge_context_sums(read_all_records(payloads, order + 2))
        is_frequent = (
            _find_record_indices(
                skewed_counts[:-1], hash_records(merged_sums[: order - 1])
            )
            >= 0
        )
        if not is_frequent.all():
            yield pack_bucket(
                bucket,
                _sums_to_backoff_weights(_filter_records(merged_sums, ~is_frequent)),
            )
        if is_frequent.any():
            yield pack_bucket(
                _BROADCAST_BUCKET, _filter_records(merged_sums, is_frequent)
            )

    return map_buckets(sums, compute_bucket_weights, PACKED_BLOCK_SCHEMA)


def _split_off_frequent(
    table: DataFrame, num_columns: int
) -> tuple[DataFrame, Columns]:
    is_broadcast = F.col("bucket") == _BROADCAST_BUCKET
    payloads = [
        bytes(row.payload)
        for row in table.where(is_broadcast).select("payload").collect()
    ]
    return table.where(~is_broadcast), read_all_records(payloads, num_columns)


def estimate_orders(
    blocks: DataFrame,
    unigrams: Unigrams,
    num_documents: int,
    num_buckets: int,
    min_counts: list[int],
    scratch: ScratchSpace,
) -> list[OrderTables]:
    """Estimate tables for orders 2 and up, one per ``min_counts`` entry, from ``num_documents`` training documents."""
    skew_threshold = max(unigrams.words.tokens / (4 * num_buckets), *min_counts)
    lower_order, frequent_ngrams, tables = (
        unigrams,
        unigrams.frequent(skew_threshold),
        [],
    )
    for order, min_count in enumerate(min_counts, start=2):
        skewed_counts = [
            np.append(column, value)
            for column, value in zip(
                frequent_ngrams, [*[START] * (order - 1), num_documents]
            )
        ]
        ngram_counts = scratch.write_packed(
            _count_ngrams(
                blocks, order, skewed_counts, num_buckets, skew_threshold, min_count
            ),
            f"{order}-grams",
        )
        count_of_counts = ngram_counts.agg(
            *(F.sum(F.col("kinds")[count]) for count in range(MAX_DISCOUNTED_COUNT + 2))
        ).first()
        factors = good_turing_discounts(
            np.array([num_ngrams or 0 for num_ngrams in count_of_counts])
        )
        weight_tables = []
        # Bigram sums are pre-aggregated map-side, so their shuffle is small enough for a single bucket group.
        for bucket_group in (
            plan_bucket_groups(blocks.sparkSession, num_buckets)
            if order > 2
            else [BucketGroup()]
        ):
            sums = route_to_buckets(
                _compute_context_sums(
                    bucket_group.of(ngram_counts), factors, lower_order, num_buckets
                ),
                num_buckets,
            )
            weight_tables.append(
                scratch.write_packed(
                    _compute_backoff_weights(sums, order, skewed_counts),
                    f"{order}-gram-contexts",
                )
            )

        ngrams, frequent_ngrams = _split_off_frequent(ngram_counts, order + 1)
        contexts, frequent_sums = _split_off_frequent(
            reduce(DataFrame.union, weight_tables), order + 2
        )
        frequent_contexts = _sums_to_backoff_weights(_merge_context_sums(frequent_sums))
        lower_order = OrderTables(
            OrderMetadata(
                order, num_buckets, factors, frequent_ngrams, frequent_contexts
            ),
            ngrams,
            contexts,
        )
        tables.append(lower_order)
    return tables
