"""Builds a partitioned vocabulary and encodes a corpus as blocks of word ids.

Words are identified by a 64-bit hash. Ids are assigned in descending frequency order, so they compress
well and an id's count can be looked up in a small histogram of word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.batches import (
    BatchIterator,
    build_hashed_vocabulary,
    coalesce_batches,
    lengths_to_offsets,
    find_run_boundaries,
    splitmix64,
    split_words,
    split_batches_by_text_size,
)
from thermoledger.llm.columns import text_or_empty
from thermoledger.llm.ordering import with_exclusive_prefix_sum
from thermoledger.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    RECORDS_PER_BUCKET,
    Columns,
    read_all_records,
    hash_partition,
    route_to_buckets,
    iter_record_chunks,
    pack_columns,
    map_buckets,
    unpack,
)
from thermoledger.llm.scratch import ScratchSpace

UNKNOWN, START, FIRST_WORD = 0, 1, 2
MAX_BUCKETS = 1 << 18
_END_HASH = np.uint64(0)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK_BYTES = 5 << 20
_LISTED_IDS = 1 << 18


class TokenBlock(NamedTuple):
    """A block of consecutive documents: their numbers, training flags, lengths and concatenated tokens."""

    numbers: np.ndarray
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    @property
    def name(self) -> int:
        """A unique, non-negative block id, hashed from the first document number."""
        return int(splitmix64(self.numbers[:1])[0]) >> 1


def iter_blocks(batches: BatchIterator) -> Iterator[TokenBlock]:
    return (
        TokenBlock(*unpack(payload.as_py()))
        for batch in batches
        for payload in batch["payload"]
    )


def hash_records(columns: Columns) -> np.ndarray:
    """Return a 64-bit hash of each record. The hash is collision-free for a single column."""
    return reduce(extend_keys, columns, np.uint64(_HASH_MULTIPLIER))


def extend_keys(keys: np.ndarray, column: np.ndarray) -> np.ndarray:
    keys = keys + column.view(np.uint64)
    keys *= _HASH_MULTIPLIER
    keys ^= keys >> 29
    return keys


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the start offset of each group of equal keys in that order."""
    # sort is much faster than argsort, so replace each key's low bits with its index and sort the values.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = (order & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    return order, find_run_boundaries(sorted_keys)[:-1]


def sum_by_key(columns: Columns, *values: np.ndarray) -> Columns:
    """Group by ``columns`` and return the distinct keys, followed by the per-key sums of each value column."""
    order, starts = group_indices(hash_records(columns))
    first_indices = order[starts]
    return [
        *(column[first_indices] for column in columns),
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def merge_counts(payloads: Iterator[bytes]) -> Columns:
    """Sum the last column, grouped by the others. Memory scales with the number of distinct keys, not rows."""
    totals: Columns = []
    for chunk in iter_record_chunks(payloads):
        *columns, counts = [
            np.concatenate(parts) for parts in zip(totals, chunk)
        ] or chunk
        totals = sum_by_key(columns, counts)
    return totals


@dataclass(frozen=True)
class WordCounts:
    """Histogram of word counts: ``words[i]`` distinct words each occur ``counts[i]`` times.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts.
    """

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.words)

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self._listed.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _LISTED_IDS)
        counts[rare_indices] = self._searched(ids[rare_indices])
        return counts

    @cached_property
    def _listed(self) -> np.ndarray:
        return self._searched(np.arange(_LISTED_IDS))

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        first_ids = FIRST_WORD + lengths_to_offsets(self.words)[:-1]
        return np.append(0, self.counts)[np.searchsorted(first_ids, ids, side="right")]


def tokenize(
    docs: DataFrame, is_training: Column, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Tokenize ``docs`` and return the materialized documents and blocks tables.

    Documents are (number, doc_id, training, n_tokens), and each block has its own local vocabulary.
    ASCII letters are lowercased, and an end token is appended to every text.
    """
    numbered_docs = docs.select(
        F.monotonically_increasing_id().alias("number"),
        F.col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("training"),
        text_or_empty().alias("text"),
    )

    def build_blocks(batches: BatchIterator) -> BatchIterator:
        for batch in split_batches_by_text_size(batches, _BLOCK_BYTES):
            words, lengths = split_words(pc.ascii_lower(batch["text"]))
            hashes, codes = build_hashed_vocabulary(words)
            tokens = np.insert(codes + 1, np.cumsum(lengths), 0)
            doc_numbers = batch["number"].to_numpy()
            training_mask = batch["training"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                tokens[np.repeat(training_mask, lengths + 1)], minlength=len(hashes) + 1
            )
            doc_metadata = (
                batch.drop_columns("text")
                .append_column("n_tokens", pa.array(lengths + 1))
                .to_struct_array()
            )
            block = TokenBlock(doc_numbers, training_mask, lengths + 1, tokens)
            yield pa.record_batch(
                {
                    "block": [block.name],
                    "documents": pa.ListArray.from_arrays(
                        [0, len(doc_metadata)], doc_metadata
                    ),
                    "words": [pack_columns(np.append(_END_HASH, hashes), counts)],
                    "payload": [pack_columns(*block)],
                }
            )

    document_type = "struct<number long, doc_id long, training boolean, n_tokens long>"
    schema = (
        f"block long, documents array<{document_type}>, words binary, payload binary"
    )
    blocks = scratch.write_packed(
        numbered_docs.mapInArrow(build_blocks, schema), "blocks"
    )
    return scratch.write(blocks.select(F.inline("documents")), "documents"), blocks


@dataclass(frozen=True)
class Vocabulary:
    """A word-to-id mapping. ``table`` holds (hash, id) for every word in the training documents."""

    table: DataFrame
    counts: WordCounts
    buckets: int

    @classmethod
    def count(
        cls, blocks: DataFrame, num_tokens: int, scratch: ScratchSpace
    ) -> Vocabulary:
        parallelism = blocks.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(num_tokens // RECORDS_PER_BUCKET, parallelism), MAX_BUCKETS
        )

        def partition_counts(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                for hashes, counts in map(unpack, batch["words"].to_pylist()):
                    yield hash_partition(
                        [hashes[counts > 0], counts[counts > 0]],
                        hashes[counts > 0],
                        num_buckets,
                    )

        def sum_counts(_: int, payloads: Iterator[bytes]) -> BatchIterator:
            yield pa.record_batch(merge_counts(payloads), ["hash", "count"])

        partial_counts = route_to_buckets(
            blocks.select("words").mapInArrow(partition_counts, PACKED_BLOCK_SCHEMA),
            num_buckets,
        )
        word_counts = scratch.write(
            map_buckets(partial_counts, sum_counts, "hash long, count long"), "words"
        )
        histogram = word_counts.groupBy(F.col("count").alias("times")).count().collect()
        ranked = with_exclusive_prefix_sum(
            word_counts, "rank", F.lit(1), [], [F.desc("count"), F.col("hash")], scratch
        )
        table = scratch.write(
            ranked.select("hash", (F.col("rank") + FIRST_WORD).alias("id")),
            "vocabulary",
        )
        scratch.drop(word_counts)
        return cls(
            table,
            WordCounts(
                *np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
            ),
            num_buckets,
        )

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Return (block, payload) with tokens mapped to vocabulary ids, using one lookup per distinct word per block."""
        num_buckets = self.buckets

        def partition_vocabulary(batches: BatchIterator) -> BatchIterator:
            for batch in coalesce_batches(batches, RECORDS_PER_BUCKET):
                hashes = batch["hash"].to_numpy()
                yield hash_partition(
                    [hashes, batch["id"].to_numpy()], hashes, num_buckets
                )

        def build_requests(batches: BatchIterator) -> BatchIterator:
            for batch in batches:
                for block_id, words in zip(batch["block"].to_pylist(), batch["words"]):
                    hashes, _ = unpack(words.as_py())
                    yield hash_partition(
                        [
                            hashes,
                            np.full(len(hashes), block_id),
                            np.arange(len(hashes)),
                        ],
                        hashes,
                        num_buckets,
                    )

        def lookup_ids(
            _: int, payloads: Iterator[bytes], vocab_payloads: list[bytes]
        ) -> BatchIterator:
            vocab_hashes, ids = read_all_records(vocab_payloads, 2)
            index = pd.Index(vocab_hashes)
            ids = np.append(ids, UNKNOWN)
            for hashes, block_ids, local_ids in iter_record_chunks(payloads):
                yield hash_partition(
                    [block_ids, local_ids, ids[index.get_indexer(hashes)]],
                    block_ids,
                    num_buckets,
                )

        def encode_blocks(
            _: int, payloads: Iterator[bytes], response_payloads: list[bytes]
        ) -> BatchIterator:
            block_ids, local_ids, ids = read_all_records(response_payloads, 3)
            for block in (TokenBlock(*unpack(payload)) for payload in payloads):
                in_block = block_ids == block.name
                local_to_global = np.empty(in_block.sum(), np.int64)
                local_to_global[local_ids[in_block]] = ids[in_block]
                encoded = block._replace(tokens=local_to_global[block.tokens])
                yield pa.record_batch(
                    {"block": [block.name], "payload": [pack_columns(*encoded)]}
                )

        bucketed_vocab = route_to_buckets(
            self.table.mapInArrow(partition_vocabulary, PACKED_BLOCK_SCHEMA),
            num_buckets,
        )
        requests = route_to_buckets(
            blocks.select("block", "words").mapInArrow(
                build_requests, PACKED_BLOCK_SCHEMA
            ),
            num_buckets,
        )
        responses = route_to_buckets(
            map_buckets(requests, lookup_ids, PACKED_BLOCK_SCHEMA, bucketed_vocab),
            num_buckets,
        )
        bucketed_blocks = blocks.select(
            (F.col("block") % num_buckets).alias("bucket"), "payload"
        )
        return map_buckets(
            bucketed_blocks, encode_blocks, "block long, payload binary", responses
        )
