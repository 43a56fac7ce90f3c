"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

BatchIterator = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... counted anew in each stretch."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit integers (the SplitMix64 finaliser)."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def build_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """The same rows in tables of about ``rows`` each, none of them empty."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> BatchIterator:
    """The same rows in slices of about ``max_bytes`` of ``text``. A text is never cut."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for first, end in pairwise(find_run_boundaries(starts // max_bytes)):
            yield batch.slice(first, end - first)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, split at ASCII white space, and the number of words in each text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    bounds = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return words.filter(pa.array(filled)), np.diff(lengths_to_offsets(filled)[bounds])


def build_hashed_vocabulary(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of the distinct words, and each word's place among them."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct)),
        coded.indices.to_numpy(),
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[int, BatchIterator], BatchIterator],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Call ``work(key, batches)`` for each value of an integer key, streaming its rows in ``order``.

    The order lets a group's lookup data arrive first and any number of requests stream past it.
    """

    def parts(batches: BatchIterator) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for first, end in pairwise(find_run_boundaries(keys).tolist()):
                yield int(keys[first]), batch.slice(first, end - first)

    def each_group(batches: BatchIterator) -> BatchIterator:
        for value, group in groupby(parts(batches), itemgetter(0)):
            yield from work(value, (batch for _, batch in group))

    return (
        rows.repartition(key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(each_group, schema)
    )
