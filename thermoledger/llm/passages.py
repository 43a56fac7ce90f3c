"""Assigns each passage of a document to the reference shard it must be compared with.

A window's anchor is its minimum-hash shingle (winnowing; Schleimer et al., 2003). Identical windows
have the same anchor, so bucketing by anchor co-locates them, and a window with a unique anchor
cannot be a duplicate. A bucket (the ``home`` column) is a word range in one of the texts containing
that anchor, which keeps the windows of a shared passage together.

A hot anchor would skew its bucket, so its windows are re-anchored on their full content. All
occurrences of such an anchor are then identical, and two of them suffice as the reference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.batches import (
    BatchIterator,
    build_hashed_vocabulary,
    build_list_array,
    lengths_to_offsets,
    positions_within_segments,
    find_run_boundaries,
    splitmix64,
    split_words,
    split_batches_by_text_size,
)
from thermoledger.llm.scratch import ScratchSpace

# A bucket receives at most _WORDS_PER_BUCKET anchors, each with at most _HOT_ANCHOR_THRESHOLD reference runs.
_WORDS_PER_BUCKET = 512
_HOT_ANCHOR_THRESHOLD = 16
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(
    texts_df: DataFrame, window_size: int, shingle_size: int
) -> DataFrame:
    """Return one row per run of windows, ``first`` to ``last``, that share an anchor occurrence."""

    def compute_runs(batches: BatchIterator) -> BatchIterator:
        for batch in split_batches_by_text_size(batches):
            words, lengths = split_words(batch["text"])
            window_counts = np.maximum(lengths - window_size + 1, 0)
            if not window_counts.any():
                continue
            vocabulary, codes = build_hashed_vocabulary(words)
            word_hashes = vocabulary[codes]
            shingle_hashes = np.zeros(len(codes) - shingle_size + 1, np.uint64)
            for offset in range(shingle_size):
                shingle_hashes *= _HASH_BASE
                shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
            sort_keys = (splitmix64(shingle_hashes) & ~_LOW_32_BITS_MASK) | np.arange(
                len(shingle_hashes), dtype=np.uint64
            )
            rows = np.repeat(np.arange(len(window_counts)), window_counts)
            positions = positions_within_segments(window_counts)
            anchor_indices = (
                _sliding_minimum(sort_keys, window_size - shingle_size + 1)[
                    lengths_to_offsets(lengths)[rows] + positions
                ]
                & _LOW_32_BITS_MASK
            )
            boundaries = find_run_boundaries(anchor_indices)
            first_windows = boundaries[:-1]
            last_windows = boundaries[1:] - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows[first_windows]),
                    "start": batch["start"].take(rows[first_windows]),
                    "first": positions[first_windows].astype(np.int32),
                    "last": positions[last_windows].astype(np.int32),
                    "anchor": shingle_hashes[anchor_indices[first_windows]].view(
                        np.int64
                    ),
                }
            )

    schema = "key binary, start long, first int, last int, anchor long"
    return texts_df.select("key", "start", "text").mapInArrow(compute_runs, schema)


def _merge_runs_into_passages(batches: BatchIterator) -> BatchIterator:
    """Merge each text's adjacent runs with the same bucket and reference flag into passages."""
    for batch in split_batches_by_text_size(batches):
        words, lengths = split_words(batch["text"])
        rows = np.repeat(
            np.arange(len(lengths)), pc.list_value_length(batch["runs"]).to_numpy()
        )
        run_fields = batch["runs"].flatten().flatten()
        first, last, end, bucket, is_reference = (
            field.to_numpy(zero_copy_only=False) for field in run_fields
        )
        is_boundary = first[1:] != last[:-1] + 1
        for column in (rows, bucket, is_reference):
            is_boundary |= column[1:] != column[:-1]
        first_runs = np.flatnonzero(np.append(True, is_boundary))
        last_runs = np.flatnonzero(np.append(is_boundary, True))
        word_counts = (end[last_runs] - first[first_runs]).astype(np.int64)
        word_indices = np.repeat(
            lengths_to_offsets(lengths)[rows[first_runs]] + first[first_runs],
            word_counts,
        ) + positions_within_segments(word_counts)
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows[first_runs]),
                "start": batch["start"].to_numpy()[rows[first_runs]]
                + first[first_runs],
                "copies": batch["copies"].take(rows[first_runs]),
                "home": bucket[first_runs],
                "reference": is_reference[first_runs],
                "words": word_counts,
                "text": pc.binary_join(
                    build_list_array(word_counts, words.take(word_indices)), " "
                ),
            }
        )


def _route_passages(
    texts_df: DataFrame, window_size: int, shingle_size: int, scratch: ScratchSpace
) -> DataFrame:
    stored_runs_df = scratch.write(
        _find_anchor_runs(texts_df, window_size, shingle_size), "runs"
    )
    # "place" orders occurrences by text first, so that neighbouring anchors map to the same text.
    runs_df = stored_runs_df.withColumn(
        "place",
        F.shiftrightunsigned(F.xxhash64("key"), 2) + F.col("start") + F.col("first"),
    )
    anchors_df = runs_df.groupBy("anchor").agg(
        F.count("*").alias("occurrences"),
        F.min("place").alias("lowest"),
        F.max("place").alias("highest"),
    )
    bucket = F.expr(f"lowest div {_WORDS_PER_BUCKET}")
    if shingle_size == window_size:
        is_reference = F.expr("place IN (lowest, highest)")
    else:
        is_reference = F.expr(
            f"occurrences <= {_HOT_ANCHOR_THRESHOLD} OR lowest = highest"
        )
        bucket = F.when(is_reference, bucket).otherwise(-1)
    repeated_anchors_df = scratch.write(anchors_df.filter("occurrences > 1"), "anchors")
    run = F.struct(
        "first",
        "last",
        (F.col("last") + window_size).alias("end"),
        bucket.alias("home"),
        is_reference.alias("reference"),
    )
    routes_df = (
        runs_df.join(repeated_anchors_df, "anchor")
        .groupBy("key", "start")
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )
    routes_df = scratch.write(routes_df, "routes")
    scratch.drop(stored_runs_df, repeated_anchors_df)

    distinct_df = texts_df.groupBy("key", "start").agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )
    schema = "key binary, start long, copies long, home long, reference boolean, words long, text string"
    passages_df = scratch.write(
        distinct_df.join(routes_df, ["key", "start"]).mapInArrow(
            _merge_runs_into_passages, schema
        ),
        "passages",
    )
    scratch.drop(routes_df)
    return passages_df


def find_candidate_passages(
    texts_df: DataFrame, window_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the passages of (key, text) rows that may contain duplicate windows.

    The output columns are key, start, copies, home, reference, words and text.

    Each window belongs to at most one passage. Every duplicate window belongs to one, and appears
    at least twice in the ``reference`` passages of that bucket, counting copies.
    """
    coarse_df = _route_passages(
        texts_df.withColumn("start", F.lit(0).cast("long")),
        window_size,
        -(-window_size // 3),
        scratch,
    )
    # Cap each text at two copies, since more do not change which windows are duplicates.
    hot_passages_df = coarse_df.filter(~F.col("reference")).withColumn(
        "copy", F.expr("explode(sequence(1, least(copies, 2)))")
    )
    return coarse_df.filter("reference").unionByName(
        _route_passages(hot_passages_df, window_size, window_size, scratch)
    )
