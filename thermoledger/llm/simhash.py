"""Near-duplicate detection with SimHash: fingerprints, similar pairs and connected components.

Both sides of every join grow with the corpus, so all joins are hinted as sort-merge joins. Otherwise
Spark would choose a broadcast join based on the compressed file size, then build a hash table many
times that size in a single process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from thermoledger.llm.batches import (
    BatchIterator,
    lengths_to_offsets,
    positions_within_segments,
    split_words,
    split_batches_by_text_size,
)
from thermoledger.llm.columns import (
    stash_columns,
    deduplicate_by_key,
    restore_columns,
    row_key,
    text_or_empty,
)
from thermoledger.llm.components import find_component_roots
from thermoledger.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_pairs
from thermoledger.llm.scratch import ScratchSpace

_SEED = 42


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words, lengths = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
    )
    buffer = joined.cast(pa.large_binary())[0].as_py()
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    shingle_counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    first_word_idx = np.repeat(
        lengths_to_offsets(lengths)[:-1], shingle_counts
    ) + positions_within_segments(shingle_counts)
    ends = (
        offsets[
            first_word_idx
            + np.repeat(np.minimum(lengths, shingle_words), shingle_counts)
        ]
        - 1
    )
    hashes = [
        xxh64_intdigest(buffer[start:end], _SEED)
        for start, end in zip(offsets[first_word_idx].tolist(), ends.tolist())
    ]
    return np.array(hashes, "<u8"), shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(counts), np.uint64)
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat(
            (hash_bytes[bit // 8] >> bit % 8) & 1, starts, dtype=np.uint32
        )
        fingerprints[non_empty[bit_counts > counts[non_empty] // 2]] |= np.uint64(
            1 << bit
        )
    return fingerprints.view(np.int64)


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's SimHash and return (key, doc_id, fingerprint).

    A fingerprint bit is set if it is set in more than half of the XXH64 shingle hashes. ASCII letters
    are lowercased and words are joined by a single space. A text shorter than a shingle is treated as
    one shingle, and a text with no words has fingerprint zero.
    """
    keyed_docs = docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )

    def fingerprint_batches(batches: BatchIterator) -> BatchIterator:
        for batch in split_batches_by_text_size(batches):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "doc_id": batch["doc_id"],
                    "fingerprint": fingerprints,
                }
            )

    return keyed_docs.mapInArrow(
        fingerprint_batches,
        "key struct<id long, content long>, doc_id long, fingerprint long",
    )


def _members_and_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their component's root fingerprint, and the minimum id and key per root."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 63"
        )
    scratch = ScratchSpace(docs.sparkSession, "simhash")
    fingerprints = scratch.write(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    # Exact duplicates share a fingerprint, so the pair search only needs the distinct fingerprints.
    distinct_fingerprints = scratch.write(
        fingerprints.select("fingerprint").distinct(), "distinct"
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance, scratch), scratch
    )

    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    members = scratch.write(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("key")
    )
    scratch.drop(fingerprints, distinct_fingerprints)
    return members, scratch.write(groups, "groups")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    component_id is the smallest doc_id in the connected component. The search finds every such pair.

    Null and empty texts have fingerprint zero and are matched like any other text. Duplicate rows are
    preserved. component_id is null only if all ids in the component are null. Other columns are ignored.
    """
    members, groups = _members_and_groups(docs, shingle_words, max_distance)
    return members.join(groups.hint("merge"), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group: the one with the smallest doc_id, with all its columns."""
    _, groups = _members_and_groups(docs, shingle_words, max_distance)
    return restore_columns(
        deduplicate_by_key(stash_columns(docs, key=row_key())).join(
            groups.select("key").hint("merge"), "key", "left_semi"
        )
    )
