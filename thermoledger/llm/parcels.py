"""Shuffles per-token records as packed blocks: one row holds all the records a task sends to one bucket.

A corpus has far too many tokens for one row per token. A packed block holds columns of 64-bit
values, with each byte plane compressed separately, which takes about two bytes per word id.
"""

from __future__ import annotations

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressionParameters, ZstdCompressor, ZstdDecompressor

from thermoledger.llm.batches import BatchIterator, map_groups, find_run_boundaries

PACKED_BLOCK_SCHEMA = "bucket long, payload binary"
RECORDS_PER_BUCKET = 750_000
_RECORDS_PER_CHUNK = 1_100_000
# Maximum number of bucket ranges a task writes to, so packed blocks stay large regardless of the bucket count.
_FAN_OUT = 256
_MAX_BUCKET_GROUPS = 4

# mallopt parameters that control when malloc uses mmap and when it releases memory to the OS.
_MMAP_THRESHOLD, _TRIM_THRESHOLD = -3, -1

Columns = list[np.ndarray]


class BucketGroup(NamedTuple):
    """Every ``count``-th bucket. Processing groups sequentially keeps only one group's shuffle data on disk."""

    number: int = 0
    count: int = 1

    def of(self, table: DataFrame) -> DataFrame:
        return table.filter(F.pmod("bucket", F.lit(self.count)) == self.number)


def plan_bucket_groups(spark: SparkSession, num_buckets: int) -> list[BucketGroup]:
    """Split the buckets into groups, each with at least one bucket per core where possible."""
    num_groups = min(
        max(num_buckets // spark.sparkContext.defaultParallelism, 1), _MAX_BUCKET_GROUPS
    )
    return [BucketGroup(number, num_groups) for number in range(num_groups)]


def _reuse_freed_memory() -> None:
    """Tune malloc to retain freed memory; remapping each chunk's arrays costs about as much as processing them."""
    if platform.system() == "Linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(_MMAP_THRESHOLD, 32 << 20)
        mallopt(_TRIM_THRESHOLD, 256 << 20)


def _split_byte_planes(
    column: np.ndarray, row_order: np.ndarray | slice
) -> tuple[int, list[np.ndarray]]:
    """Return a column's minimum and the byte planes of the offsets from it (frame-of-reference encoding)."""
    values = (
        column.view(np.uint64) if column.itemsize == 8 else column.astype(np.uint64)
    )
    base, max_value = (values.min(), values.max()) if len(values) else (0, 0)
    offsets = (values - base).astype(np.min_scalar_type(max_value - base))[row_order]
    return int(base), [
        (offsets >> shift).astype(np.uint8)
        for shift in range(0, int(max_value - base).bit_length(), 8)
    ]


def _make_compressor() -> Callable[[np.ndarray], bytes]:
    # Byte planes have skewed values but few long repeats, so minimise the time spent on match finding.
    return ZstdCompressor(
        compression_params=ZstdCompressionParameters.from_level(
            1, min_match=7, hash_log=6
        )
    ).compress


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialise and compress integer columns, which may differ in length."""
    compress = _make_compressor()
    encoded = (_split_byte_planes(column, slice(None)) for column in columns)
    return pickle.dumps(
        [
            (len(column), base, list(map(compress, planes)))
            for column, (base, planes) in zip(columns, encoded)
        ]
    )


def _unpack_and_concat(blocks: list[list[tuple]]) -> Columns:
    _reuse_freed_memory()
    decompress = ZstdDecompressor().decompress
    columns = []
    for parts in zip(*blocks):
        sizes, bases, planes = zip(*parts)
        byte_width = max(map(len, planes))
        offsets = np.zeros(sum(sizes), np.min_scalar_type(256**byte_width - 1))
        for i in reversed(range(byte_width)):
            plane_bytes = b"".join(
                decompress(block_planes[i]) if i < len(block_planes) else bytes(n)
                for n, block_planes in zip(sizes, planes)
            )
            offsets <<= 8
            offsets |= np.frombuffer(plane_bytes, np.uint8)
        values = np.repeat(np.array(bases, np.uint64), sizes)
        values += offsets
        columns.append(values.view(np.int64))
    return columns


def unpack(payload: bytes) -> Columns:
    return _unpack_and_concat([pickle.loads(payload)])


def _initial_bucket_span(num_buckets: int) -> int:
    span = 1
    while span * _FAN_OUT < num_buckets:
        span *= _FAN_OUT
    return span


def _pack_by_bucket_range(
    columns: Sequence[np.ndarray], bucket_ids: np.ndarray, span: int
) -> pa.RecordBatch:
    """Pack one block per range of ``span`` buckets. Its first column is each record's bucket offset in the range."""
    range_ids = bucket_ids // span
    row_order = np.argsort(range_ids.astype(np.uint8), kind="stable")
    encoded = [
        _split_byte_planes(column, row_order)
        for column in (bucket_ids - range_ids * span, *columns)
    ]
    compress = _make_compressor()
    bounds = find_run_boundaries(range_ids.astype(np.uint8)[row_order])
    payloads = [
        pickle.dumps(
            [
                (end - start, base, [compress(plane[start:end]) for plane in planes])
                for base, planes in encoded
            ]
        )
        for start, end in pairwise(bounds.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": range_ids[row_order[bounds[:-1]]] * span,
            "payload": pa.array(payloads, "binary"),
        }
    )


def hash_partition(
    columns: Sequence[np.ndarray],
    hashes: np.ndarray,
    num_buckets: int,
    bucket_group: BucketGroup = BucketGroup(),
) -> pa.RecordBatch:
    """Hash-partition records into packed blocks, dropping records whose bucket is outside ``bucket_group``."""
    hashes = hashes.view(np.uint64)
    bucket_ids = (hashes - hashes // num_buckets * num_buckets).view(np.int64)
    if bucket_group.count > 1:
        indices = np.flatnonzero(
            bucket_ids - bucket_ids // bucket_group.count * bucket_group.count
            == bucket_group.number
        )
        columns, bucket_ids = [column[indices] for column in columns], bucket_ids[
            indices
        ]
    return _pack_by_bucket_range(columns, bucket_ids, _initial_bucket_span(num_buckets))


def pack_bucket(bucket: int, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack records that already belong to ``bucket`` into a single block."""
    return pa.record_batch(
        {
            "bucket": [bucket],
            "payload": [pack_columns(np.zeros(len(columns[0]), np.int64), *columns)],
        }
    )


def _unpack_chunks(payloads: Iterable[bytes]) -> Iterator[Columns]:
    buffer, num_records = [], 0
    for block in map(pickle.loads, payloads):
        buffer.append(block)
        num_records += block[0][0]
        if num_records >= _RECORDS_PER_CHUNK:
            yield _unpack_and_concat(buffer)
            buffer, num_records = [], 0
    if buffer:
        yield _unpack_and_concat(buffer)


def iter_record_chunks(payloads: Iterable[bytes]) -> Iterator[Columns]:
    """Iterate over the records of packed blocks in chunks of bounded size."""
    return (columns[1:] for columns in _unpack_chunks(payloads))


def read_all_records(payloads: Iterable[bytes], num_columns: int) -> Columns:
    """Unpack all blocks and return the first ``num_columns`` columns of their records."""
    return (
        _unpack_and_concat(list(map(pickle.loads, payloads)))[1 : num_columns + 1]
        or [np.empty(0, np.int64)] * num_columns
    )


def route_to_buckets(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Split the bucket-range blocks from :func:`hash_partition` until each block targets a single bucket.

    Each 256-way split costs one shuffle.
    """
    span = _initial_bucket_span(num_buckets)
    while span > 1:
        # The salt depends only on the source partition id, so a retried task routes each record the same way.
        salted = blocks.withColumn(
            "lane", F.col("bucket") + F.spark_partition_id() % span
        )
        span //= _FAN_OUT

        def split_range(
            salted_key: int, batches: BatchIterator, span: int = span
        ) -> BatchIterator:
            for bucket_offsets, *columns in _unpack_chunks(
                payload.as_py() for batch in batches for payload in batch["payload"]
            ):
                yield _pack_by_bucket_range(
                    columns,
                    salted_key - salted_key % (span * _FAN_OUT) + bucket_offsets,
                    span,
                )

        blocks = map_groups(salted, "lane", split_range, PACKED_BLOCK_SCHEMA)
    return blocks


def map_buckets(
    blocks: DataFrame,
    func: Callable[..., BatchIterator],
    schema: str,
    *lookup_tables: DataFrame,
) -> DataFrame:
    """Call ``func(bucket, payloads, *table_payloads)`` for each bucket present in ``blocks``.

    The bucket's payloads from each lookup table are held in memory while its blocks are streamed.
    """
    tagged = blocks.select("bucket", "payload", F.lit(len(lookup_tables)).alias("turn"))
    for tag, table in enumerate(lookup_tables):
        tagged = tagged.union(table.select("bucket", "payload", F.lit(tag)))
    stream_tag = len(lookup_tables)

    def process_bucket(bucket: int, batches: BatchIterator) -> BatchIterator:
        table_payloads: list[list[bytes]] = [[] for _ in range(stream_tag)]
        rows = (
            row
            for batch in batches
            for row in zip(batch["turn"].to_pylist(), batch["payload"])
        )
        for tag, payload in rows:
            if tag == stream_tag:
                yield from func(
                    bucket,
                    chain(
                        [payload.as_py()],
                        (next_payload.as_py() for _, next_payload in rows),
                    ),
                    *table_payloads,
                )
                return
            table_payloads[tag].append(payload.as_py())

    return map_groups(tagged, "bucket", process_bucket, schema, ["turn"])
