"""Streaming deduplication of resent payloads."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``id`` across micro-batches and restarts.

    Streaming deduplication shuffles every row, so a station that keeps resending one payload would
    skew a single task. Deduplicating within each Arrow batch first acts as a map-side combine.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["id"]), batch["id"]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(["id"])
