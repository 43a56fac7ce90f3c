"""Helpers for starting, running and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermoledger.sinks.versioned import RankedTable


def build_stream_writer(
    stream: DataFrame, name: str, checkpoint: str, mode: str = "append"
) -> DataStreamWriter:
    """Build a writer for a named query that resumes from ``checkpoint`` on restart."""
    return (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )


def publish_updates(
    aggregate: DataFrame,
    table: RankedTable,
    read_view: Callable[[], DataFrame],
    name: str,
    checkpoint: str,
) -> StreamingQuery:
    """Upsert a streaming aggregate's updated rows into ``table`` and register ``read_view()`` as temp view ``name``.

    The rank of a key's row must never decrease. Unlike with Spark's memory sink, the rows
    stay distributed and are available immediately after a restart.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.append(batch_df)
        read_view().createOrReplaceTempView(name)

    read_view().createOrReplaceTempView(name)
    return (
        build_stream_writer(aggregate, name, checkpoint, "update")
        .foreachBatch(upsert_batch)
        .start()
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield an active query and stop it when the block exits, even on error."""
    try:
        yield query
    finally:
        query.stop()


def process_deliveries(query: StreamingQuery, deliveries: Iterable = ()) -> None:
    """Wait for an active query to process its backlog and each delivery in turn, then stop it."""
    with running(query):
        query.processAllAvailable()
        for _ in deliveries:
            query.processAllAvailable()
