"""Tests for the compressed size of the service's Parquet files. All payloads are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests import brute_force as bf
from tests.support import assert_same_rows, messages
from thermoledger.settings import TopicConfig
from thermoledger.sinks.history_table import HistoryTable
from thermoledger.sources.replay import Replay

DIGESTS = [bf.compute_payload_id(str(number)) for number in range(3000)]


def bytes_per_value(folder, column: str) -> float:
    file_metadata = map(pq.read_metadata, folder.rglob("*.parquet"))
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    chunks = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    matching_chunks = [chunk for chunk in chunks if chunk.path_in_schema == column]
    return sum(chunk.total_compressed_size for chunk in matching_chunks) / sum(
        chunk.num_values for chunk in matching_chunks
    )


def test_replay_compresses_messages_losslessly(spark, tmp_path):
    messages_df = messages(spark, DIGESTS)
    replay = Replay.of_messages(messages_df, TopicConfig("folder", str(tmp_path)), 2)
    assert list(replay) == [0, 1]
    assert_same_rows(
        spark.read.parquet(replay.watched_folder, recursiveFileLookup=True), messages_df
    )
    assert bytes_per_value(tmp_path, "value") < 22


def test_stored_ids_compress_to_near_16_byte_digest_size(spark, tmp_path):
    table = HistoryTable(spark, tmp_path)
    table.merge(messages(spark, DIGESTS))
    assert_same_rows(table.read(), bf.merge_history([], DIGESTS))
    assert bytes_per_value(tmp_path, "id") < 22
