"""Archive of expired history rows, stored separately from the active table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.functions.times import utc_day
from thermoledger.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA
from thermoledger.operators.maintenance import get_expired_rows
from thermoledger.sinks.history_table import HistoryTable
from thermoledger.sinks.versioned import Version, VersionedTable


class HistoryArchive(VersionedTable):
    """Archived rows with their payloads, partitioned by the ``day`` on which they expired."""

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(
            spark, path, f"{HISTORY_SCHEMA}, move BIGINT, day DATE", **options
        )

    def read(self, version: Version | None = None) -> DataFrame:
        return super().read(version).select(*HISTORY_COLUMNS, "day")

    def take_from(self, history: HistoryTable, cutoff: datetime) -> None:
        """Move rows that expired at or before ``cutoff`` and are not flagged active into the archive.

        Each move has a sequential id and is committed to the archive first, then to the history. If a
        run fails between the two commits, the next run completes it, so no row is lost or duplicated.
        """
        self._finish_last_move(history)
        expired = get_expired_rows(history.read(), cutoff)
        if not expired.isEmpty():
            move_id = self.current().notes.get("move", 0) + 1
            self.append(
                expired.withColumns(
                    {"move": F.lit(move_id).cast("bigint"), "day": utc_day("active_to")}
                ),
                move=move_id,
            )
            self._finish_last_move(history)
        history.compact()

    def _finish_last_move(self, history: HistoryTable) -> None:
        move_id = self.current().notes.get("move")
        commit_marker = [self._folder.path, move_id]
        if move_id and history.current().notes.get("archived") != commit_marker:
            history.remove(
                super().read().filter(F.col("move") == move_id).select("id"),
                archived=commit_marker,
            )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, partitionBy="day")

    def _combined(self, segments: Sequence[str]) -> DataFrame:
        # Scan segments separately because Spark's partition discovery supports only one root path.
        return reduce(
            DataFrame.unionByName,
            [self._scan([segment]) for segment in segments] or [self._scan([])],
        )
