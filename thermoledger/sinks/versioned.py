"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a failure loses data and readers see a partial table.
Instead, each write goes to a new folder (a *segment*) and is committed by publishing a small numbered
manifest that lists the table's segments. Readers use the latest manifest. Each table supports one writer.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from thermoledger.operators.timeline import max_row_per_key
from thermoledger.storage import Folder

_SEGMENT = "segment"
_MANIFEST_SUFFIX = ".manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed snapshot: segment sizes by name (oldest first) and writer-supplied metadata."""

    number: int = 0
    segments: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def _manifest_name(version_number: int) -> str:
    return f"{version_number:012d}{_MANIFEST_SUFFIX}"


class VersionedTable:
    """A table that supports atomic overwrites and appends.

    Superseded files are retained for ``retention_seconds`` so that active readers can finish. After that,
    this instance deletes the ones it wrote; :meth:`leftovers` lists orphaned files from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        max_segments: int = 16,
        retention_seconds: float = 3600,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._max_segments = max_segments
        self._retention_seconds = retention_seconds
        self._superseded: deque[tuple[float, str]] = deque()

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if the table has never been written."""
        latest_manifest = self._folder.last_name(f"*{_MANIFEST_SUFFIX}")
        return (
            Version(**json.loads(self._folder.read_text(latest_manifest)))
            if latest_manifest
            else Version()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. Later commits do not affect the result."""
        return self._combined(list((version or self.current()).segments))

    def replace(self, df: DataFrame, **metadata) -> None:
        """Overwrite the table with ``df``."""
        base = self.current()
        self._commit(base, self._write(df), metadata)

    def append(
        self, df: DataFrame, base: Version | None = None, **metadata
    ) -> DataFrame:
        """Append ``df`` and return its rows, read back from the new segment.

        Pass the version that ``df`` was derived from as ``base`` to detect write conflicts: if the
        table has a newer version, nothing is committed and ``FileExistsError`` is raised.
        """
        base = base or self.current()
        new_segments = self._write(df)
        version = self._commit(
            base, base.segments | new_segments, base.notes | metadata
        )
        if len(version.segments) > self._max_segments:
            self._fold(version, self._small_tail(version))
        return self.spark.read.schema(df.schema).parquet(
            *map(self._folder.path_of, new_segments)
        )

    def compact(self) -> None:
        """Compact the table into a single segment for faster reads."""
        version = self.current()
        if len(version.segments) > 1:
            self._fold(version, list(version.segments))

    def leftovers(self) -> list[str]:
        """Return the paths of manifests and segments that the current version does not reference."""
        version = self.current()
        entries = {
            n
            for n in self._folder.names()
            if n.startswith(f"{_SEGMENT}-") or n.endswith(_MANIFEST_SUFFIX)
        }
        return sorted(
            map(
                self._folder.path_of,
                entries - {_manifest_name(version.number), *version.segments},
            )
        )

    def _combined(self, segments: Sequence[str]) -> DataFrame:
        """Merge consecutive segments. The default implementation keeps all rows."""
        return self._scan(segments)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, segments: Sequence[str]) -> DataFrame:
        paths = [self._folder.path_of(name) for name in segments]
        df = self.spark.read.schema(self._schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _write(self, df: DataFrame) -> dict[str, int]:
        segment_name = self._folder.new_name(_SEGMENT)
        try:
            self._save(df, self._folder.path_of(segment_name))
        except Exception:
            self._folder.discard(segment_name)
            raise
        return {segment_name: self._folder.size_of(segment_name)}

    def _commit(
        self, base: Version, segments: dict[str, int], metadata: dict
    ) -> Version:
        if self.current().number != base.number:
            raise FileExistsError(f"another writer has changed {self._folder.path}")
        version = Version(base.number + 1, segments, metadata)
        self._folder.publish_text(
            _manifest_name(version.number), json.dumps(asdict(version))
        )

        now = time.monotonic()
        for name in (
            _manifest_name(base.number),
            *base.segments.keys() - segments.keys(),
        ):
            self._superseded.append((now + self._retention_seconds, name))
        while self._superseded and self._superseded[0][0] <= now:
            self._folder.discard(self._superseded.popleft()[1])
        return version

    @staticmethod
    def _small_tail(version: Version) -> list[str]:
        """Select the newest segments for size-tiered compaction, so a row is rewritten only O(log n) times."""
        *older, previous, latest = version.segments
        to_compact = [previous, latest]
        while older and version.segments[older[-1]] <= 2 * sum(
            version.segments[s] for s in to_compact
        ):
            to_compact.insert(0, older.pop())
        return to_compact

    def _fold(self, version: Version, to_compact: list[str]) -> None:
        retained_segments = {
            name: size
            for name, size in version.segments.items()
            if name not in to_compact
        }
        self._commit(
            version,
            retained_segments | self._write(self._combined(to_compact)),
            version.notes,
        )


class RankedTable(VersionedTable):
    """A merge-on-read table that returns the highest-ranked row appended for each key.

    Each append is an idempotent, order-independent upsert whose cost depends only on the incoming
    rows. An append must contain at most one row per key. Together, ``keys`` and ``rank_columns``
    must cover all of the table's columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rank_columns: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self._keys = keys
        self._rank = rank_columns

    def every_row(self) -> DataFrame:
        """Return all stored rows, including superseded ones. Unlike :meth:`read`, this needs no shuffle."""
        return self._scan(list(self.current().segments))

    def _combined(self, segments: Sequence[str]) -> DataFrame:
        df = self._scan(segments)
        if len(segments) < 2:
            return df
        return max_row_per_key(df, self._keys, self._rank).select(*df.columns)
