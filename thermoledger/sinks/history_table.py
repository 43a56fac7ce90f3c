"""The history table, stored as Parquet and partitioned by time.

The ``home`` column holds each row's partition within a segment:

- ``week-N`` if its validity interval lies entirely in that week,
- ``edge`` if the interval is open, spans weeks, or its week has too few rows for a partition,
- ``untimed`` if the row is not on any city's timeline.

Each payload is written once. Later changes to its row are stored as edits without ``raw_xml``, in
``edits.<home>``, or in ``strays.<home>`` once the row may have moved outside its week. A merge can
therefore read just its readings' weeks, ``edge`` and ``strays``, and prune all other weeks.

Two narrow index partitions make this pruning safe. ``cities`` records where each city's timeline
starts and whether its intervals are known to be consistent (``sound``); if not, the city is read in
full once. ``ids`` lists payloads that cannot be looked up by event time: loaded ones, whose
timestamps may come from a different parser, and deleted ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.functions.temperatures import (
    MIN_PLAUSIBLE_CELSIUS,
    MAX_PLAUSIBLE_CELSIUS,
)
from thermoledger.operators import maintenance
from thermoledger.operators.history import (
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    ON_TIMELINE,
    VALUE_COLUMNS,
    city_states,
    build_dedup_bitmap,
    build_initial_history,
    filter_by_bitmap,
    build_merge_changes,
    parse_with_row_numbers,
    touched_cities,
    week_of,
    with_open_interval,
    get_affected_rows,
)
from thermoledger.operators.sieve import split_by_bloom_filter
from thermoledger.operators.timeline import max_row_per_key
from thermoledger.session import overridden
from thermoledger.sinks.versioned import Version, VersionedTable
from thermoledger.storage import staged

# Largest batch, in messages, whose deduplication bitmap (one bit per message) is small enough to broadcast.
_SMALL_BATCH = 100_000_000
# A week gets its own partition if it has at least this many rows, or this fraction of the rows being written.
_WEEK_ROWS, _WEEK_SHARE = 100_000, 0.02

_SCHEMA = (
    f"{HISTORY_SCHEMA}, change STRING, version BIGINT, home STRING, strayed BOOLEAN, "
    "first_stored TIMESTAMP_LTZ, sound BOOLEAN"
)
_EDIT_COLUMNS = ("version", "change", "home", "strayed", *VALUE_COLUMNS)
_FOLDER_SQL = """CASE change
    WHEN 'insert' THEN 'rows.' || home
    WHEN 'id' THEN 'ids'
    WHEN 'city' THEN 'cities'
    ELSE IF(strayed, 'strays.', 'edits.') || home
END"""
# Unlike the default codec, zstd compresses hexadecimal ids to half their size.
_CODEC = "zstd"
# Ids and payloads are unique, so skip dictionary encoding. No filter uses payload min/max statistics.
_PARQUET_OPTIONS = {
    "compression": _CODEC,
    "parquet.enable.dictionary#id": False,
    "parquet.enable.dictionary#raw_xml": False,
    "parquet.column.statistics.enabled#raw_xml": False,
}


def _count_rows_per_week(rows: DataFrame) -> dict[int | None, int]:
    return dict(rows.groupBy(week_of("active_from")).count().collect())


def _containing_week() -> Column:
    """Return the name of the week that contains a row's entire interval, or null if there is none."""
    week = week_of("active_from")
    return F.when(week == week_of("active_to"), F.concat(F.lit("week-"), week))


def _assign_partition(week_counts: dict[int | None, int]) -> Column:
    min_rows = min(_WEEK_ROWS, _WEEK_SHARE * sum(week_counts.values()))
    large_weeks = [
        f"week-{week}"
        for week, row_count in week_counts.items()
        if row_count >= min_rows
    ]
    return (
        F.when(~F.expr(ON_TIMELINE), "untimed")
        .when(_containing_week().isin(large_weeks), _containing_week())
        .otherwise("edge")
    )


def _latest_edits(edits: DataFrame) -> DataFrame:
    return max_row_per_key(edits, ["id"], _EDIT_COLUMNS)


def _apply_edits(inserts: DataFrame, edits: DataFrame, how: str) -> DataFrame:
    """Apply the latest edit to each insert. A full join also keeps edits to rows stored elsewhere.

    A deleted insert becomes a tombstone that keeps only its id, with ``change`` set to ``id``.
    """
    latest = _latest_edits(edits).select("id", F.struct(*_EDIT_COLUMNS).alias("edit"))
    is_deleted = F.expr("change IS NOT NULL AND edit.change <=> 'delete'")
    row = F.when(~is_deleted, F.coalesce("edit", F.struct(*_EDIT_COLUMNS)))
    return inserts.join(latest, "id", how).select(
        "id",
        F.when(~is_deleted, F.col("raw_xml")).alias("raw_xml"),
        *(row[column].alias(column) for column in _EDIT_COLUMNS if column != "change"),
        F.when(is_deleted, "id")
        .otherwise(F.coalesce("change", "edit.change"))
        .alias("change"),
    )


def _union_changes(rows: DataFrame, **rows_by_change: DataFrame) -> DataFrame:
    """Union ``rows`` with each keyword DataFrame, using the keyword as its ``change`` value."""
    for change, change_rows in rows_by_change.items():
        rows = rows.unionByName(
            change_rows.withColumn("change", F.lit(change)), allowMissingColumns=True
        )
    return rows


@contextmanager
def _staged_readings(messages: DataFrame) -> Iterator[DataFrame]:
    """Stage a batch's numbered readings so each message is parsed once, and yield them with open intervals."""
    with ExitStack() as stack:
        with overridden(
            messages.sparkSession, {"spark.sql.parquet.compression.codec": _CODEC}
        ):
            readings = stack.enter_context(
                staged(parse_with_row_numbers(messages), "readings")
            )
        yield with_open_interval(readings)


@contextmanager
def _staged_new_rows(
    readings: DataFrame, count: int, known: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield one row per id not in ``known``. A Bloom filter avoids shuffling ids that cannot be in the batch."""
    candidates = (
        None
        if known is None
        else split_by_bloom_filter(known.select("id"), readings, "id")[0]
    )
    with staged(build_dedup_bitmap(readings, candidates), "first-copies") as bitmap:
        yield filter_by_bitmap(
            readings, bitmap.hint("merge" if count > _SMALL_BATCH else "broadcast")
        )


class HistoryTable(VersionedTable):
    """A history table in which each operation atomically commits only the changed rows."""

    def __init__(self, spark: SparkSession, path: str, **options):
        super().__init__(spark, path, _SCHEMA, **options)
        self._listings: dict[str, list[str]] = {}

    def read(self, version: Version | None = None) -> DataFrame:
        return self._current_rows((version or self.current()).segments).select(
            *HISTORY_COLUMNS
        )

    def load(self, history: DataFrame, sound: bool = False) -> None:
        """Overwrite the table with the unmodified rows of an existing history."""
        inserts = history.select(*HISTORY_COLUMNS).withColumn(
            "home", _assign_partition(_count_rows_per_week(history))
        )
        inserts = inserts.withColumn("change", F.lit("insert"))
        self.replace(
            _union_changes(
                inserts, id=history.select("id"), city=city_states(history, sound)
            )
        )

    def backfill(self, messages: DataFrame) -> None:
        """Overwrite the table with a history built from a backlog of messages."""
        with _staged_readings(messages) as readings:
            week_counts = _count_rows_per_week(readings)
            with _staged_new_rows(readings, sum(week_counts.values())) as new_rows:
                inserts = build_initial_history(new_rows).withColumn(
                    "home", _assign_partition(week_counts)
                )
                self.replace(
                    _union_changes(inserts, city=city_states(new_rows, sound=True))
                )

    def merge(self, messages: DataFrame) -> None:
        """Insert new payloads and adjust the validity intervals of the affected cities.

        The merge is idempotent: a replayed batch commits nothing.
        """
        base = self.current()
        if not base.segments:
            self.backfill(messages)
            return
        with ExitStack() as stack:
            enter = stack.enter_context
            readings = enter(_staged_readings(messages))
            week_counts = _count_rows_per_week(readings)
            partitions = {"edge", *(f"week-{week}" for week in week_counts)}
            new_rows = enter(
                _staged_new_rows(
                    readings,
                    sum(week_counts.values()),
                    self._known(base.segments, partitions),
                )
            )
            if new_rows.isEmpty():
                return

            affected_cities = enter(
                staged(
                    touched_cities(new_rows, self._cities(base.segments)),
                    "touched-cities",
                )
            )
            affected_rows = self._reached(
                base.segments,
                affected_cities,
                partitions if affected_cities.filter("NOT sound").isEmpty() else None,
            )
            is_outside_week = F.col("home").startswith(
                "week-"
            ) & ~_containing_week().eqNullSafe(F.col("home"))
            changes = build_merge_changes(
                affected_rows, new_rows, affected_cities
            ).withColumns(
                {
                    "home": F.coalesce("home", _assign_partition(week_counts)),
                    "strayed": F.col("strayed") | is_outside_week,
                }
            )
            cities = affected_cities.filter(
                "NOT (sound AND first_stored <= earliest_new) OR first_stored IS NULL"
            ).selectExpr(
                "city",
                "least(first_stored, earliest_new) AS first_stored",
                "true AS sound",
            )
            self._commit_changes(changes, cities, base)

    def repair(self) -> DataFrame:
        """Repair every city's validity intervals and active flag, and return the changes."""
        return self._maintain(maintenance.repairs, makes_sound=True)

    def reparse(self) -> DataFrame:
        """Reparse every stored payload with the current parsing rules, and return the changes.

        Run this whenever the rules change, since merges look up duplicates by their parsed event time.
        """
        return self._maintain(maintenance.reparse_corrections)

    def retract(
        self, low: float = MIN_PLAUSIBLE_CELSIUS, high: float = MAX_PLAUSIBLE_CELSIUS
    ) -> DataFrame:
        """Delete readings with out-of-range temperatures, and return the changes.

        The ids are kept as tombstones, so a retracted payload is not reinserted if it is redelivered.
        """
        return self._maintain(
            lambda history: maintenance.build_retractions(history, low, high)
        )

    def remove(self, ids: DataFrame, **metadata) -> None:
        """Delete rows from the start of their cities' timelines, leaving all other rows unchanged."""

        def build_deletes(history: DataFrame) -> DataFrame:
            return history.join(ids, "id", "left_semi").select(
                "id", *VALUE_COLUMNS, F.lit("delete").alias("change")
            )

        self._maintain(build_deletes, **metadata)

    def _maintain(
        self,
        build_changes: Callable[[DataFrame], DataFrame],
        makes_sound: bool = False,
        **metadata,
    ) -> DataFrame:
        """Commit edits that may move or delete any row, and recompute the start of every city's timeline."""
        base = self.current()
        rows = self._current_rows(base.segments)
        with staged(build_changes(rows.select(*HISTORY_COLUMNS)), "changes") as changes:
            unchanged = rows.join(changes, "id", "left_anti").select(
                "city", "active_from"
            )
            remaining = unchanged.union(
                changes.filter("change != 'delete'").select(*unchanged.columns)
            )
            previous_states = self._cities(base.segments).selectExpr(
                "city", "sound AS was_sound"
            )
            cities = city_states(remaining, makes_sound).join(
                previous_states, "city", "full"
            )
            cities = cities.selectExpr(
                "city", "first_stored", "coalesce(sound OR was_sound, true) AS sound"
            )
            edits = changes.join(rows.select("id", "home"), "id").withColumn(
                "strayed", F.lit(True)
            )
            return (
                self._commit_changes(edits, cities, base, **metadata)
                .filter("change != 'city'")
                .select(*changes.columns)
            )

    def _commit_changes(
        self, changes: DataFrame, cities: DataFrame, base: Version, **metadata
    ) -> DataFrame:
        versioned = _union_changes(changes, city=cities).withColumn(
            "version", F.lit(base.number + 1).cast("bigint")
        )
        return self.append(versioned, base, **metadata)

    def _folders(
        self, segments: Iterable[str], predicate: Callable[[str, str], bool]
    ) -> DataFrame:
        """Scan the segments' partition folders that satisfy ``predicate(kind, partition)``."""
        return self._scan(
            [
                path
                for path, kind, partition in self._listed(segments)
                if predicate(kind, partition)
            ]
        )

    def _listed(self, segments: Iterable[str]) -> list[tuple[str, str, str]]:
        # Segments are immutable, so cache each listing for as long as the segment is in use.
        listings = self._listings = {
            name: self._listings.get(name) or self._folder.names(name)
            for name in segments
        }
        return [
            (f"{segment}/{name}", *name.removeprefix("part=").partition(".")[::2])
            for segment, names in listings.items()
            for name in names
            if name.startswith("part=")
        ]

    def _current_rows(self, segments: Iterable[str]) -> DataFrame:
        """Return all rows with edits applied. Only rows that may have edits go through the join."""
        edited_partitions = {
            partition
            for _, kind, partition in self._listed(segments)
            if kind in ("edits", "strays")
        }
        rows = self._folders(
            segments,
            lambda kind, partition: kind == "rows"
            and partition not in edited_partitions,
        )
        if not edited_partitions:
            return rows
        inserts = self._folders(
            segments,
            lambda kind, partition: kind == "rows" and partition in edited_partitions,
        )
        edits = self._folders(segments, lambda kind, _: kind in ("edits", "strays"))
        candidates, unedited = split_by_bloom_filter(inserts, edits, "id")
        merged = _apply_edits(candidates, edits, "left")
        return merged.filter("change = 'insert'").unionByName(
            rows.unionByName(unedited).select(*merged.columns)
        )

    def _cities(self, segments: Iterable[str]) -> DataFrame:
        states = self._folders(segments, lambda kind, _: kind == "cities")
        return max_row_per_key(states, ["city"], ["version", "first_stored", "sound"])

    def _known(self, segments: Iterable[str], partitions: set[str]) -> DataFrame:
        """Return the stored rows and ids that a batch with readings in these partitions could duplicate."""
        partitions = {*partitions, "untimed"}
        return self._folders(
            segments,
            lambda kind, partition: kind in ("ids", "strays")
            or partition in partitions,
        )

    def _reached(
        self,
        segments: Iterable[str],
        affected_cities: DataFrame,
        partitions: set[str] | None,
    ) -> DataFrame:
        """Return the current rows a batch may affect, from ``partitions`` or, if None, all timeline partitions."""

        def should_scan(partition: str) -> bool:
            return (
                partition != "untimed"
                if partitions is None
                else partition in partitions
            )

        inserts = self._folders(
            segments, lambda kind, partition: kind == "rows" and should_scan(partition)
        )
        edits = self._folders(
            segments,
            lambda kind, partition: kind == "strays"
            or kind == "edits"
            and should_scan(partition),
        )
        rows = inserts.select("id", *_EDIT_COLUMNS)
        if any(kind in ("edits", "strays") for _, kind, _ in self._listed(segments)):
            candidates, unedited = split_by_bloom_filter(rows, edits, "id")
            unedited = unedited.unionByName(candidates.join(edits, "id", "left_anti"))
            rows = unedited.unionByName(
                _latest_edits(edits).filter("change != 'delete'")
            )
        return get_affected_rows(rows, affected_cities)

    def _save(self, rows: DataFrame, path: str) -> None:
        schema_aligned = rows.unionByName(self._scan([]), allowMissingColumns=True)
        sorted_rows = schema_aligned.withColumn(
            "part", F.expr(_FOLDER_SQL)
        ).sortWithinPartitions("part", "city")
        sorted_rows.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy="part")

    def _combined(self, segments: Sequence[str]) -> DataFrame:
        inserts = self._folders(segments, lambda kind, _: kind == "rows")
        merged = _apply_edits(
            inserts,
            self._folders(segments, lambda kind, _: kind in ("edits", "strays")),
            "full",
        )
        is_insert = F.col("change") == "insert"
        reassigned = merged.withColumns(
            {
                "home": F.when(
                    is_insert, _assign_partition(_count_rows_per_week(inserts))
                ).otherwise(F.col("home")),
                "strayed": F.when(~is_insert, F.col("strayed")),
            }
        )
        ids = self._folders(segments, lambda kind, _: kind == "ids").select("id")
        return _union_changes(reassigned, id=ids, city=self._cities(segments))
