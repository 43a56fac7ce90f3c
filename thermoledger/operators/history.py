"""SCD Type 2 history: one row per distinct payload, with the validity interval of its reading.

A row is valid from its ``active_from`` until the city's next strictly later one, so rows with the
same timestamp share their ``active_to``. Exactly one row per city, the highest-ranked, has
``active_flag`` set. A rejected payload keeps only its ``id`` and ``raw_xml``.

Operators that modify a history return a *change set*: the affected rows with their new values and
a ``change`` column. The history table and the history database apply these change sets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.functions.names import normalise_place_name
from thermoledger.functions.times import (
    SECONDS_PER_DAY,
    timestamp_or_now,
    periods_since_epoch,
)
from thermoledger.operators.readings import (
    READING_COLUMNS,
    decode,
    parse_payloads,
    parse_messages,
)
from thermoledger.operators.timeline import (
    as_of_join,
    join_per_key_results,
    with_lead_lag,
)
from thermoledger.storage import materialize

HISTORY_SCHEMA = (
    "id STRING, raw_xml STRING, city STRING, timestamp TIMESTAMP_LTZ, celsius DOUBLE, "
    "fahrenheit DOUBLE, active_from TIMESTAMP_LTZ, active_to TIMESTAMP_LTZ, active_flag BOOLEAN"
)
VALUE_COLUMNS = (*READING_COLUMNS, "active_from", "active_to", "active_flag")
HISTORY_COLUMNS = ("id", "raw_xml", *VALUE_COLUMNS)

ON_TIMELINE = "(city IS NOT NULL AND active_from IS NOT NULL)"
LINKS_CHANGED = "NOT (active_to <=> old_active_to AND active_flag <=> old_active_flag)"

_OLD_LINK_COLUMNS = {"active_to": "old_active_to", "active_flag": "old_active_flag"}
# Skew thresholds: a city is sorted in one task unless it exceeds this row count and is in the top N by size.
_CROWDED_ROWS, _CROWDED_CITIES = 10_000, 1000


def deduplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return the ``id`` and ``raw_xml`` of each payload, deduplicated by ``id``."""
    return decode(messages).select("id", "raw_xml").dropDuplicates(["id"])


def with_open_interval(readings: DataFrame) -> DataFrame:
    """Initialise parsed rows with an open-ended validity interval and a default ``active_flag``."""
    return readings.withColumns(
        {
            "active_from": F.col("timestamp"),
            "active_to": F.lit(None).cast("timestamp_ltz"),
            "active_flag": F.when(F.col("city").isNotNull(), False),
        }
    )


def stored_ids(history: DataFrame) -> DataFrame:
    """Return the history's ids. Spark underestimates their size, so the merge hint prevents a broadcast."""
    return history.select("id").hint("merge")


def new_rows(messages: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Parse the distinct payloads not in ``known_ids`` into history rows with open intervals.

    Known payloads are filtered out first, so they are never reparsed.
    """
    # Spark would push an anti join below the deduplication and shuffle every duplicate.
    known = known_ids.withColumn("known", F.lit(True))
    payloads = (
        deduplicate_payloads(messages).join(known, "id", "left").filter("known IS NULL")
    )
    return with_open_interval(parse_payloads(payloads)).select(*HISTORY_COLUMNS)


def distinct_readings(messages: DataFrame) -> DataFrame:
    """Return an open-interval row without ``raw_xml`` per distinct payload. Parses first to avoid shuffling XML."""
    return with_open_interval(
        parse_messages(messages).select("id", *READING_COLUMNS).distinct()
    )


def parse_with_row_numbers(messages: DataFrame) -> DataFrame:
    """Return each message's payload and reading, with a row ``number`` that is stable once materialized."""
    parsed = parse_messages(messages).select("id", "raw_xml", *READING_COLUMNS)
    return parsed.withColumn("number", F.monotonically_increasing_id())


def build_dedup_bitmap(
    readings: DataFrame, known_ids: DataFrame | None = None
) -> DataFrame:
    """Build a bitmap that selects one row for each payload not in ``known_ids``.

    ``readings`` is the materialized output of :func:`parse_with_row_numbers`. Each result row holds the
    bitmask (``marks``) for a ``block`` of 64 row numbers. Only digests and row numbers are shuffled.
    """
    candidates = readings.select("id", "number")
    if known_ids is not None:
        # Ids in any other format cannot match a message. A known payload counts as the first occurrence.
        candidates = candidates.union(
            known_ids.filter(F.col("id").rlike(r"\A[0-9a-f]{32}\z")).select(
                "id", F.lit(-1)
            )
        )
    first_rows = (
        candidates.groupBy(F.unhex("id"))
        .agg(F.min("number").alias("number"))
        .filter("number >= 0")
    )
    bitmask = F.expr("bit_or(shiftleft(1L, int(number % 64))) AS marks")
    return first_rows.groupBy(F.expr("number div 64 AS block")).agg(bitmask)


def filter_by_bitmap(readings: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the history columns, including payloads, of the rows selected by :func:`build_dedup_bitmap`."""
    joined = readings.withColumn("block", F.expr("number div 64")).join(bitmap, "block")
    return joined.filter("getbit(marks, int(number % 64)) = 1").select(*HISTORY_COLUMNS)


def with_payloads(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``raw_xml`` to a change set's inserts. This is the only step that shuffles the payloads."""
    joined = changes.join(deduplicate_payloads(messages).hint("merge"), "id", "left")
    return joined.withColumn("raw_xml", F.expr("IF(change = 'insert', raw_xml, NULL)"))


def week_of(time_column: str) -> Column:
    return periods_since_epoch(time_column, 7 * SECONDS_PER_DAY)


def recompute_intervals(df: DataFrame, known_end_sql: str = "NULL") -> DataFrame:
    """Recompute ``active_to`` and ``active_flag`` for rows with a non-null ``city`` and ``active_from``.

    The previous values move to ``old_active_to`` and ``old_active_flag``. Intervals never depend on
    earlier rows, so the input may be a city's full history or all rows from a given time onwards. It
    may also have gaps, provided ``known_end_sql`` gives the start time of a row's missing successor.
    Each row is shuffled once. The input is also scanned up front to detect skewed cities.
    """
    df = df.filter(ON_TIMELINE)
    city_counts = df.groupBy("city").count().filter(F.col("count") > _CROWDED_ROWS)
    skewed_cities = [
        row.city
        for row in city_counts.orderBy(F.desc("count")).limit(_CROWDED_CITIES).collect()
    ]
    if not skewed_cities:
        return _link_in_order(df, known_end_sql)
    is_skewed = F.col("city").isin(skewed_cities)
    skewed_intervals = _link_by_timestamp(df.filter(is_skewed), known_end_sql)
    return _link_in_order(df.filter(~is_skewed), known_end_sql).unionByName(
        skewed_intervals
    )


def _link_in_order(df: DataFrame, known_end_sql: str) -> DataFrame:
    """Compute intervals in one descending window pass per city. Known end times act as temporary sentinel rows."""
    # Regenerating the city column gives the window its own shuffle, so Spark can still split a skewed upstream join.
    stack_sql = f"stack(2, city, active_from, true, city, {known_end_sql}, false) AS (city, _at, _is_row)"
    boundaries = (
        df.select(*(name for name in df.columns if name != "city"), F.expr(stack_sql))
        .filter("_at IS NOT NULL")
        .withColumnsRenamed(_OLD_LINK_COLUMNS)
    )
    desc_window = Window.partitionBy("city").orderBy(
        *map(F.desc, ("_at", "_is_row", "celsius", "fahrenheit", "id"))
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_id = F.first(F.expr("IF(_is_row, id, NULL)")).over(running_window)
    return (
        boundaries.withColumns(
            {"_next": F.lag("_at").over(desc_window), "_greatest": latest_id}
        )
        .withColumn(
            "active_to",
            F.min(F.expr("IF(_next > _at, _next, NULL)")).over(running_window),
        )
        .withColumn(
            "active_flag", F.expr("id <=> IF(active_to IS NULL, _greatest, NULL)")
        )
        .filter("_is_row")
        .drop("_at", "_is_row", "_next", "_greatest")
    )


def _link_by_timestamp(df: DataFrame, known_end_sql: str) -> DataFrame:
    """Compute intervals for cities of any size.

    Tied timestamps are aggregated before sorting, so a stuck station clock cannot overload one task.
    """
    keys = ["city", "active_from"]
    boundaries = (
        df.selectExpr(
            f"""stack(2, city, active_from, struct(celsius, fahrenheit, id), city, {known_end_sql})
                AS (city, active_from, rank)"""
        )
        .filter("active_from IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr("max(rank).id AS id"))
    )
    end_times = with_lead_lag(
        boundaries, ["city"], "active_from", active_to=("active_from", 1)
    )
    intervals = end_times.selectExpr(
        *keys, "active_to", "IF(active_to IS NULL, id, NULL) AS current_id"
    )
    stored = df.withColumnsRenamed(_OLD_LINK_COLUMNS)
    return (
        join_per_key_results(stored, intervals, keys)
        .withColumn("active_flag", F.expr("id <=> current_id"))
        .drop("current_id")
    )


def build_initial_history(df: DataFrame) -> DataFrame:
    """Build the change set for an initial load from open-interval rows. The input is scanned several times."""
    rejected = df.filter(f"NOT {ON_TIMELINE}")
    return (
        recompute_intervals(df)
        .select(*df.columns)
        .unionByName(rejected)
        .withColumn("change", F.lit("insert"))
    )


def city_states(history: DataFrame, sound: bool) -> DataFrame:
    """Return each city's ``first_stored`` time and whether its intervals are known to be consistent (``sound``)."""
    start_times = (
        history.filter(ON_TIMELINE)
        .groupBy("city")
        .agg(F.min("active_from").alias("first_stored"))
    )
    return start_times.withColumn("sound", F.lit(sound))


def touched_cities(added: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Return the cities in ``added``, with ``earliest_new``, ``new_weeks`` and their :func:`city_states`.

    A city missing from ``states`` is new, so it is marked ``sound``. If ``states`` is omitted, no city is.
    """
    affected_cities = (
        added.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            F.min("timestamp").alias("earliest_new"),
            F.collect_set(week_of("timestamp")).alias("new_weeks"),
        )
    )
    if states is None:
        return affected_cities.withColumns(
            {"first_stored": F.lit(None).cast("timestamp_ltz"), "sound": F.lit(False)}
        )
    return affected_cities.join(
        states.select("city", "first_stored", "sound"), "city", "left"
    ).fillna({"sound": True})


def get_affected_rows(history: DataFrame, affected_cities: DataFrame) -> DataFrame:
    """Return the stored rows that a batch may affect.

    ``affected_cities`` should be the materialized output of :func:`touched_cities`. By default all
    rows of an affected city are returned. A ``sound`` city is pruned to the intervals that overlap a week
    with new readings, so even a station clock that is years behind selects very few rows.
    """

    def overlaps_week(week: Column) -> Column:
        return week.between(
            week_of("active_from"), F.coalesce(week_of("active_to"), week)
        )

    is_affected = F.expr("active_to IS NULL OR active_to > earliest_new") & F.exists(
        "new_weeks", overlaps_week
    )
    return (
        history.join(affected_cities, "city")
        .filter(~F.col("sound") | is_affected)
        .select(*history.columns, "sound")
    )


def build_merge_changes(
    affected_rows: DataFrame, added: DataFrame, affected_cities: DataFrame
) -> DataFrame:
    """Build the minimal change set of ``insert`` and ``update`` rows that merges new rows into a history.

    ``affected_rows`` is the output of :func:`get_affected_rows`. Stored payloads are not read. Inserts keep the
    ``raw_xml`` of ``added``; if it has none, see :func:`with_payloads`. All inputs are scanned several times.
    """
    stored = affected_rows.drop("raw_xml").withColumn("change", F.lit("update"))
    inserts = added.withColumns(
        {"change": F.lit("insert"), "active_flag": F.expr("boolean(NULL)")}
    )
    # A reading older than all stored rows must end at first_stored, even though it affects none of them.
    sentinels = affected_cities.filter("sound").selectExpr(
        "city", "first_stored AS active_from"
    )
    combined = inserts.unionByName(stored, allowMissingColumns=True).unionByName(
        sentinels, allowMissingColumns=True
    )
    changed = recompute_intervals(combined, "IF(sound, active_to, NULL)").filter(
        f"change = 'insert' OR change = 'update' AND {LINKS_CHANGED}"
    )
    return changed.drop("sound").unionByName(
        inserts.filter(f"NOT {ON_TIMELINE}"), allowMissingColumns=True
    )


def summarise_batch_impact(history: DataFrame, added: DataFrame) -> DataFrame:
    """Count new, stored and late rows per affected city. Late rows predate the city's latest stored row."""
    stored_stats = history.groupBy("city").agg(
        F.count("*").alias("stored_rows"), F.max("active_from").alias("head")
    )
    return (
        added.filter("city IS NOT NULL")
        .join(materialize(stored_stats, "stored-cities"), "city", "left")
        # Grouping by a struct forces a new shuffle of the partial counts, so Spark can still split a skewed join.
        .groupBy(F.struct("city").alias("key"))
        .agg(
            F.count("*").alias("new_rows"),
            F.min("timestamp").alias("earliest_new"),
            F.coalesce(F.max("stored_rows"), F.lit(0)).alias("stored_rows"),
            F.count_if(F.col("timestamp") < F.col("head")).alias("late_rows"),
        )
        .select("key.city", "new_rows", "earliest_new", "stored_rows", "late_rows")
    )


def closed_predecessors(history: DataFrame, added: DataFrame) -> DataFrame:
    """Return the stored rows that immediately precede a new reading, with their new ``active_to``.

    ``followers`` counts the new readings from that time up to the city's next stored timestamp.
    """
    stored = history.filter(ON_TIMELINE)
    new_readings = added.filter("city IS NOT NULL").selectExpr(
        "city",
        "timestamp",
        "timestamp_micros(unix_micros(timestamp) - 1) AS just_before",
    )
    end_times = (
        as_of_join(new_readings, stored, "city", "just_before", ["active_from"])
        .groupBy("city", "active_from")
        .agg(F.min("timestamp").alias("active_to"), F.count("*").alias("followers"))
    )
    old_intervals = stored.selectExpr(
        "id", "city", "active_from", "active_to AS old_active_to"
    )
    closed = old_intervals.join(
        materialize(end_times, "closings"), ["city", "active_from"]
    )
    return closed.select(*old_intervals.columns, "active_to", "followers")


def valid_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows whose stored validity interval contains ``as_of``."""
    as_of_ts = timestamp_or_now(as_of)
    not_ended = F.col("active_to").isNull() | (F.col("active_to") > as_of_ts)
    return history.filter(
        F.col("city").isNotNull() & (F.col("active_from") <= as_of_ts) & not_ended
    )


def look_up(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each (``city``, ``asked_for``) lookup to the city's latest reading at or before that time."""
    normalised_lookups = lookups.withColumn("city", normalise_place_name("city"))
    return as_of_join(
        normalised_lookups,
        history,
        "city",
        "asked_for",
        ["timestamp", "celsius", "fahrenheit", "id"],
    )
