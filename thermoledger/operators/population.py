"""City populations: latest values, version history and validity intervals.

Updates have ``city``, ``country``, ``population_m`` and ``updated_at_ts``. A place is keyed by its
normalised ``country`` and city (``city_p``); a null or empty country is a valid key value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.functions.names import normalise_place_name
from thermoledger.functions.times import parse_timestamp
from thermoledger.operators.timeline import as_of_join, max_row_per_key, with_lead_lag
from thermoledger.storage import materialize

PLACE_KEYS = ("country", "city_p")
POPULATION_SCHEMA = "country STRING, city_p STRING, population DOUBLE"

# Updates are ranked by timestamp, compared as a string. Population breaks ties.
UPDATE_RANK = ("updated_at_ts", "population")


def normalise_places(updates: DataFrame) -> DataFrame:
    """Normalise place names and drop updates without a city, which could never match a reading."""
    return updates.filter(F.trim("city") != "").select(
        normalise_place_name("country").alias("country"),
        normalise_place_name("city").alias("city_p"),
        F.col("population_m").alias("population"),
        "updated_at_ts",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each place, using population only to break ties."""
    return max_row_per_key(normalise_places(updates), PLACE_KEYS, UPDATE_RANK)


def get_latest_population(updates: DataFrame) -> DataFrame:
    """Return the latest population for each place. Supports batch and streaming input."""
    return get_latest_updates(updates).select(*PLACE_KEYS, "population")


def compute_upserts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest updates that add a place (``inserted``) or supersede its stored row (``updated``)."""
    place_key = F.struct(*PLACE_KEYS).alias("place")
    rank = F.struct(*UPDATE_RANK)
    is_new = F.col("stored_rank").isNull()
    return (
        get_latest_updates(updates)
        .select("*", place_key)
        .join(stored.select(place_key, rank.alias("stored_rank")), "place", "left")
        .filter(is_new | (rank > F.col("stored_rank")))
        .withColumn("change", F.when(is_new, "inserted").otherwise("updated"))
        .drop("place", "stored_rank")
    )


def versions(updates: DataFrame) -> DataFrame:
    """Collect each place's updates into an array, newest first.

    Duplicates are shuffled as counts and only expanded in the result. The array must fit in a single
    row; :func:`build_validity_intervals` returns one row per version and has no such limit.
    """
    entry = F.struct("updated_at_ts", F.col("population").alias("population_m")).alias(
        "entry"
    )
    entry_counts = (
        normalise_places(updates)
        .groupBy(*PLACE_KEYS, entry)
        .agg(F.count("*").alias("copies"))
    )
    entries_by_place = entry_counts.groupBy(*PLACE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("entry", "copies")), asc=False).alias(
            "entries"
        ),
        F.sum("copies").alias("updates"),
    )
    expanded_entries = F.transform(
        "entries", lambda e: F.array_repeat(e.entry, e.copies.cast("int"))
    )
    return entries_by_place.select(
        *PLACE_KEYS,
        F.flatten(expanded_entries).alias("versions"),
        "updates",
        F.col("entries")[0].entry.population_m.alias("population"),
    )


def _deduplicate_versions(updates: DataFrame) -> DataFrame:
    """Return the maximum population per place and update time (``active_from``), dropping unparseable times."""
    return (
        normalise_places(updates)
        .withColumn("active_from", parse_timestamp("updated_at_ts"))
        .filter("active_from IS NOT NULL")
        .groupBy(*PLACE_KEYS, "active_from")
        .agg(F.max("population").alias("population"))
    )


def build_validity_intervals(updates: DataFrame) -> DataFrame:
    """Return each place's population versions with validity intervals, flagging the current one."""
    intervals = with_lead_lag(
        _deduplicate_versions(updates),
        PLACE_KEYS,
        "active_from",
        active_to=("active_from", 1),
    )
    return intervals.selectExpr(
        *PLACE_KEYS,
        "population",
        "active_from",
        "active_to",
        "active_to IS NULL AS active_flag",
    )


def with_population_as_of(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the city's ``country`` and ``population`` as of each reading's ``timestamp``.

    A city name matching several countries at that time yields a row for each; an unmatched one yields nulls.
    """
    versions_df = _deduplicate_versions(updates).select(
        F.struct(*PLACE_KEYS).alias("place"), "active_from", "population"
    )
    versions_df = materialize(versions_df, "dated-populations")
    places = versions_df.groupBy("place").agg(F.min("active_from").alias("known_since"))
    keyed_readings = readings.join(
        places, F.expr("city = place.city_p AND timestamp >= known_since"), "left"
    )
    keyed_readings = materialize(keyed_readings, "placed-readings")
    joined = as_of_join(
        keyed_readings, versions_df, "place", "timestamp", ["active_from", "population"]
    )
    return joined.select(*readings.columns, "place.country", "population")


def name_variants(updates: DataFrame) -> DataFrame:
    """List each city or country spelling with its normalised name and that name's variant count."""
    spellings = (
        updates.unpivot([], ["city", "country"], "kind", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("updates"))
        .withColumn("name", normalise_place_name("spelling"))
    )
    variant_counts = spellings.groupBy("kind", "name").agg(
        F.count("*").alias("variants")
    )
    return spellings.join(variant_counts, ["kind", "name"], "left").select(
        "kind", "spelling", "name", "updates", "variants"
    )


def join_coverage(readings: DataFrame, population: DataFrame) -> DataFrame:
    """Report per city name whether joining readings to the population table leaves rows unmatched or fans out."""
    reading_keys = readings.filter("city IS NOT NULL").selectExpr(
        "city", "true AS is_reading"
    )
    population_keys = population.selectExpr("city_p AS city", "false AS is_reading")
    status = (
        F.when(F.col("readings") == 0, "no_readings")
        .when(F.col("countries") == 0, "no_population")
        .when(F.col("countries") == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        reading_keys.unionByName(population_keys)
        .groupBy("city")
        .agg(
            F.count_if("is_reading").alias("readings"),
            F.count_if(~F.col("is_reading")).alias("countries"),
        )
        .withColumn("status", status)
    )
