"""Jobs that process population updates and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.operators import population, population_files
from thermoledger.sinks.population_table import PopulationTable
from thermoledger.sources.archive import read_files, read_history, read_updates
from thermoledger.storage import create_work_folder


def read_population_files(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the JSON files into typed updates, emitting a flagged row for each unreadable file."""
    return population_files.parse_updates(
        read_files(spark, archive).select("file_name", "body")
    )


def population_schema_inference(spark: SparkSession, archive: str) -> DataFrame:
    """Infer the fields and types in the JSON files to detect schema drift."""
    return population_files.infer_schema(read_files(spark, archive))


def place_name_variants(spark: SparkSession, archive: str) -> DataFrame:
    """List the city and country spellings that normalise to the same name."""
    return population.name_variants(read_updates(spark, archive))


def latest_population(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest population for each city and country."""
    return population.get_latest_population(read_updates(spark, archive))


def population_versions(spark: SparkSession, archive: str) -> DataFrame:
    """Collect all updates for each city and country into one list, newest first."""
    return population.versions(read_updates(spark, archive))


def population_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build the SCD Type 2 history per city and country, with validity intervals and a current flag."""
    return population.build_validity_intervals(read_updates(spark, archive))


def population_dimension_upsert(
    spark: SparkSession, archive: str, folder: str | None = None
) -> DataFrame:
    """Store the latest populations, upsert the JSON files, and return each row with its change type."""
    table = PopulationTable(spark, folder or create_work_folder(spark, "population"))
    table.upsert(read_updates(spark, archive))
    changes = table.upsert(read_population_files(spark, archive))
    join_key = F.struct(*population.PLACE_KEYS).alias("place")
    return (
        table.read()
        .select("*", join_key)
        .join(changes.select(join_key, "change"), "place", "left")
        .fillna({"change": "unchanged"})
        .drop("place")
    )


def readings_with_population_as_of(spark: SparkSession, archive: str) -> DataFrame:
    """Enrich each stored reading with its city's population as of the reading's timestamp."""
    readings = (
        read_history(spark, archive)
        .filter("city IS NOT NULL AND timestamp IS NOT NULL")
        .select("id", "city", "timestamp", "celsius")
    )
    return population.with_population_as_of(readings, read_updates(spark, archive))


def dimension_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Report city names that are unmatched or fan out when readings are joined to populations."""
    return population.join_coverage(
        read_history(spark, archive), latest_population(spark, archive)
    )
