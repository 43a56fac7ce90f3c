"""Maintain the population table from a stream of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermoledger.operators import population
from thermoledger.sinks.population_table import PopulationTable
from thermoledger.streaming.queries import publish_updates


class PopulationStream:
    """Maintains each place's latest population in ``table``, exposed as a temp view under ``name``.

    The state holds one row per place, and each batch upserts only the places it contains.
    Late updates are never dropped and state never expires.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "statistics"):
        self.table = PopulationTable(spark, f"{folder}/table")
        self.name = name
        self._checkpoint = f"{folder}/checkpoint"

    def read(self) -> DataFrame:
        return self.table.read().select(*population.PLACE_KEYS, "population")

    def start(self, updates: DataFrame) -> StreamingQuery:
        return publish_updates(
            population.get_latest_updates(updates),
            self.table,
            self.read,
            self.name,
            self._checkpoint,
        )
