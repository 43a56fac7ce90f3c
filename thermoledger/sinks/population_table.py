"""A persistent population table maintained by batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoledger.operators.population import (
    PLACE_KEYS,
    POPULATION_SCHEMA,
    UPDATE_RANK,
    compute_upserts,
)
from thermoledger.sinks.versioned import RankedTable


class PopulationTable(RankedTable):
    """The latest population per place, with the ``updated_at_ts`` of the update that set it."""

    def __init__(self, spark: SparkSession, path: str, **options):
        schema = f"{POPULATION_SCHEMA}, updated_at_ts STRING"
        super().__init__(spark, path, schema, PLACE_KEYS, UPDATE_RANK, **options)

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Apply updates and return the changed rows, with ``change`` set to ``inserted`` or ``updated``.

        An older update never overwrites a newer one, so the upsert is idempotent.
        """
        base = self.current()
        return self.append(compute_upserts(self.read(base), updates), base)
