"""Stores intermediate tables in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoledger.session import overridden
from thermoledger.storage import Folder, create_work_folder

# Delete a write's shuffle files as soon as it finishes, rather than at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}
# Large, already compressed values gain nothing from Parquet encodings and fill a page in a few rows.
_BINARY_PAYLOAD_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#payload": False,
    "parquet.page.size.row.check.min": 4,
}


class ScratchSpace:
    """Manages a job's intermediate tables. Any not dropped explicitly are deleted when the application ends.

    Writing a table truncates the lineage. It also matters for hot keys: adaptive query execution
    splits a skewed join with a stored table, but not one with an aggregate on the join key.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = Folder(spark, create_work_folder(spark, job))
        self._names: dict[DataFrame, str] = {}

    def write(self, df: DataFrame, label: str, **options) -> DataFrame:
        name = self._folder.new_name(label)
        path = self._folder.path_of(name)
        with overridden(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_PARQUET_OPTIONS | options).parquet(path)
        stored_df = self._spark.read.schema(df.schema).parquet(path)
        self._names[stored_df] = name
        return stored_df

    def write_packed(self, df: DataFrame, label: str) -> DataFrame:
        return self.write(df, label, **_BINARY_PAYLOAD_OPTIONS)

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`write`. They must not be read afterwards."""
        for table in tables:
            self._folder.discard(self._names.pop(table))
