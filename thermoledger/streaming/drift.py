"""Report population files that are unreadable or have schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoledger.operators.population_files import detect_schema_drift, infer_schema
from thermoledger.sinks.versioned import VersionedTable
from thermoledger.sources.population_folder import read_existing_files, watch_files
from thermoledger.storage import staged
from thermoledger.streaming.queries import build_stream_writer

_REPORT_SCHEMA = "file_name STRING, field STRING, finding STRING, expected_type STRING, found_type STRING"


def _strip_scheme(path: Column | str) -> Column:
    return F.regexp_replace(path, "^[^/]*:/+", "").alias("path")


class DriftReport:
    """Appends the :func:`detect_schema_drift` findings for each file in a watched folder to ``table`` exactly once.

    The baseline ``schema`` is inferred from the files present on the first start and is never updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/report", _REPORT_SCHEMA)
        self.schema = VersionedTable(
            spark, f"{folder}/schema", "field STRING, data_type STRING"
        )
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"

    def start(self, watched_folder: str) -> StreamingQuery:
        if not self.schema.current().number:
            self.schema.replace(
                infer_schema(read_existing_files(self._spark, watched_folder))
            )
        files = watch_files(self._spark, watched_folder)
        return (
            build_stream_writer(files, "population_drift", self._checkpoint)
            .foreachBatch(self._judge)
            .start()
        )

    def _listed_paths(self, batch_id: int) -> DataFrame:
        """Read a batch's file paths from the source's metadata log, which includes empty files that yield no rows."""
        reader = self._spark.read.schema("path STRING, batchId BIGINT")
        entries = reader.json(
            f"{self._checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}"
        ).filter(F.col("batchId") == batch_id)
        return entries.select(
            _strip_scheme(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))))
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.current().notes.get("batch") == batch_id:
            return
        bodies = batch_df.select(_strip_scheme("path"), "body").join(
            self._listed_paths(batch_id), "path", "full"
        )
        with staged(bodies.fillna({"body": ""}), "population-files") as files:
            findings = detect_schema_drift(files, self.schema.read())
            report = findings.withColumn(
                "file_name", F.substring_index("path", "/", -1)
            ).drop("path")
            self.table.append(report, batch=batch_id)
