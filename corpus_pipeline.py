"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. Edge cases follow each operator's documented behavior: null and
empty texts fail the quality rules, and duplicate rows are collapsed by the near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.llm.line_dedup import drop_boilerplate
from thermoledger.llm.mixing import mix_sources
from thermoledger.llm.quality import drop_low_quality
from thermoledger.llm.queries import SOURCE_WEIGHTS, packing_layout, read_documents
from thermoledger.llm.scratch import ScratchSpace
from thermoledger.llm.simhash import drop_near_duplicates


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, so it stays accurate after lines are removed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-content documents, and strip host template lines from the rest."""
    return _update_char_count(drop_low_quality(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines shared by many sources only in their first document. No documents are dropped."""
    return _update_char_count(drop_boilerplate(docs, keep_first=True))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears up to three times, with its original id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicate rows, a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next."""
    scratch = ScratchSpace(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name)
        scratch.drop(*previous_outputs)
        previous_outputs = [docs]
    return docs
