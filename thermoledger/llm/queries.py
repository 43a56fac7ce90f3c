"""Runs each corpus operator with its production settings on the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoledger.llm.columns import normalise_whitespace, text_or_empty
from thermoledger.llm.graph_search import search_graph
from thermoledger.llm.language_model import train_and_score
from thermoledger.llm.line_dedup import remove_boilerplate
from thermoledger.llm.matches import format_spans
from thermoledger.llm.mixing import plan_mix
from thermoledger.llm.neighbour_graph import build_graph
from thermoledger.llm.packing import pack_pieces
from thermoledger.llm.pii import find_pii
from thermoledger.llm.pii_labelers import BASE_KINDS
from thermoledger.llm.quality import METRIC_COLUMNS, RESULT_COLUMNS, evaluate_quality
from thermoledger.llm.simhash import near_duplicate_groups
from thermoledger.llm.substring_dedup import remove_repeated_spans
from thermoledger.llm.tokens import tokenize_into_chunks

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with boilerplate lines shared by many sources removed."""
    return remove_boilerplate(read_documents(spark, folder)).select(
        "doc_id", "n_lines_removed", "text"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining text."""
    text_digest = F.sha2(normalise_whitespace(text_or_empty()), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_spans(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on a 90% split of the documents."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    _, scores_df = train_and_score(
        read_documents(spark, folder), is_training, keep_singletons=True
    )
    return scores_df


def packing_layout(
    docs_df: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks_df = tokenize_into_chunks(docs_df, tokenizer_file, SEQUENCE_TOKENS)
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return packing_layout(read_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search_graph(
        build_graph(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its well-formed identifiers."""
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(F.filter(spans, lambda span: span["base"])), 256)
    return find_pii(read_documents(spark, folder)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    mix_df = plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result."""
    return evaluate_quality(read_documents(spark, folder)).select(
        "doc_id", *METRIC_COLUMNS, *RESULT_COLUMNS
    )
