"""Remove boilerplate lines that appear on many distinct sites.

Distinct sites per line hash are estimated with HyperLogLog. Sketches are combined before the shuffle,
so even the most frequent line costs one sketch per task. Exact counts are computed only for lines
whose estimate is within the error margin of the threshold, and those have few sites by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.columns import stash_columns, restore_columns, row_key
from thermoledger.llm.lines import explode_lines, remove_lines
from thermoledger.llm.scratch import ScratchSpace

_MARGIN_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int, scratch: ScratchSpace
) -> DataFrame:
    """Return (line_hash, first_id, sites) for lines on at least ``min_sites`` sites, given (line_hash, site, key)."""
    error_margin = 1 + min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (
        sketch_bits / 2
    )
    sketches_df = lines_df.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch"),
        F.min("key.id").alias("first_id"),
    )
    estimates_df = sketches_df.select(
        "line_hash", "first_id", F.hll_sketch_estimate("sketch").alias("sites")
    )
    candidates_df = scratch.write(
        estimates_df.filter(F.col("sites") >= min_sites - error_margin), "estimates"
    )

    is_above_margin = F.col("sites") > min_sites + error_margin
    exact_counts_df = (
        lines_df.select("line_hash", "site")
        .distinct()
        .join(candidates_df.filter(~is_above_margin), "line_hash")
        .groupBy("line_hash", "first_id")
        .agg(F.count("*").alias("sites"))
    )
    return candidates_df.filter(is_above_margin).unionByName(
        exact_counts_df.filter(F.col("sites") >= min_sites)
    )


def _apply_line_removals(
    docs_df: DataFrame,
    site_column: str,
    min_sites: int,
    keep_first: bool,
    sketch_bits: int,
) -> DataFrame:
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    scratch = ScratchSpace(docs_df.sparkSession, "line-dedup")
    keyed_df = stash_columns(
        docs_df,
        key=row_key(),
        site=F.xxhash64(site_column),
        text=F.col("text").cast("string"),
    )
    lines_df = scratch.write(
        explode_lines(keyed_df, "key", "site").drop("line_words"), "lines"
    )
    boilerplate_df = scratch.write(
        find_boilerplate_lines(lines_df, min_sites, sketch_bits, scratch), "boilerplate"
    )

    matched_df = lines_df.join(boilerplate_df, "line_hash")
    if keep_first:
        matched_df = matched_df.filter(F.col("key.id") != F.col("first_id"))
    removals_df = scratch.write(
        matched_df.groupBy("key").agg(F.collect_set("position").alias("positions")),
        "removals",
    )
    scratch.drop(lines_df, boilerplate_df)
    return remove_lines(keyed_df, removals_df)


def remove_boilerplate(
    docs_df: DataFrame,
    site_column: str = "source",
    min_sites: int = 8,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``docs_df`` (doc_id, text, site), keeping all rows.

    Lines are split on line feeds and compared after normalising case and whitespace. ``text`` is
    replaced and ``n_lines_removed`` is added (or replaced); other columns pass through. With
    ``keep_first``, each line is kept in the lowest-id document that contains it, so one copy of a
    widely syndicated article is retained.

    Null texts, empty texts and blank lines are unchanged, and a text with every line removed becomes
    empty. Null sites count as one site. Duplicate rows are preserved and do not increase site counts.
    Null ids sort last.
    """
    num_removed = F.coalesce(F.array_size("positions"), F.lit(0)).cast("long")
    cleaned_df = _apply_line_removals(
        docs_df, site_column, min_sites, keep_first, sketch_bits
    )
    return restore_columns(cleaned_df, text=F.col("text"), n_lines_removed=num_removed)


def drop_boilerplate(
    docs_df: DataFrame,
    site_column: str = "source",
    min_sites: int = 8,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines as in :func:`remove_boilerplate`, but return only the columns of ``docs_df``."""
    return restore_columns(
        _apply_line_removals(docs_df, site_column, min_sites, keep_first, sketch_bits),
        text=F.col("text"),
    )
