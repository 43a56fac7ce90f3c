"""Quality rules: repetition within a document, and lines that a host repeats across documents.

Built-in functions only. The measures of a single text are array expressions and need no shuffle;
only line hashes are shuffled to count documents per host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.columns import (
    WORD_PATTERN,
    stash_columns,
    let,
    restore_columns,
    row_key,
    text_or_empty,
    extract_words,
)
from thermoledger.llm.lines import explode_lines, remove_lines
from thermoledger.llm.scratch import ScratchSpace

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    "base_failed",
    "kept",
    "depleted",
    "n_lines_removed",
    "n_words_removed",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """A document fails if it is short or repetitive, and is depleted if little is left without template lines.

    A line is a template on a host if more than ``max_line_documents`` of its documents have it,
    however many documents the host has.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    min_words_left: int = 10
    min_share_left: float = 0.3


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def _count_repeated_window_words(words: Column, width: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["words"].isin(
                F.get(windows, at - 1)["words"], F.get(windows, at + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(found: Column) -> Column:
        added = F.transform(
            found, lambda start, at: F.least(start - F.get(found, at - 1), F.lit(width))
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def window_at(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, width), " ").alias("words"),
            start.alias("start"),
        )

    # Most texts repeat nothing, which hashes show cheaply. The others have their windows sorted as text.
    hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashed: F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashed, start, width))
        ),
    )
    exact = let(
        let(F.sort_array(F.transform(starts, window_at)), repeated_starts), covered
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(exact)
    )


def compute_text_metrics(text: Column, repeat_window: int) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for a text that is not null."""

    def measures(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
            "n_repeat_words": _count_repeated_window_words(words, repeat_window),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), measures)


def _find_template_lines(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document key, the positions of its host's template lines and the words in them."""
    scratch = ScratchSpace(rows.sparkSession, "quality")
    lines = scratch.write(explode_lines(rows, "key", "host"), "lines")
    counted = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("key.content").alias("documents")
    )
    templates = scratch.write(
        counted.filter(F.col("documents") > rules.max_line_documents), "templates"
    )
    found = lines.join(templates, ["host", "line_hash"], "left_semi").select(
        "key", "position", "line_words"
    )
    removals = scratch.write(
        found.distinct()
        .groupBy("key")
        .agg(
            F.collect_list("position").alias("positions"),
            F.sum("line_words").alias("removed"),
        ),
        "removals",
    )
    scratch.drop(lines, templates)
    return removals


def _apply_quality_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    rows = stash_columns(
        docs,
        key=row_key(F.xxhash64(host)),
        host=F.xxhash64(host),
        text=F.col("text").cast("string"),
    )
    removals = _find_template_lines(rows, rules)
    # As the output of a generator, the measures are not copied into every filter that uses them.
    measured = rows.select(
        "*",
        F.inline(F.array(compute_text_metrics(text_or_empty(), rules.repeat_window))),
    )

    words = F.col("n_words")
    removed = F.coalesce("removed", F.lit(0))
    failed = (words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    )
    depleted = (removed > 0) & (
        words - removed
        < F.greatest(F.lit(rules.min_words_left), words * rules.min_share_left)
    )
    return remove_lines(measured, removals).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & ~depleted,
            "depleted": depleted,
            "n_lines_removed": F.coalesce(F.array_size("positions"), F.lit(0)).cast(
                "long"
            ),
            "n_words_removed": removed,
        }
    )


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, host) with its measures and verdict, and ``text`` without templates.

    Adds the ``MEASURES`` of the input text and the ``VERDICT`` columns, replacing any of those names.
    Lines are compared without regard to case and spacing. Copies of one text count as one document:
    they are no template, and deduplication is left to keep one of them.

    A null or empty text has no words and fails; it stays null or empty. A null host is one host.
    Repeated rows come back repeated, with the same verdict. Ids may be null.
    """
    return restore_columns(
        _apply_quality_rules(docs, host, rules),
        **{name: F.col(name) for name in ("text", *METRIC_COLUMNS, *RESULT_COLUMNS)},
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with their own columns and ``text`` without templates."""
    return restore_columns(
        _apply_quality_rules(docs, host, rules).filter("kept"), text=F.col("text")
    )
