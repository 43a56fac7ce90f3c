"""Documents as rows of line hashes, and back. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.columns import let, normalise_whitespace


def normalise(line: Column) -> Column:
    """Lower case, with single spaces between words and none around them."""
    return F.lower(normalise_whitespace(line))


def explode_lines(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per line of ``text`` that has a word: ``keep``, position, line_hash and line_words."""
    lines = F.transform(F.split("text", "\n"), normalise)
    line = F.col("line")
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return (
        docs.select(*keep, F.posexplode(lines).alias("position", "line"))
        .filter(line != "")
        .select(
            *keep,
            "position",
            F.xxhash64(line).alias("line_hash"),
            (spaces + 1).alias("line_words"),
        )
    )


def remove_lines(rows: DataFrame, removals: DataFrame) -> DataFrame:
    """Join rows to their removals by ``key``, and take the lines at those ``positions`` out of ``text``.

    The removals grow with the corpus and compress too well for their file size to tell, so they
    are never broadcast.
    """
    text = F.col("text")
    positions = F.col("positions")

    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    shortened = F.when(positions.isNull(), text).otherwise(
        let(F.split(text, "\n"), remaining)
    )
    return rows.join(removals.hint("merge"), "key", "left").withColumn(
        "text", shortened
    )
