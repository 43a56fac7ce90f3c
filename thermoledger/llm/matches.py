"""Regular-expression matches as rows, with their positions and surroundings. Built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.columns import let

CONTEXT_CHARS = 48


def _extract_matches(kind: str, pattern: str, text: Column) -> Column:
    """Each match, with the distance from the end of the one before. The gaps between them give the context."""

    def described(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, at: F.struct(
                F.lit(kind).alias("kind"),
                at.alias("number"),
                (F.length(gaps[at]) + F.length(value)).alias("step"),
                value.alias("value"),
                F.substring(gaps[at], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[at + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: described(values, gaps)),
        ),
    )


def locate_matches(
    rows: DataFrame, patterns: Mapping[str, tuple[str, str]], *keep: str
) -> DataFrame:
    """(key, *keep, kind, start, end, value, before, after) for the leftmost non-overlapping matches per kind.

    ``rows`` has ``key`` and a ``text`` that is not null. ``patterns`` gives each kind a cheap clue,
    without which a text cannot match, and its pattern; a clue that kinds share is sought once.
    Positions are code points from 0, end exclusive. They are running sums of lengths, so the work
    is linear in the text however many matches it has.
    """
    text, by_clue = F.col("text"), {}
    for kind, (clue, pattern) in patterns.items():
        by_clue.setdefault(clue, []).append(_extract_matches(kind, pattern, text))

    def together(arrays: list[Column]) -> Column:
        return F.flatten(F.array_compact(F.array(*arrays)))

    found = together(
        [F.when(text.rlike(clue), together(arrays)) for clue, arrays in by_clue.items()]
    )
    in_turn = (
        Window.partitionBy("key", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.select("key", *keep, F.inline(found))
        .distinct()
        .withColumn("end", F.sum("step").over(in_turn))
        .withColumn("start", F.col("end") - F.length("value"))
        .select("key", *keep, "kind", "start", "end", "value", "before", "after")
    )


def format_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    each = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(each, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each span. Where spans overlap, every character of each goes."""

    def mark(span: Column) -> Column:
        return F.struct(
            span["start"].alias("at"),
            F.printf(F.lit("[%S]"), span["kind"]).alias("piece"),
        )

    def replaced(characters: Column) -> Column:
        hidden = F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
        )
        shown = F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size(characters) - 1), hidden
        )
        kept = F.transform(
            shown, lambda at: F.struct(at.alias("at"), characters[at].alias("piece"))
        )
        return F.array_join(
            F.sort_array(F.concat(kept, F.transform(spans, mark)))["piece"], ""
        )

    return F.when(F.size(spans) > 0, let(F.split(text, ""), replaced)).otherwise(text)
