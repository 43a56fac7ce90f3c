"""Mixes sources to target weights by weighted sampling without replacement. Built-in functions only.

A source is first taken whole as often as its target allows. The rest of the target is filled in the
order of exponential keys divided by quality (Efraimidis and Spirakis, 2006), so that better
documents are likelier to be among those taken once more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.columns import (
    stash_columns,
    count_words,
    deduplicate_by_key,
    restore_columns,
    row_key,
    text_or_empty,
)
from thermoledger.llm.ordering import with_exclusive_prefix_sum
from thermoledger.llm.scratch import ScratchSpace

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6


def prose_quality(text: Column) -> Column:
    """A weight up to 1 that falls quickly with the share of digits and symbols in a text."""
    clutter = F.regexp_count(text, F.lit(r"[^a-z\x20.,\p{L}\p{M}\s]"))
    return F.pow(1 - clutter / F.greatest(F.length(text), F.lit(1)), 8)


def _assign_source_weights(
    sources: DataFrame, weights: Weights, scratch: ScratchSpace
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and not negative")
    if isinstance(weights, Mapping):
        named = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(0.0)))
    ranked = with_exclusive_prefix_sum(
        sources, "rank", F.lit(1), [], [F.asc_nulls_last("source")], scratch
    )
    cycle = F.array(*(F.lit(float(weight)) for weight in weights))
    return scratch.write(
        ranked.withColumn("weight", cycle[F.col("rank") % len(values)]).drop("rank"),
        "weights",
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Share the budget by weight, resharing what exceeds a source's limit until no source is above it."""
    limit = F.col("source_size") * max_epochs
    weight = F.col("weight")
    per_weight = 0.0
    while True:
        full = limit <= weight * per_weight
        rest, open_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(~full, weight)),
        ).first()
        if not open_weight or rest / open_weight <= per_weight:
            return sources.withColumn(
                "target", F.least(limit.cast("double"), weight * per_weight)
            )
        per_weight = rest / open_weight


def _plan_mix_by_key(
    docs: DataFrame,
    weights: Weights,
    source: str,
    quality: Column | None,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    scratch = ScratchSpace(docs.sparkSession, "mixing")
    quality = (
        prose_quality(text_or_empty()) if quality is None else quality.cast("double")
    )
    key = row_key(F.xxhash64(source))
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / 2.0**52
    measured = docs.select(
        key.alias("key"),
        "doc_id",
        # As a struct, a null source joins like any other.
        F.struct(F.col(source).cast("string").alias("name")).alias("group"),
        count_words(text_or_empty()).alias("size"),
        (
            -F.log(uniform)
            / F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
        ).alias("draw"),
    )
    measured = scratch.write(measured, "sizes")
    totals = measured.groupBy(F.col("group.name").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    sources = _allocate_targets(
        _assign_source_weights(scratch.write(totals, "sources"), weights, scratch),
        share,
        max_epochs,
    )
    queued = with_exclusive_prefix_sum(
        measured,
        "before",
        F.col("size"),
        ["group"],
        [F.col("draw"), F.col("key")],
        scratch,
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    # The document that crosses the target is taken if that comes nearer to it.
    copies = epochs + (F.col("before") + F.col("size") / 2 < remainder).cast("long")
    mixed = queued.join(
        sources.withColumn("group", F.struct(F.col("source").alias("name"))), "group"
    )
    results = {"taken": copies * F.col("size"), "copies": copies}
    return mixed.withColumns(results).select(
        "key", "doc_id", "source", "size", "source_size", "target", *results
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    source: str = "source",
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, copies) for every row of ``docs``; sizes in words.

    The mix has ``share`` times the corpus's words. ``weights`` maps sources to weights (0 if left
    out), or is a list that repeats over the sources in code point order, null last. No source is
    taken more than ``max_epochs`` times, and each ends within half a document of its target.
    ``quality`` defaults to :func:`prose_quality`; null, NaN or non-positive values come last.

    Null and empty texts have size 0, and a source without words is not taken. A null source is a
    source. Each repeated row counts as a document, and ids may be null. The result depends on the
    rows and the seed, not on their order or partitioning.
    """
    return _plan_mix_by_key(
        docs, weights, source, quality, share, max_epochs, seed
    ).drop("key")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    source: str = "source",
    quality: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, unchanged, each as often as :func:`plan_mix` takes it."""
    plan = _plan_mix_by_key(docs, weights, source, quality, share, max_epochs, seed)
    taken = plan.filter(F.col("copies") > 0).select(
        "key", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return restore_columns(
        deduplicate_by_key(stash_columns(docs, key=row_key(F.xxhash64(source)))).join(
            taken, "key"
        )
    )
