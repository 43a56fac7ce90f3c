"""Finds personal data by weak supervision. Built-in functions only.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. From the
corpus-wide counts of vote patterns, expectation-maximisation estimates the labelers' reliabilities.
The resulting soft labels train a logistic span classifier, which is applied as a column expression.

Well-formed emails, IP addresses, card numbers and international phone numbers are always reported.
The classifier decides on the other kinds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.columns import (
    stash_columns,
    restore_columns,
    row_key,
    text_or_empty,
)
from thermoledger.llm.label_model import estimate_accuracies, log_odds, train_classifier
from thermoledger.llm.matches import locate_matches, mask_spans
from thermoledger.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    build_labeler_columns,
    build_feature_columns,
    well_formed,
)
from thermoledger.llm.scratch import ScratchSpace


@dataclass(frozen=True)
class SpanClassifier:
    """The labelers' estimated accuracies, and a weight for each vote, trait and kind."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def train(cls, candidates: DataFrame) -> SpanClassifier:
        """Learn from all of :func:`voted_candidates`; only the counts of distinct patterns are collected."""
        voters = list(build_labeler_columns())
        others = list(build_feature_columns())
        features = [
            *voters,
            *others,
            *(_feature_column(kind).alias(kind) for kind in KINDS),
        ]
        table = np.array(
            sorted(candidates.groupBy(*features).count().collect()), float
        ).reshape(-1, len(features) + 1)
        patterns, counts = table[:, :-1], table[:, -1]
        priors = np.array([kind.prior for kind in KINDS.values()])
        accuracies = estimate_accuracies(
            patterns[:, : len(voters)], patterns[:, -len(KINDS) :] @ priors, counts
        )
        label_weights = np.concatenate(
            [log_odds(accuracies), np.zeros(len(others)), log_odds(priors)]
        )
        weights = train_classifier(patterns, len(voters), label_weights, counts)
        return cls(
            dict(zip(voters, accuracies.tolist())),
            dict(zip([*voters, *others, *KINDS], weights.tolist())),
        )

    def probability(self) -> Column:
        return 1 / (
            1
            + F.exp(
                -sum(
                    _feature_column(name) * weight
                    for name, weight in self.weights.items()
                )
            )
        )


def _feature_column(name: str) -> Column:
    return (F.col("kind") == name).cast("int") if name in KINDS else F.col(name)


def label_candidates(docs: DataFrame) -> DataFrame:
    """(key, kind, start, end, base) of every candidate span, with a column for each labeler and trait."""
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    found = locate_matches(
        texts, {name: (kind.clue, kind.pattern) for name, kind in KINDS.items()}
    )
    base = F.col("kind").isin(*BASE_KINDS) & well_formed()
    return found.withColumns(
        {"base": base, **build_labeler_columns(), **build_feature_columns()}
    ).drop("value", "before", "after")


def _select_accepted_spans(
    candidates: DataFrame, classifier: SpanClassifier, threshold: float
) -> DataFrame:
    """Per key, its base spans and the classifier's spans that overlap none of those."""
    base = F.col("base")
    start = F.col("start")
    end = F.col("end")
    scored = candidates.select(
        "key", "kind", start, end, base, classifier.probability().alias("probability")
    )
    accepted = scored.filter(
        base | (~F.col("kind").isin(*BASE_KINDS) & (F.col("probability") > threshold))
    )
    document = Window.partitionBy("key")
    overlaps = (F.max(F.when(base, end)).over(document.orderBy(start)) > start) | (
        F.min(F.when(base, start)).over(document.orderBy(start.desc())) < end
    )
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span = F.struct("kind", start, end, base, "probability")
    return (
        accepted.withColumn("overlaps", overlaps.eqNullSafe(True))
        .filter(base | ~F.col("overlaps"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct(rank, span.alias("span"))))[
                "span"
            ].alias("spans")
        )
    )


def _with_spans(
    docs: DataFrame, classifier: SpanClassifier | None, threshold: float
) -> DataFrame:
    scratch = ScratchSpace(docs.sparkSession, "personal-data")
    candidates = scratch.write(label_candidates(docs), "candidates")
    spans = _select_accepted_spans(
        candidates, classifier or SpanClassifier.train(candidates), threshold
    )
    spans = scratch.write(spans, "spans")
    scratch.drop(candidates)
    rows = stash_columns(docs, key=row_key(), text=F.col("text")).join(
        spans, "key", "left"
    )
    return rows.withColumn("spans", F.coalesce("spans", F.array()))


def find_pii(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its ``spans`` of (kind, start, end, base, probability).

    Spans are ordered by kind as in ``KINDS``, then by start; positions are code points, end
    exclusive. Unless a classifier is given, one is trained on these documents.

    Null and empty texts have no spans. Repeated rows come back repeated but count once in training.
    Ids may be null. Other columns pass through, except one named ``spans``, which is replaced.
    """
    return restore_columns(
        _with_spans(docs, classifier, threshold), spans=F.col("spans")
    )


def mask_pii(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """``docs`` with a mark such as ``[EMAIL]`` in place of every span that :func:`find_personal_data` finds."""
    return restore_columns(
        _with_spans(docs, classifier, threshold),
        text=mask_spans(F.col("text"), F.col("spans")),
    )
