"""Score documents with a Katz backoff n-gram model (Katz, 1987) trained on the corpus.

    P(w | h) = d(c) * c / count(h)           if the n-gram h w is stored with count c
             = weight(h) * P(w | shorter h)  otherwise

d is the Good-Turing discount, and the backoff weights make each context's probabilities sum to one
over the vocabulary and the unknown word. The model and the vocabulary stay distributed: each token
is routed to the partition of its longest n-gram, and only lookup misses go on to the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.batches import BatchIterator, lengths_to_offsets, splitmix64
from thermoledger.llm.ngram_tables import (
    BucketIndex,
    OrderTables,
    Unigrams,
    estimate_orders,
    extract_ngrams,
)
from thermoledger.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    BucketGroup,
    hash_partition,
    route_to_buckets,
    iter_record_chunks,
    map_buckets,
    plan_bucket_groups,
)
from thermoledger.llm.scratch import ScratchSpace
from thermoledger.llm.vocabulary import (
    Vocabulary,
    iter_blocks,
    sum_by_key,
    merge_counts,
    tokenize,
)

# Partial scores are shuffled as fixed-point integers in this unit.
_SCORE_UNIT = 2.0**-32
_BASE_SMOOTHING = 0.1


def _compute_partial_scores(
    requests_df: DataFrame,
    orders: list[OrderTables],
    unigrams: Unigrams,
    scratch: ScratchSpace,
    group: BucketGroup = BucketGroup(),
) -> list[DataFrame]:
    """Persist and return packed partial document scores for a bucket group's requests, highest order first."""
    *lower_orders, tables = orders
    layout = tables.layout
    next_layout = lower_orders[-1].layout if lower_orders else None

    def with_missed_flag(batch: pa.RecordBatch, missed: bool) -> pa.RecordBatch:
        return batch.append_column("missed", pa.array(np.full(len(batch), missed)))

    def score_bucket(
        _: int, payloads: Iterator[bytes], *table_payloads: list[bytes]
    ) -> BatchIterator:
        bucket_index = BucketIndex(layout, *table_payloads)
        for doc_numbers, *ngrams in iter_record_chunks(payloads):
            is_known, factors = bucket_index.look_up(ngrams)
            missed = np.flatnonzero(~is_known)
            if next_layout:
                yield with_missed_flag(
                    next_layout.ask(
                        [column[missed] for column in ngrams[1:]], doc_numbers[missed]
                    ),
                    True,
                )
            else:
                factors[missed] *= unigrams.probabilities(ngrams[-1][missed])
            doc_numbers, log_probs = sum_by_key([doc_numbers], np.log10(factors))
            losses = np.rint(-log_probs / _SCORE_UNIT).astype(np.int64)
            yield with_missed_flag(
                hash_partition(
                    [doc_numbers, losses], splitmix64(doc_numbers), layout.buckets
                ),
                False,
            )

    routed_df = route_to_buckets(requests_df, layout.buckets)
    results_df = map_buckets(
        routed_df,
        score_bucket,
        f"{PACKED_BLOCK_SCHEMA}, missed boolean",
        group.of(tables.ngrams),
        group.of(tables.contexts),
    )
    results_df = scratch.write_packed(results_df, "answers")
    return (
        [
            results_df,
            *_compute_partial_scores(
                results_df.filter("missed"), lower_orders, unigrams, scratch
            ),
        ]
        if lower_orders
        else [results_df]
    )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz model. Its tables stay in the shared checkpoint directory for the application's lifetime."""

    vocabulary: Vocabulary
    orders: list[OrderTables]

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score new documents as in :func:`train_and_score`, treating all of them as held out."""
        scratch = ScratchSpace(docs_df.sparkSession, "scoring")
        metadata_df, blocks_df = tokenize(docs_df, F.lit(False), scratch)
        return _score_documents(
            self,
            metadata_df,
            _encode_blocks(self.vocabulary, blocks_df, scratch),
            scratch,
        )


def _encode_blocks(
    vocabulary: Vocabulary, blocks_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    encoded_df = scratch.write_packed(vocabulary.encode(blocks_df), "encoded")
    scratch.drop(blocks_df)
    return encoded_df


def _compute_document_losses(
    model: KatzModel, blocks_df: DataFrame, group: BucketGroup, scratch: ScratchSpace
) -> DataFrame:
    """Sum each document's ``loss``, in score units, over tokens whose longest n-gram is in the bucket group."""
    layout = model.orders[-1].layout

    def build_requests(batches: BatchIterator) -> BatchIterator:
        for block in iter_blocks(batches):
            yield layout.ask(
                extract_ngrams(block, layout.order),
                np.repeat(block.numbers, block.lengths),
                share=group,
            )

    def sum_losses(_: int, payloads: Iterator[bytes]) -> BatchIterator:
        yield pa.record_batch(merge_counts(payloads), ["number", "loss"])

    requests_df = blocks_df.select("payload").mapInArrow(
        build_requests, PACKED_BLOCK_SCHEMA
    )
    result_dfs = _compute_partial_scores(
        requests_df, model.orders, Unigrams(model.vocabulary.counts), scratch, group
    )
    partial_losses_df = route_to_buckets(
        reduce(DataFrame.union, result_dfs).filter(~F.col("missed")), layout.buckets
    )
    losses_df = scratch.write(
        map_buckets(partial_losses_df, sum_losses, "number long, loss long"), "scores"
    )
    scratch.drop(*result_dfs)
    return losses_df


def _score_documents(
    model: KatzModel,
    metadata_df: DataFrame,
    blocks_df: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    word_counts = model.vocabulary.counts
    smoothed_total = word_counts.tokens + _BASE_SMOOTHING * (
        word_counts.words.sum() + 1
    )

    def score_baseline(batches: BatchIterator) -> BatchIterator:
        for block in iter_blocks(batches):
            counts = word_counts.of(block.tokens)
            doc_offsets = lengths_to_offsets(block.lengths)[:-1]
            yield pa.record_batch(
                {
                    "number": block.numbers,
                    "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
                    "base_score": np.add.reduceat(
                        np.log10((counts + _BASE_SMOOTHING) / smoothed_total),
                        doc_offsets,
                    ),
                }
            )

    bucket_groups = plan_bucket_groups(blocks_df.sparkSession, model.vocabulary.buckets)
    losses_df = reduce(
        DataFrame.union,
        [
            _compute_document_losses(model, blocks_df, group, scratch)
            for group in bucket_groups
        ],
    )
    scores_df = losses_df.groupBy("number").agg(
        (-F.sum("loss") * _SCORE_UNIT).alias("score")
    )
    baseline_df = blocks_df.select("payload").mapInArrow(
        score_baseline, "number long, n_known long, base_score double"
    )
    return (
        metadata_df.join(baseline_df, "number")
        .join(scores_df, "number")
        .withColumns(
            {
                "held_out": ~F.col("training"),
                "train_tokens": F.lit(word_counts.tokens).cast("long"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


def train_and_score(
    docs_df: DataFrame,
    is_training: Column,
    order: int = 3,
    keep_singletons: bool = True,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows of ``docs_df`` (doc_id, text) where ``is_training`` is true, and score all rows.

    The scores are (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score): ``score``
    is the text's log10 probability, and ``base_score`` is the same under an add-0.1 unigram baseline.
    Tokens are ASCII-lowercased words plus one end token. Every n-gram is counted and stored with its
    Good-Turing discount. Disabling ``keep_singletons`` gives a smaller, less accurate model by pruning
    n-grams of order three or higher that occur only once and assigning their mass to backoff.

    A null or empty text yields only the end token. Duplicate rows are each counted and scored, ids may
    be null, and other columns are ignored. With no training rows, every token is unknown and scores are 0.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    scratch = ScratchSpace(docs_df.sparkSession, "language-model")
    metadata_df, blocks_df = tokenize(docs_df, is_training, scratch)
    num_tokens, num_training_docs = metadata_df.agg(
        F.sum("n_tokens"), F.count_if("training")
    ).first()
    vocabulary = Vocabulary.count(blocks_df, num_tokens or 0, scratch)
    encoded_df = _encode_blocks(vocabulary, blocks_df, scratch)
    min_counts = [
        1 if length == 2 or keep_singletons else 2 for length in range(2, order + 1)
    ]
    orders = estimate_orders(
        encoded_df,
        Unigrams(vocabulary.counts),
        num_training_docs,
        vocabulary.buckets,
        min_counts,
        scratch,
    )
    model = KatzModel(vocabulary, orders)
    return model, _score_documents(model, metadata_df, encoded_df, scratch)
