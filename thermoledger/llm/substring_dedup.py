"""Removes long word sequences that occur more than once in a corpus.

Candidate duplicate passages form the reference set, which is sharded with one suffix automaton per
shard. Document passages are streamed through their shard's automaton to compute matching statistics.

The automata of the most heavily loaded shards are broadcast, up to a word budget, so their passages
are matched without a shuffle. The reference set grows with the corpus, so the remaining passages are
shuffled to the task that builds their shard's automaton. Skewed shards are salted across several tasks.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable
from functools import cache
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoledger.llm.automaton import SuffixAutomaton, merge_spans
from thermoledger.llm.batches import (
    BatchIterator,
    map_groups,
    split_batches_by_text_size,
)
from thermoledger.llm.columns import stash_columns, restore_columns, text_or_empty
from thermoledger.llm.passages import find_candidate_passages
from thermoledger.llm.scratch import ScratchSpace

_SPANS_ARROW_SCHEMA = pa.schema(
    [("key", pa.binary()), ("start", pa.int64()), ("end", pa.int64())]
)
_SPANS_DDL = "key binary, start long, end long"
_REMOVAL_RESULT_DDL = "text string, n_words long, n_removed long, spans array<struct<start long, end long>>"
_STREAMED_WORDS_PER_TASK = 4_000_000
_MAX_BROADCAST_SHARDS = 1000


def _build_automaton(reference: pa.ListScalar) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        (passage["text"].split(" "), passage["copies"]) for passage in reference.as_py()
    )


def _match_batches(
    batches: BatchIterator,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> BatchIterator:
    for batch in split_batches_by_text_size(batches):
        rows = zip(
            *(batch[name].to_pylist() for name in ("shard", "key", "start", "text"))
        )
        spans = [
            {"key": key, "start": offset + start, "end": offset + end}
            for shard, key, offset, text in rows
            for start, end in get_automaton(shard).repeated_spans(
                text.split(" "), min_words
            )
        ]
        yield pa.RecordBatch.from_pylist(spans, _SPANS_ARROW_SCHEMA)


def _match_broadcast(
    passages: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    def build_automata(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            pickled = [
                pickle.dumps(tuple(_build_automaton(reference)))
                for reference in batch["passages"]
            ]
            yield pa.record_batch(
                {"shard": batch["shard"], "automaton": pa.array(pickled, pa.binary())}
            )

    automaton_rows = references.mapInArrow(
        build_automata, "shard long, automaton binary"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(dict(automaton_rows))

    def match_passages(batches: BatchIterator) -> BatchIterator:
        return _match_batches(
            batches,
            cache(lambda shard: SuffixAutomaton(*pickle.loads(automata.value[shard]))),
            min_words,
        )

    return passages.mapInArrow(match_passages, _SPANS_DDL)


def _match_partitioned(
    passages: DataFrame, references: DataFrame, shard_stats: DataFrame, min_words: int
) -> DataFrame:
    salt_counts = shard_stats.select(
        "shard", F.ceil(F.col("streamed") / _STREAMED_WORDS_PER_TASK).alias("lanes")
    )
    replicated_references = references.join(salt_counts, "shard").withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    skewed_shards = salt_counts.filter("lanes > 1")
    salted_passages = passages.join(skewed_shards, "shard", "left").withColumn(
        "lane", F.expr("pmod(xxhash64(key, start), coalesce(lanes, 1))")
    )
    task_inputs = replicated_references.unionByName(
        salted_passages, allowMissingColumns=True
    ).withColumns({"task": F.xxhash64("shard", "lane"), "turn": F.isnull("passages")})

    def match_passages(_: int, batches: BatchIterator) -> BatchIterator:
        first_batch = next(batches)
        automaton = _build_automaton(first_batch["passages"][0])
        return _match_batches(
            chain([first_batch.slice(1)], batches), lambda _: automaton, min_words
        )

    return map_groups(
        task_inputs.drop("lane", "lanes"), "task", match_passages, _SPANS_DDL, ["turn"]
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_words: int,
    shard_words: int,
    broadcast_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    candidates = find_candidate_passages(texts, min_words, scratch)
    reference_words = F.sum(F.when(F.col("reference"), F.col("words")))
    num_shards = (candidates.agg(reference_words).first()[0] or 0) // shard_words + 1
    candidates = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(num_shards))
    )
    shard_stats = candidates.groupBy("shard").agg(
        reference_words.alias("held"), F.sum("words").alias("streamed")
    )
    shard_stats = scratch.write(shard_stats, "loads")
    hot_shards = shard_stats.orderBy(F.desc("streamed"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_words = accumulate(row.held for row in hot_shards)
    is_broadcast = F.col("shard").isin(
        [
            row.shard
            for row, total in zip(hot_shards, cumulative_words)
            if total <= broadcast_words
        ]
    )

    references = (
        candidates.filter("reference")
        .groupBy("shard", "text")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("shard")
        .agg(F.collect_list(F.struct("text", "copies")).alias("passages"))
    )
    passages = candidates.select("shard", "key", "start", "text")
    return _match_broadcast(
        passages.filter(is_broadcast), references.filter(is_broadcast), min_words
    ).unionByName(
        _match_partitioned(
            passages.filter(~is_broadcast),
            references.filter(~is_broadcast),
            shard_stats,
            min_words,
        )
    )


def _remove_spans(text: bytes | None, found: list[dict] | None) -> tuple:
    if not found:
        return text, len((text or b"").split()), 0, []
    spans = merge_spans(sorted((span["start"], span["end"]) for span in found))
    words = re.findall(rb"\S+\s*", text)
    bounds = [0, *chain.from_iterable(spans), len(words)]
    remaining_words = [
        word
        for start, end in zip(bounds[::2], bounds[1::2])
        for word in words[start:end]
    ]
    return (
        b"".join(remaining_words).rstrip(),
        len(words),
        len(words) - len(remaining_words),
        list(map(tuple, spans)),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    int_type = pa.int64()
    span_type = pa.struct({"start": int_type, "end": int_type})
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": int_type,
            "n_removed": int_type,
            "spans": pa.list_(span_type),
        }
    )
    return pa.array(
        list(
            map(_remove_spans, texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
        ),
        result_type,
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    shard_words: int = 20_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Return every row of ``docs`` with duplicated sequences of at least ``min_words`` words removed.

    All occurrences are removed, including repeats within one document, and duplicates are detected
    on the original input. Words are compared without normalisation, and the remaining words keep the
    whitespace that follows them. ``text`` is replaced, and n_words, n_removed and spans (zero-based
    word offsets, end exclusive) are added or replaced. ``shard_words`` and ``broadcast_words`` only
    affect performance, never the result.

    Null, empty and short texts are unchanged. Identical rows count as duplicates of each other, and
    each still produces an output row. Only ``text`` is read; all other columns pass through.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    scratch = ScratchSpace(docs.sparkSession, "substring-dedup")
    keyed_docs = stash_columns(
        docs, key=F.unhex(F.md5(text_or_empty())), text=F.col("text").cast("string")
    )
    texts = keyed_docs.select("key", "text").filter(F.isnotnull("text"))
    spans = _find_repeated_spans(
        texts, min_words, shard_words, broadcast_words, scratch
    )
    spans = scratch.write(
        spans.groupBy("key").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        ),
        "spans",
    )
    deduplicated = keyed_docs.join(spans, "key", "left").withColumn(
        "outcome",
        F.arrow_udf(_remove_spans_batch, _REMOVAL_RESULT_DDL)("text", "spans"),
    )
    return restore_columns(
        deduplicated,
        **{
            name: F.col("outcome")[name]
            for name in ("text", "n_words", "n_removed", "spans")
        },
    )
