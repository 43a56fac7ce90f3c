"""Tokenizes documents into chunks of token ids using a pretrained ``tokenizers`` vocabulary."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoledger.llm.batches import (
    BatchIterator,
    build_list_array,
    lengths_to_offsets,
    positions_within_segments,
    split_words,
    split_batches_by_text_size,
)
from thermoledger.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 1000
_WORD_END = "\n"


def _pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``ids`` with the given lengths into a binary array."""
    offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words, so that a text can be encoded word by word."""
    sample = " Two  words,\tit's\n\n42\x0b(or\x0cso)\r\nend. "
    encoding = tokenizer.encode(sample, add_special_tokens=False)
    return (
        encoding.ids
        == tokenizer.encode(
            sample.split(), is_pretokenized=True, add_special_tokens=False
        ).ids
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return _pack_token_ids(
        np.fromiter(chain.from_iterable(encoded), ID_TYPE),
        np.array([len(ids) for ids in encoded]),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids. For speed, words are joined by a separator token and encoded in one call."""
    text = _WORD_END.join(words.to_numpy(zero_copy_only=False)) + _WORD_END
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    ids = np.array(encoding.ids, ID_TYPE)
    is_separator = ids == tokenizer.token_to_id(_WORD_END)
    return _pack_token_ids(
        ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )


def _encode_by_word(
    tokenizer: Tokenizer, cache: list[pa.RecordBatch], texts: pa.Array
) -> pa.Array:
    """Encode like :func:`_encode_texts`, but only tokenize words missing from the (word, ids) cache."""
    words, lengths = split_words(texts)
    dict_encoded = words.dictionary_encode()
    cache_table = pa.Table.from_batches(cache, _CACHE_SCHEMA)
    dict_indices = pc.index_in(cache_table["word"], dict_encoded.dictionary)
    cache_hits = dict_indices.drop_null().to_numpy()
    cache_misses = np.delete(np.arange(len(dict_encoded.dictionary)), cache_hits)

    new_words = dict_encoded.dictionary.take(cache_misses)
    word_batches = (
        new_words.slice(start, _WORDS_PER_CALL)
        for start in range(0, len(cache_misses), _WORDS_PER_CALL)
    )
    new_ids = pa.chunked_array(
        [_encode_words(tokenizer, batch) for batch in word_batches], pa.binary()
    ).combine_chunks()
    if len(cache_misses) and len(cache_table) < _MAX_CACHED_WORDS:
        cache.append(pa.record_batch([new_words, new_ids], _CACHE_SCHEMA))

    ids = pa.concat_arrays(
        [*cache_table["ids"].filter(dict_indices.is_valid()).chunks, new_ids]
    )
    row_indices = np.argsort(np.concatenate([cache_hits, cache_misses]))[
        dict_encoded.indices.to_numpy()
    ]
    return pc.binary_join(build_list_array(lengths, ids.take(row_indices)), b"")


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _ignores_spacing(tokenizer):
        return partial(_encode_texts, tokenizer)
    tokenizer.add_special_tokens([_WORD_END])
    return partial(_encode_by_word, tokenizer, [])


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks of at most ``max_tokens``.

    Returns (doc_id, piece, start, length, ids), where ``ids`` holds little-endian uint32 values. The
    tokenizer file is read on the driver and broadcast to the executors. A null or empty text yields
    one chunk containing only ``end_id``. Every row is a separate document, including duplicates;
    doc_id may be null, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder and word cache stored here are reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: BatchIterator) -> BatchIterator:
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = _build_encoder(state["definition"])
        for batch in split_batches_by_text_size(batches, 4 << 20):
            encoded = state["encode"](batch["text"])
            token_counts = (
                pc.binary_length(encoded).to_numpy().astype(np.int64)
                // ID_TYPE.itemsize
            )
            ids = np.insert(
                np.frombuffer(b"".join(encoded.to_pylist()), ID_TYPE),
                np.cumsum(token_counts),
                end_id,
            )
            chunk_counts = token_counts // max_tokens + 1
            row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_indices = positions_within_segments(chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] + 1 - chunk_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": lengths,
                    "ids": _pack_token_ids(ids, lengths),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
