"""Pack documents, ordered by id, into training sequences of bounded length.

A sequence may end between documents at no cost, between sentences at a small penalty, or inside a
long sentence at a larger one. Dynamic programming finds the splits that minimize total padding and
penalties, and a monotonic queue makes it linear in the number of candidate splits.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    concat_ranges,
    sliced,
)
from milepost.llm.sharing import share
from milepost.llm.tables import count_shards, sanitized_text
from milepost.llm.words import WordEncoder, WordBatch

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
# Matches a sentence-final word: terminal punctuation, then any closing quotes or brackets.
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""
_WORDS_PER_CALL = 128
# Each distinct word is looked up once per batch, so batches are larger than usual.
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of at most ``length`` tokens, with ``end_id`` after each document.

    Penalties are measured in padding tokens. A sentence long enough to justify the penalty can be
    split every ``cut_step`` tokens. Each task processes about ``task_bytes`` of text and packs it
    in chunks of whole documents of about ``run_tokens`` tokens; each chunk starts a new sequence.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 64
    cut_step: int = 16
    run_tokens: int = 2_000_000
    task_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.cut_step <= self.length:
            raise ValueError("cut_step must lie between 1 and the length of a sequence")


class _TokenizedDocs(NamedTuple):
    """Consecutive documents with their concatenated token ids and a sentence-end flag per token."""

    doc_ids: pa.Array
    counts: np.ndarray
    ids: np.ndarray
    ends_sentence: np.ndarray


def pack_documents(
    docs: DataFrame, tokenizer: bytes, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A piece has ``doc_id``, its ``start`` and ``length`` among the document's ``doc_tokens`` tokens,
    its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit
    integers. Sequence ids increase with document ids but are not contiguous. Range partitioning
    uses sampling, so splits may differ between runs: write the result once and reuse that table.

    ``tokenizer`` is the JSON of a ``tokenizers`` model that drops whitespace. A null or empty text
    yields only the end token, and a long one spans multiple sequences. Null ids sort last, and rows
    that share an id are all packed, including duplicates. Other columns are ignored. Empty input
    returns no rows.
    """
    loaded_tokenizer = Tokenizer.from_buffer(tokenizer)
    _validate_tokenizer(loaded_tokenizer)
    broadcast_encoder = share(
        docs.sparkSession, WordEncoder(partial(_encode_words, loaded_tokenizer))
    )
    # The source partition id only breaks ties between duplicates, spreading them to reduce skew.
    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin")
    return (
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(count_shards(docs, packing.task_bytes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_pack_range, encoder=broadcast_encoder, packing=packing),
            _PIECE_SCHEMA,
        )
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the minimum-cost splits from the first to the last of the ascending ``positions``.

    A sequence has at most ``max_length`` tokens and costs its padding plus the penalty at its end.
    For any end, the best start is the reachable one with the lowest cost plus position, so the
    queue keeps those sums in increasing order.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - max_length:
            queue.popleft()
        best_total, _, predecessors[index] = queue[0]
        total = best_total + max_length + penalties[index]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    sample = "One  probe,\nof 12 words\t(or so)."
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if [token for word in sample.split() for token in encode(word).ids] != encode(
        sample
    ).ids:
        raise ValueError(
            "the tokenizer must drop white space and encode each word by itself"
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids, encoding words in batches and separating them by offset."""
    word_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    ids, token_starts = [], []
    for i in range(0, len(words), _WORDS_PER_CALL):
        text = " ".join(words[i : i + _WORDS_PER_CALL].to_numpy(zero_copy_only=False))
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids.append(np.array(encoding.ids, "<i4"))
        token_starts.append(
            word_offsets[i] + np.array([start for start, _ in encoding.offsets], int)
        )
    return to_binary_array(
        np.searchsorted(np.concatenate(token_starts), word_offsets), np.concatenate(ids)
    )


def _pack_range(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    tokenized_batches = (
        _tokenize(batch, encoder.value, packing)
        for batch in sliced(batches, "text", _BATCH_BYTES)
    )
    while chunk := _next_run(tokenized_batches, packing.run_tokens):
        pieces = _pack_run(chunk, next_sequence_id, packing)
        next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
        yield pieces


def _tokenize(
    batch: pa.RecordBatch, encoder: WordEncoder, packing: PackingConfig
) -> _TokenizedDocs:
    words = WordBatch(batch["text"])
    dict_array = words.values.dictionary_encode()
    word_offsets, ids = encoder(dict_array)
    ends_sentence = pc.match_substring_regex(
        dict_array.dictionary, _SENTENCE_END_PATTERN
    ).take(dict_array.indices)
    is_sentence_boundary = np.zeros(len(ids) + 1, bool)
    is_sentence_boundary[
        word_offsets[1:][ends_sentence.to_numpy(zero_copy_only=False)]
    ] = True
    doc_offsets = word_offsets[words.bounds]
    return _TokenizedDocs(
        batch["doc_id"],
        np.diff(doc_offsets) + 1,
        np.insert(ids, doc_offsets[1:], packing.end_id),
        np.insert(is_sentence_boundary[1:], doc_offsets[1:], True),
    )


def _next_run(
    batches: Iterator[_TokenizedDocs], target_tokens: int
) -> _TokenizedDocs | None:
    buffer = []
    while sum(len(batch.ids) for batch in buffer) < target_tokens and (
        batch := next(batches, None)
    ):
        buffer.append(batch)
    if not buffer:
        return None
    doc_ids, *other_fields = zip(*buffer)
    return _TokenizedDocs(pa.concat_arrays(doc_ids), *map(np.concatenate, other_fields))


def _find_candidate_splits(
    chunk: _TokenizedDocs, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end, with a leading zero, and their penalties."""
    doc_offsets = counts_to_offsets(chunk.counts)
    is_boundary = np.concatenate(([True], chunk.ends_sentence))
    # An end token belongs to its document's last sentence.
    is_boundary[doc_offsets[1:] - 1] = False
    is_boundary[doc_offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    lengths = np.diff(sentence_offsets)
    split_threshold = min(
        packing.truncation_penalty - packing.sentence_penalty, packing.length
    )
    n_steps = np.where(lengths > split_threshold, -(-lengths // packing.cut_step), 1)
    steps = concat_ranges(np.zeros_like(n_steps), n_steps)
    positions = np.append(
        np.repeat(sentence_offsets[:-1], n_steps) + steps * packing.cut_step,
        len(chunk.ids),
    )
    penalties = np.where(
        np.append(steps, 0), packing.truncation_penalty, packing.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_run(
    chunk: _TokenizedDocs, first_sequence_id: int, packing: PackingConfig
) -> pa.RecordBatch:
    splits = np.array(
        find_optimal_splits(*_find_candidate_splits(chunk, packing), packing.length)
    )
    doc_offsets = counts_to_offsets(chunk.counts)
    piece_offsets = np.union1d(splits, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    columns = {
        "doc_id": chunk.doc_ids.take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": chunk.counts[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - splits[sequence_indices],
        "ids": to_binary_array(piece_offsets, chunk.ids).cast(pa.binary()),
    }
    return pa.record_batch(columns)
