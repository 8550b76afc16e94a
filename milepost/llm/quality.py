"""A quality classifier: logistic regression over hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Shards of
the examples are trained in parallel from a shared state, and their updates are averaged.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    get_string_buffers,
    hash_ngrams,
    mix64,
    apply_text_udf,
    offsets_to_parent_indices,
    sliced,
)
from milepost.llm.sharing import share
from milepost.llm.tables import count_shards, stored, sanitized_text
from milepost.llm.words import WordBatch, hash_strings


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the ``2 ** bits`` weights.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. In each of
    the ``epochs``, every shard of about ``shard_bytes`` makes ``passes`` over its examples.
    """

    bits: int = 18
    max_examples: int = 20_000
    shard_bytes: int = 8 << 20
    epochs: int = 2
    passes: int = 2
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class _SparseFeatures(NamedTuple):
    """A sparse COO matrix with one row per text, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Fit weights that predict a binary ``label`` from text, joining the inputs on ``doc_id``.

    Label rows with a null id or label are ignored, and multiple labels for one id are averaged.
    Every distinct row with a labelled id is an example; null text is treated as empty. With no
    examples, all weights are zero. The result does not depend on input order or partitioning.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    examples = (
        docs.select("doc_id", sanitized_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    examples = stored(
        examples.withColumn("turn", F.xxhash64("text", "doc_id")), "examples"
    )
    n_shards = count_shards(examples, config.shard_bytes)
    state = np.zeros((2, 1 << config.bits))
    for _ in range(config.epochs):
        state = (
            state + _compute_epoch_updates(examples, n_shards, state, config) / n_shards
        )
    return config.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the full ``text``.

    Null and empty texts are scored by the bias alone, and zero weights give 0.5. Rows are scored
    independently, so null ids, ties and duplicates have no effect. An existing ``score`` column is
    replaced; other columns pass through. Empty input returns no rows.
    """
    return docs.withColumn("score", _build_score_column(docs, weights))


def filter_by_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return docs.where(_build_score_column(docs, weights) >= threshold)


def _build_score_column(docs: DataFrame, weights: np.ndarray) -> Column:
    broadcast_weights = share(docs.sparkSession, weights)
    bits = len(weights).bit_length() - 1

    def predict_proba(texts: pa.Array) -> pa.Array:
        rows, buckets, values = _extract_features(texts, bits)
        return pa.array(
            _sigmoid(
                np.bincount(rows, broadcast_weights.value[buckets] * values, len(texts))
            )
        )

    return apply_text_udf(predict_proba, "double")


def _compute_epoch_updates(
    examples: DataFrame, n_shards: int, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one epoch and return the state updates, summed across shards in Spark."""
    broadcast_state = share(examples.sparkSession, state)
    updates = examples.groupBy(F.pmod("turn", F.lit(n_shards))).applyInArrow(
        lambda shard: _train_shard(shard, broadcast_state.value, config),
        "bucket BIGINT, z DOUBLE, n DOUBLE",
    )
    sums = (
        updates.groupBy("bucket")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    dense_updates = np.zeros_like(state)
    dense_updates[:, sums["bucket"].to_numpy()] = (
        sums["z"].to_numpy(),
        sums["n"].to_numpy(),
    )
    return dense_updates


def _train_shard(
    shard: pa.Table, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    examples = []
    for batch in sliced(shard.sort_by("turn").to_batches(), "text"):
        rows, buckets, values = _extract_features(batch["text"], config.bits)
        row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        for label, (start, end) in zip(
            batch["label"].to_pylist(), pairwise(row_offsets)
        ):
            examples.append((label, buckets[start:end], values[start:end]))
    z, n = state.copy()
    for label, buckets, values in examples * config.passes:
        old_n = n[buckets]
        weights = config.weights(z[buckets], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[buckets] = new_n = old_n + gradient**2
        z[buckets] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
        )
    updated_buckets = np.flatnonzero(z != state[0])
    updates = {
        "z": (z - state[0])[updated_buckets],
        "n": (n - state[1])[updated_buckets],
    }
    return pa.table({"bucket": updated_buckets, **updates})


def _extract_features(texts: pa.Array, bits: int) -> _SparseFeatures:
    """Compute ``sqrt(count / word count)`` for each hashed n-gram, with a bias of 1 in bucket 0.

    Features are unigrams and bigrams of words and word shapes. Shapes generalize to unseen words:
    they encode case, the first and last character class, and whether a word ends a repeated n-gram.
    """
    words = WordBatch(texts)
    word_rows = offsets_to_parent_indices(words.bounds)
    dict_array = words.values.dictionary_encode()
    codes = dict_array.indices.to_numpy()
    hashes = hash_strings(dict_array.dictionary)[codes]
    shapes = mix64(
        _get_word_shapes(dict_array.dictionary)[codes] << 1
        | _flag_repeated_ngrams(hashes, word_rows)
    )
    bigram_starts = words.window_starts(2)
    cells = [np.arange(len(texts)) << bits]
    for unigrams in (hashes, shapes):
        for rows, ngrams in (
            (word_rows, unigrams),
            (word_rows[bigram_starts], hash_ngrams(unigrams, 2)[bigram_starts]),
        ):
            cells.append(
                rows << bits | np.maximum(ngrams >> 64 - bits, 1).view(np.int64)
            )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows = cells >> bits
    buckets = cells & (1 << bits) - 1
    values = np.where(buckets, np.sqrt(counts / np.maximum(words.counts, 1)[rows]), 1)
    return _SparseFeatures(rows, buckets, values)


def _get_word_shapes(words: pa.Array) -> np.ndarray:
    offsets, data = get_string_buffers(words)
    shapes = np.ones(len(words), np.uint64)
    for byte in (data[offsets[:-1]], data[offsets[1:] - 1]):
        is_letter = ((byte | 32) - ord("a") < 26) | (byte > 127)
        is_digit = byte - ord("0") < 10
        shapes = shapes << 8 | np.where(
            is_letter, ord("a"), np.where(is_digit, ord("0"), byte)
        )
    for predicate in (pc.utf8_is_upper, pc.utf8_is_lower, pc.utf8_is_alpha):
        shapes = shapes << 1 | predicate(words).to_numpy(zero_copy_only=False)
    return shapes


def _flag_repeated_ngrams(
    hashes: np.ndarray, word_rows: np.ndarray, ngram_size: int = 4
) -> np.ndarray:
    """Flag each word that ends an n-gram seen earlier in the same text."""
    end_rows = word_rows[ngram_size - 1 :]
    ngram_keys = pa.array(hash_ngrams(hashes, ngram_size) + end_rows.view(np.uint64))
    codes = ngram_keys.dictionary_encode().indices.to_numpy()
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[ngram_size:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    is_repeat[ngram_size - 1 :] &= end_rows == word_rows[: len(end_rows)]
    return is_repeat


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
