"""Whitespace tokenization of text batches, and cached word encoding."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from milepost.llm.arrays import counts_to_offsets, get_string_buffers, concat_ranges


class WordBatch:
    """A flat array of the words in a batch of texts, split on ASCII whitespace.

    The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        self.values = tokens.filter(pa.array(is_word))
        self.bounds = counts_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated strings of ``counts`` words each."""
        words = self.values.take(indices)
        word_lists = pa.LargeListArray.from_arrays(counts_to_offsets(counts), words)
        return pc.binary_join(word_lists, pa.scalar(" ", words.type))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_array = self.values.dictionary_encode()
        return hash_strings(dict_array.dictionary)[dict_array.indices.to_numpy()]


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, values, [seed] * len(values))
    return np.fromiter(hashes, np.uint64, len(values))


class WordEncoder:
    """Encodes each distinct word in a batch once and caches the first ``capacity`` words seen.

    ``encode`` returns each word's token ids as one binary value of little-endian 32-bit integers.
    When an instance is broadcast, each worker keeps its own cache across tasks.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 600_000
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word offsets and the flat array of token ids."""
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.cast(self._words.type)
        # Look up cached words in the batch so the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        all_ids = self._ids
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(all_ids) + np.arange(len(misses))
            all_ids = pa.concat_arrays([all_ids, self._encode(distinct.take(misses))])
            if free_slots := self._capacity - len(self._words):
                self._words = pa.concat_arrays(
                    [self._words, distinct.take(misses[:free_slots])]
                )
                self._ids = all_ids[: len(self._words)]
        offsets, data = get_string_buffers(
            all_ids.take(cache_indices).take(dict_array.indices)
        )
        return offsets // 4, data.view("<i4")


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from the submitting machine, by default from ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
