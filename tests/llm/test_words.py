"""Tests for splitting batches into words and caching word encodings."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.words import WordEncoder, WordBatch
from tests.llm.corpora import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0aé"), min_size=1))
def test_splits_only_on_ascii_whitespace(texts):
    words = WordBatch(pa.array(["sliced off", *texts])[1:])
    actual = pa.LargeListArray.from_arrays(words.bounds, words.values)
    assert actual.to_pylist() == [split_words(text) for text in texts]


def test_encoder_caches_first_words_and_reencodes_overflow():
    cache_misses = []

    def encode_code_points(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [word.encode("utf-32-le") for word in words.to_pylist()], pa.large_binary()
        )

    encoder = WordEncoder(encode_code_points, capacity=2)
    for batch in (["a", "a"], ["bb", "a", "ccc"], ["ccc", "bb", "ccc"]):
        offsets, ids = encoder(pa.array(batch))
        assert [
            "".join(map(chr, ids[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ] == batch
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
