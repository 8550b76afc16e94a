"""Small NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.llm.tables import sanitized_text

# Work on a text takes many times its size, so a task handles about this many bytes at a time.
SLICE_SIZE = 1 << 20
# The factor of multiplicative hashing: 2 ** 64 over the golden ratio.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start``, one range after the other."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, so that every bit of the result depends on all of theirs."""
    # The multipliers and shifts are those of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive hashes, at the place of its first."""
    count = max(len(hashes) - length + 1, 0)
    grams = np.full(count, length, np.uint64)
    for step in range(length):
        grams *= HASH_FACTOR
        grams += hashes[step : step + count]
    return mix64(grams)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of some strings without nulls, and all their bytes in a row."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each two bounds, which count its elements, as binary values."""
    offsets = bounds.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_code_points(strings: Iterable[str]) -> np.ndarray:
    """The code points of all the strings in a row."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into slices of at most this total size; a larger item stands alone."""
    bounds, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Cut strings by their bytes, or lists by their elements, into slices of bounded size."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return slices_by_size(lengths.fill_null(0).to_numpy(), size)


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a bounded amount of one column."""
    for batch in batches:
        for rows in iter_slices(batch[column], size):
            yield batch[rows]


def apply_text_udf(compute: Callable[[pa.Array], pa.Array], returns: str) -> Column:
    """A column that is computed from ``text``, a bounded slice of the texts at a time."""

    @F.arrow_udf(returns)
    def from_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[rows]) for rows in iter_slices(texts)])

    return from_texts(sanitized_text())
