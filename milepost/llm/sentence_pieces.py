"""SentencePiece encoding and decoding, using a suffix array to match vocabulary pieces.

No piece spans a word and its trailing spaces, so only a batch's distinct words need encoding. They
are concatenated and indexed with a suffix array, where a binary search finds each piece's range of
occurrences. These form the edges of a lattice, which are sorted by position and relaxed.

Byte-pair encoding (BPE) scores are merge ranks, so the highest-scoring path is not the encoding.
The correct path is the unique one where every adjacent pair, encoded in isolation, yields the same
two pieces. An edge is therefore relaxed only if it can follow the piece ending at its start.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from milepost.llm.arrays import (
    counts_to_offsets,
    get_string_buffers,
    to_code_points,
    to_binary_array,
    concat_ranges,
    sliced,
    iter_slices,
)
from milepost.llm.merges import MergeOrder
from milepost.llm.sharing import share
from milepost.llm.tables import sanitized_text
from milepost.llm.words import WordEncoder

_SPACE_MARK = "▁"
# Sample text that detects normalisation, trimming or a missing byte fallback.
_PROBE_TEXT = "  Ａ ﬁne\tprobe,\n12  Words \U0010fffd "
# The number of bytes or ids converted per batch, and the number of bytes indexed per suffix array.
_BATCH_SIZE = 2 << 20
_INDEX_BYTES = 1 << 18
# Python's surrogateescape handler maps each undecodable byte to one of these surrogates.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_texts(df: DataFrame, model: bytes, verify: bool = False) -> DataFrame:
    """Encode ``text`` into an ``ids`` column of SentencePiece token ids, without BOS or EOS tokens.

    ``model`` must be a serialized BPE model with byte fallback and no normalisation; other models
    are rejected. With ``verify``, the ids are decoded in the same pass and a ``round_trip`` column
    indicates whether the result matches the text exactly.

    Null text yields null, empty text yields no ids, and long text is not truncated. Rows are encoded
    independently, so ties and duplicates have no effect. Other columns pass through unless they
    share an output column's name. Invalid UTF-8 bytes become U+FFFD. Empty input returns no rows.
    """
    codec = PieceCodec(model)
    df = df.withColumn("text", sanitized_text())
    if not verify:
        return _with_derived_columns(
            df, "text", lambda texts: [codec.encode(texts)], ids="ARRAY<INT>"
        )

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids), texts)]

    return _with_derived_columns(
        df, "text", encode_and_verify, ids="ARRAY<INT>", round_trip="BOOLEAN"
    )


def decode_ids(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` back into the original ``text``, except that ``▁`` becomes a space.

    A null array yields null, and control ids produce no text. A null or unknown id decodes as the
    model's unknown piece. Each byte of an invalid UTF-8 sequence becomes U+FFFD, including sequences
    split by a control id. Columns, ties, duplicates and empty input behave as in ``encode_texts``.
    """
    codec = PieceCodec(model)
    return _with_derived_columns(
        df, "ids", lambda id_lists: [codec.decode(id_lists)], text="STRING"
    )


def _with_derived_columns(
    df: DataFrame,
    source_col: str,
    derive_fn: Callable[[pa.Array], list[pa.Array]],
    **output_types: str,
) -> DataFrame:
    """Add the ``output_types`` columns by applying ``derive_fn`` to small ``source_col`` batches."""
    df, broadcast_fn = df.drop(*output_types), share(df.sparkSession, derive_fn)
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    input_col = renamed_df.columns[df.columns.index(source_col)]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, input_col, _BATCH_SIZE):
            columns = [*batch.columns, *broadcast_fn.value(batch[input_col])]
            yield pa.record_batch(columns, [*batch.column_names, *output_types])

    placeholder_cols = {
        name: F.lit(None).cast(data_type) for name, data_type in output_types.items()
    }
    return renamed_df.mapInArrow(
        append_columns, renamed_df.withColumns(placeholder_cols).schema
    ).toDF(*df.columns, *output_types)


class PieceCodec:
    """Encoder and decoder for one model. Its lookup table sizes depend only on the vocabulary."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        vocab = processor.id_to_piece(list(range(len(processor))))
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(vocab)
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._merges = MergeOrder(
            piece_to_id, processor.get_score(list(range(len(vocab))))
        )
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._index_pieces(piece_to_id, len(vocab))
        id_to_bytes = {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes |= {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(vocab))]
        )
        self._opens_word = np.array([piece.startswith(_SPACE_MARK) for piece in vocab])
        self._words = WordEncoder(self._encode_words)
        probe_texts = [_PROBE_TEXT, "".join(list(piece_to_id)[::16])]
        if self.encode(pa.array(probe_texts)).to_pylist() != processor.encode(
            probe_texts, num_threads=1
        ):
            raise ValueError(
                "the model must be byte-pair, with byte fallback and no normalising"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, prepending a space to non-empty texts."""
        text_offsets, data = get_string_buffers(
            pc.replace_substring(texts.fill_null(""), _SPACE_MARK, " ")
        )
        is_nonempty = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][is_nonempty], ord(" "))
        text_offsets = text_offsets + counts_to_offsets(is_nonempty)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        id_offsets, ids = self._words(
            to_binary_array(word_offsets, data).cast(pa.large_string())
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, removing the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        piece_offsets, data = get_string_buffers(self._surfaces.take(ids))
        data = _break_utf8_at_boundaries(
            data, piece_offsets[:-1][np.diff(piece_offsets) == 0]
        )
        text_offsets = piece_offsets[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = text_offsets[:-1].copy()
        nonempty_indices = np.flatnonzero(np.diff(text_offsets))
        first_ids = ids[
            np.searchsorted(piece_offsets, starts[nonempty_indices], "right") - 1
        ]
        starts[nonempty_indices] += self._opens_word[first_ids]
        texts = [
            _decode_utf8(data[start:end])
            for start, end in zip(starts, text_offsets[1:])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _index_pieces(self, piece_to_id: dict[str, int], vocab_size: int) -> None:
        """Encode pieces as 1-based symbols and build their lower and upper suffix search bounds."""
        reachable_pieces = sorted(
            piece
            for piece in piece_to_id
            if self._merges.is_reachable[piece_to_id[piece]]
        )
        self._alphabet = np.unique(to_code_points(reachable_pieces))
        self._piece_ids = np.array(
            [piece_to_id[piece] for piece in reachable_pieces], np.int32
        )
        self._lengths = np.zeros(vocab_size, np.int32)
        self._lengths[self._piece_ids] = [len(piece) for piece in reachable_pieces]
        self._depth = int(self._lengths.max())
        is_symbol = np.arange(self._depth) < self._lengths[self._piece_ids, None]
        piece_symbols = np.zeros(is_symbol.shape, np.uint16)
        piece_symbols[is_symbol] = self._letters(to_code_points(reachable_pieces))
        self._least, self._greatest = _keys(piece_symbols), _keys(
            np.where(is_symbol, piece_symbols, 0xFFFF)
        )

    def _letters(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its 1-based alphabet index, or 0 if no piece contains it."""
        indices = np.searchsorted(self._alphabet, code_points, "right")
        return np.where(self._alphabet[indices - 1] == code_points, indices, 0).astype(
            np.uint16
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = iter_slices(words, _INDEX_BYTES)
        return pa.concat_arrays(
            [self._encode_together(words[batch]) for batch in batches]
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        byte_offsets, data = get_string_buffers(words)
        # Append a separator to each word so that no edge crosses a word boundary.
        data = np.insert(data, byte_offsets[1:], 0)
        symbols = self._letters(to_code_points([str(data, "utf-8")]))
        separator_positions = np.cumsum(pc.utf8_length(words).to_numpy() + 1) - 1
        symbols[separator_positions] = 0
        starts, piece_ids = self._best_path(len(symbols), *self._edges(symbols))
        # Store each id at its piece's first byte. Unknown characters fall back to one id per byte.
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ids = np.where(
            np.repeat(symbols == 0, np.diff(char_offsets)), self._byte_ids[data], -1
        )
        ids[char_offsets[starts]], ids[char_offsets[separator_positions]] = (
            piece_ids,
            -1,
        )
        id_offsets = counts_to_offsets(ids >= 0)[
            np.append(0, char_offsets[separator_positions])
        ]
        return to_binary_array(id_offsets, ids[ids >= 0].astype("<i4"))

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and id of every piece occurrence."""
        suffixes = build_suffix_array(symbols, self._depth)
        padded = np.pad(symbols, (0, self._depth))
        prefix_keys = _keys(
            np.lib.stride_tricks.sliding_window_view(padded, self._depth)[suffixes]
        )
        first_indices = np.searchsorted(prefix_keys, self._least, "left")
        counts = np.searchsorted(prefix_keys, self._greatest, "right") - first_indices
        return suffixes[concat_ranges(first_indices, counts)], np.repeat(
            self._piece_ids, counts
        )

    def _best_path(
        self, size: int, starts: np.ndarray, piece_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges of the BPE path, vectorizing relaxation across disconnected segments."""
        ends = starts + self._lengths[piece_ids]
        coverage_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
            ends, minlength=size + 1
        )
        is_boundary = np.cumsum(coverage_deltas) == 0
        relative_ends = (
            ends - np.maximum.accumulate(np.arange(size + 1) * is_boundary)[starts]
        )
        order = np.argsort(relative_ends)
        starts = starts[order]
        ends = ends[order]
        piece_ids = piece_ids[order]
        incoming_piece = np.zeros(size + 1, np.int64)
        for lo, hi in pairwise(counts_to_offsets(np.bincount(relative_ends)).tolist()):
            start = starts[lo:hi]
            end = ends[lo:hi]
            piece = piece_ids[lo:hi]
            can_relax = is_boundary[start]
            is_interior = ~can_relax
            can_relax[is_interior] = self._merges.stay_apart(
                incoming_piece[start[is_interior]], piece[is_interior]
            )
            incoming_piece[end[can_relax]] = piece[can_relax]
        is_end = np.zeros(size + 1, bool)
        positions = np.flatnonzero(
            is_boundary & (np.bincount(ends, minlength=size + 1) > 0)
        )
        while len(positions):
            is_end[positions] = True
            positions = positions - np.maximum(
                self._lengths[incoming_piece[positions]], 1
            )
            positions = positions[~is_boundary[positions]]
        path = incoming_piece[is_end]
        return np.flatnonzero(is_end) - self._lengths[path], path


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` 16-bit symbols.

    Uses prefix doubling: each initial sort key packs four symbols, and each pass combines pairs of
    ranks to double the prefix length.
    """

    def shift_left(values: np.ndarray, offset: int) -> np.ndarray:
        return np.pad(values, (0, offset))[offset:].astype(np.uint64)

    keys = sum(shift_left(symbols, offset) << (48 - 16 * offset) for offset in range(4))
    prefix_length = 4
    while prefix_length < depth:
        ranks = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys = ranks << 32 | shift_left(ranks, prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def _break_utf8_at_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of the bytes, invalidating any UTF-8 sequence that crosses a given offset."""
    data, offsets = data.copy(), offsets[offsets < len(data)]
    data[offsets[data[offsets] & 0xC0 == 0x80]] = 0xFF
    return data


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _keys(rows: np.ndarray) -> np.ndarray:
    """Convert rows of symbols to byte strings that preserve their sort order."""
    return np.ascontiguousarray(rows, ">u2").view(f"S{2 * rows.shape[1]}").ravel()
