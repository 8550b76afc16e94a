"""Deduplicate repeated passages using per-shard Aho-Corasick automata.

Documents are hash-partitioned into shards of a few megabytes and processed in three passes:

1. Compute an anchor for each word window: the minimum hash of the shorter n-grams it contains.
   Identical windows have the same anchor and adjacent windows usually share one, so text that
   cannot be a duplicate is pruned by counting about one anchor per seven windows.
2. Verify windows with a repeated anchor across shards by comparing their exact text.
3. Compile each shard's verified phrases into automata and scan the shard's documents to locate
   every occurrence.

Automata are never broadcast and each shard receives only its own phrases, so the work scales
linearly with the corpus. Anchors and phrases are deduplicated within each shard before output.
"""

import math
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    counts_to_offsets,
    hash_ngrams,
    concat_ranges,
    slices_by_size,
)
from milepost.llm.tables import row_bytes, stored
from milepost.llm.words import WordBatch

_ANCHOR_SCHEMA = "shard INT, anchor BIGINT, n_windows BIGINT, recurs BOOLEAN"
_PASSAGE_SCHEMA = (
    "shard INT, anchor BIGINT, passage STRING, n_windows BIGINT, "
    "doc_id BIGINT, place BIGINT, recurs BOOLEAN"
)
_RESULT_SCHEMA = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_WINDOW_BATCH_SIZE = 1 << 16
# Automata are deallocated recursively, so pattern length must be bounded.
_PATTERN_WINDOWS = 1_024
# Words are mapped to code points and encoded as UTF-8. These are the first code points that need
# two, three and four bytes, and the surrogate range, which cannot be encoded.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Settings for phrase deduplication, where a phrase is ``window`` consecutive words.

    The other settings limit memory use and do not affect the result.

    Consecutive phrases with the same anchor are shuffled as one passage, unless the anchor is a hot
    key with more than ``crowded_windows`` windows. Its phrases are then shuffled individually and
    ranked within bands of ``band_shards`` shards first, so no task receives a copy from every shard.
    """

    window: int = 20
    shard_bytes: int = 2 << 20
    automaton_words: int = 500_000
    crowded_windows: int = 1_000
    band_shards: int = 4_096

    def __post_init__(self) -> None:
        if not 1 <= self.window <= self.automaton_words <= 500_000:
            raise ValueError(
                "an automaton must hold one window, and at most half a million words"
            )
        if min(self.shard_bytes, self.band_shards) < 1:
            raise ValueError("shards and bands must have positive sizes")


def remove_repeated_phrases(
    docs: DataFrame, config: PhraseSearchConfig = PhraseSearchConfig()
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by start position in the input. Returns one row per
    input row with ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed`` (zero-based, end-exclusive ranges of word indices). Other columns
    are ignored.

    Null or empty texts have no words, and texts shorter than a window keep all theirs. Null ids
    sort last. Ties on id are broken arbitrarily, so one copy of a duplicate row keeps its words.
    Each text is loaded in full by its shard's task, however long. Empty input returns no rows.
    """
    shards = assign_shards(docs, config.shard_bytes).groupBy("shard")
    anchors = shards.applyInArrow(
        lambda rows: _Shard(rows, config).anchors(), _ANCHOR_SCHEMA
    )
    candidates = shards.cogroup(
        _find_repeated_anchors(anchors, config).groupBy("shard")
    ).applyInArrow(
        lambda rows, repeated_anchors: _Shard(rows, config).candidates(
            repeated_anchors
        ),
        _PASSAGE_SCHEMA,
    )
    return shards.cogroup(
        _verify_candidates(candidates, config).groupBy("shard")
    ).applyInArrow(
        lambda rows, phrases: _Shard(rows, config).without(phrases), _RESULT_SCHEMA
    )


def assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each row's ``shard``, ``doc_id`` and ``text``, stable across recomputation.

    Shards are assigned by row hash. If duplicates of one row would overflow a shard, the rows are
    first materialized with unique ids that salt the hash.
    """
    df = docs.selectExpr("CAST(doc_id AS BIGINT)", "CAST(text AS STRING)")
    sizes = df.groupBy(F.xxhash64(*df.columns)).agg(
        F.sum(row_bytes()).alias("together"), F.max(row_bytes()).alias("single")
    )
    total_bytes, max_duplicate_bytes = (
        sizes.selectExpr("sum(together)", "max(together - single)").fillna(1).first()
    )
    if max_duplicate_bytes > shard_bytes:
        df = stored(
            df.withColumn("serial", F.monotonically_increasing_id()), "numbered-rows"
        )
    shard = F.pmod(F.xxhash64(*df.columns), F.lit(math.ceil(total_bytes / shard_bytes)))
    return df.select(shard.cast("int").alias("shard"), "doc_id", "text")


def _find_repeated_anchors(anchors: DataFrame, config: PhraseSearchConfig) -> DataFrame:
    """Return each shard's anchors that repeat within the shard or also occur in another shard."""
    anchor_window = Window.partitionBy("anchor")
    flagged_anchors = anchors.select(
        "shard",
        "anchor",
        (F.col("recurs") | (F.count("*").over(anchor_window) > 1)).alias("recurs"),
        (F.sum("n_windows").over(anchor_window) > config.crowded_windows).alias(
            "is_crowded"
        ),
    )
    return flagged_anchors.where("recurs").drop("recurs")


def _verify_candidates(candidates: DataFrame, config: PhraseSearchConfig) -> DataFrame:
    """Return each duplicate phrase's first position per shard, flagging the earliest overall."""
    partitioned = candidates.withColumn(
        "route", passage_partition_key(config)
    ).repartition("route")
    is_hot_key = F.col("anchor").isNull()
    is_first_in_band = F.col("is_original")
    # Only each band's first occurrence is ranked across bands. The rest are partitioned by shard.
    hot_key_phrases = (
        _rank_phrase_occurrences(partitioned, is_hot_key, config)
        .withColumn("phrase", F.when(is_first_in_band, F.col("phrase")))
        .withColumn("home", F.when(~is_first_in_band, F.col("shard")))
        .withColumn("is_original", is_first_in_band & _is_earliest("phrase", "home"))
        .drop("home")
    )
    return (
        _rank_phrase_occurrences(partitioned, ~is_hot_key, config)
        .unionByName(hot_key_phrases)
        .where("recurs OR NOT is_original")
        .selectExpr("shard", "place + step AS place", "recurs", "is_original")
    )


def passage_partition_key(config: PhraseSearchConfig) -> Column:
    """Return a key to co-locate equal phrases: the anchor, or a text and band hash for hot keys."""
    return F.coalesce(
        "anchor", F.xxhash64("passage", F.expr(f"shard div {config.band_shards}"))
    )


def _rank_phrase_occurrences(
    passages: DataFrame, condition: Column, config: PhraseSearchConfig
) -> DataFrame:
    """Explode matching passages into phrases and flag each one's first occurrence per ``route``."""
    # A filter would be pushed below the shuffle, making each caller recompute the shard search.
    phrase_offsets = F.when(
        condition, F.expr("sequence(0, CAST(n_windows AS INT) - 1)")
    )
    passage_prefix = F.expr(f"substring_index(passage, ' ', step + {config.window})")
    return (
        passages.withColumn("step", F.explode(phrase_offsets))
        .withColumn("phrase", F.substring_index(passage_prefix, " ", -config.window))
        .withColumn("is_original", _is_earliest("route", "phrase"))
    )


def _is_earliest(*partition_cols: str) -> Column:
    window_spec = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_last("doc_id"), "shard"
    )
    return F.row_number().over(window_spec) == 1


class _Shard:
    """The sorted documents of one shard. Positions (``place``) are shard-wide word offsets."""

    def __init__(self, rows: pa.Table, config: PhraseSearchConfig) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.search = config
        self.number = rows["shard"][0]
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.words = WordBatch(rows["text"].combine_chunks())
        self.starts = self.words.window_starts(config.window)

    def anchors(self) -> pa.Table:
        """Return distinct anchors, flagging those that may have duplicate windows in this shard."""
        anchors, may_recur = self._hashed_windows()
        distinct_anchors, n_windows = np.unique(anchors, return_counts=True)
        recurs = _is_in(distinct_anchors, anchors[may_recur])
        return self._table(anchor=distinct_anchors, n_windows=n_windows, recurs=recurs)

    def candidates(self, repeated_anchors: pa.Table) -> pa.Table:
        """Return first occurrences of phrases with a repeated anchor, merged into passages."""
        anchors, may_recur = self._hashed_windows()
        counts = np.ones(len(anchors), np.int64)
        counts[may_recur] = self._counts_at_first_places(self.starts[may_recur])
        is_candidate = _is_in(anchors, repeated_anchors["anchor"].to_numpy()) & (
            counts > 0
        )
        positions = self.starts[is_candidate]
        anchors = anchors[is_candidate]
        recurs = counts[is_candidate] > 1
        is_hot_key = _is_in(
            anchors,
            repeated_anchors["anchor"]
            .filter(repeated_anchors["is_crowded"])
            .to_numpy(),
        )
        is_passage_start = (
            is_hot_key
            | (anchors != np.roll(anchors, 1))
            | (recurs != np.roll(recurs, 1))
        )
        first_indices, positions, n_words = self._passages(positions, is_passage_start)
        return self._table(
            anchor=pa.array(anchors[first_indices], mask=is_hot_key[first_indices]),
            passage=self.words.joined(concat_ranges(positions, n_words), n_words),
            n_windows=n_words - self.search.window + 1,
            doc_id=self.doc_ids.take(self._owners(positions)),
            place=positions,
            recurs=recurs[first_indices],
        )

    def without(self, phrases: pa.Table) -> pa.Table:
        """Remove the phrases from the documents, keeping occurrences flagged ``is_original``."""
        doc_offsets = self.words.bounds
        n_words = len(self.words.values)
        starts, ends = self._occurrences(*self._patterns(phrases))
        is_duplicate = ~_is_in(
            starts, phrases["place"].filter(phrases["is_original"]).to_numpy()
        )
        start_counts = np.bincount(starts[is_duplicate], minlength=n_words + 1)
        end_counts = np.bincount(ends[is_duplicate], minlength=n_words + 1)
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        n_removed = np.diff(counts_to_offsets(is_removed)[doc_offsets])
        columns = {
            "doc_id": self.doc_ids,
            "text": self.words.joined(
                np.flatnonzero(~is_removed), self.words.counts - n_removed
            ),
            "n_words": self.words.counts,
            "n_removed": n_removed,
            "removed": _positions_to_ranges(np.flatnonzero(is_removed), doc_offsets),
        }
        return pa.table(columns)

    def _hashed_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether another window in the shard shares its hash."""
        word_hashes = self.words.hashes()
        ngram_size = max(2 * self.search.window // 5, 1)
        min_hashes = hash_ngrams(word_hashes, ngram_size)
        for _ in range(self.search.window - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        window_hashes = hash_ngrams(word_hashes, self.search.window)[self.starts]
        sorted_hashes = np.sort(window_hashes)
        may_recur = _is_in(
            window_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        return min_hashes[self.starts].view(np.int64), may_recur

    def _counts_at_first_places(self, positions: np.ndarray) -> np.ndarray:
        """Return each phrase's count at its first occurrence in ``positions``, and 0 elsewhere."""
        phrases = []
        for batch in np.array_split(
            positions, len(positions) // _WINDOW_BATCH_SIZE + 1
        ):
            lengths = np.full(len(batch), self.search.window)
            phrases.append(self.words.joined(concat_ranges(batch, lengths), lengths))
        encoded = pa.chunked_array(phrases).dictionary_encode()
        codes = np.concatenate(
            [np.zeros(0, np.int32), *(chunk.indices for chunk in encoded.chunks)]
        )
        first_indices = np.unique(codes, return_index=True)[1]
        return np.bincount(first_indices[codes], minlength=len(positions))

    def _patterns(self, phrases: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and word counts of the search patterns.

        A phrase repeated within the shard may occur without its neighbours, so it needs its own
        pattern. Other consecutive phrases are merged into one, which needs far fewer states.
        """
        sorted_phrases = phrases.sort_by("place")
        positions = sorted_phrases["place"].to_numpy()
        recurs = sorted_phrases["recurs"].to_numpy()
        is_pattern_start = (
            recurs | np.roll(recurs, 1) | (positions % _PATTERN_WINDOWS == 0)
        )
        return self._passages(positions, is_pattern_start)[1:]

    def _passages(
        self, positions: np.ndarray, is_passage_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge a document's consecutive windows into passages, splitting at ``is_passage_start``.

        Return each passage's first window index, start position and word count.
        """
        first_indices = np.flatnonzero(
            is_passage_start
            | (np.diff(positions + self._owners(positions), prepend=-2) > 1)
        )
        return (
            first_indices,
            positions[first_indices],
            np.diff(first_indices, append=len(positions)) + self.search.window - 1,
        )

    def _occurrences(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the starts and ends of pattern matches that do not cross a document boundary."""
        codes = self.words.values.dictionary_encode().indices.to_numpy()
        matches = [np.zeros((2, 0), np.int64)]
        for batch in slices_by_size(lengths, self.search.automaton_words):
            stream, offsets = _encode_words_as_chars(
                codes, codes[concat_ranges(positions[batch], lengths[batch])]
            )
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for start, end in zip(
                offsets[positions[batch]], offsets[positions[batch] + lengths[batch]]
            ):
                automaton.add_word(stream[start:end])
            automaton.make_automaton()
            last_indices, match_lengths = np.fromiter(
                automaton.iter(stream), (np.int64, 2)
            ).T
            matches.append(
                np.searchsorted(
                    offsets, [last_indices + 1 - match_lengths, last_indices + 1]
                )
            )
        starts, ends = spans = np.hstack(matches)
        return spans[:, self._owners(starts) == self._owners(ends - 1)]

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, positions, "right") - 1

    def _table(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        return pa.table(
            {"shard": pa.repeat(self.number, len(columns["anchor"])), **columns}
        )


def _encode_words_as_chars(
    codes: np.ndarray, pattern_codes: np.ndarray
) -> tuple[str, np.ndarray]:
    """Encode each word as one to four characters and return the string with its word offsets.

    Pattern words get unique code points, most frequent first, and all other words share one. With
    UTF-8, a match cannot start mid-word, and the small alphabet limits transitions per state.
    """
    frequencies = np.bincount(pattern_codes, minlength=codes.max() + 1)
    used_codes = np.flatnonzero(frequencies)
    code_points = np.ones(len(frequencies), "<u4")
    code_points[used_codes[np.argsort(-frequencies[used_codes])]] = np.arange(
        2, len(used_codes) + 2
    )
    code_points[code_points >= _SURROGATES.start] += len(_SURROGATES)
    byte_lengths = np.searchsorted(_UTF8_LENGTH_THRESHOLDS, code_points, "right") + 1
    stream = code_points[codes].tobytes().decode("utf-32-le").encode().decode("latin-1")
    return stream, counts_to_offsets(byte_lengths[codes])


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _positions_to_ranges(positions: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
    """Group consecutive positions into ranges per document, relative to the document's start."""
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    first_indices = np.flatnonzero(np.diff(positions + doc_indices, prepend=-2) > 1)
    starts = positions[first_indices] - doc_offsets[doc_indices[first_indices]]
    ends = starts + np.diff(first_indices, append=len(positions))
    offsets = np.searchsorted(
        doc_indices[first_indices], np.arange(len(doc_offsets))
    ).astype(np.int32)
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets, ranges)
