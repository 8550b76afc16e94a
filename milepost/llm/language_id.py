"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    HASH_FACTOR,
    counts_to_offsets,
    to_code_points,
    apply_text_udf,
    sliced,
)
from milepost.llm.sharing import share
from milepost.llm.tables import sanitized_text

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE"
_CODE_POINT_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Non-letter ASCII characters become spaces, consecutive spaces are collapsed, and each text is
    padded with one space at both ends.
    """

    longest: int = 4
    bits: int = 17

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse matrix in bounded chunks of ascending row indices and their buckets."""
        padded = [
            f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        code_points = to_code_points(padded)
        is_space = (code_points < ord("a")) | (
            (code_points > ord("z")) & (code_points < 128)
        )
        starts = counts_to_offsets([len(text) for text in padded])[:-1]
        keep_mask = ~(is_space & np.roll(is_space, 1))
        keep_mask[starts] = True
        code_points = np.where(is_space, ord(" "), code_points)[keep_mask]
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        char_rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        for offset in range(0, len(code_points), _CODE_POINT_BATCH_SIZE):
            hashes = np.zeros(_CODE_POINT_BATCH_SIZE, np.uint64)
            for step in range(self.longest):
                ends = slice(offset + step, offset + step + _CODE_POINT_BATCH_SIZE)
                hashes = (
                    hashes[: len(code_points[ends])] + code_points[ends]
                ) * HASH_FACTOR
                rows = char_rows[offset : offset + len(hashes)]
                in_same_row = rows == char_rows[ends]
                yield rows[in_same_row], (hashes[in_same_row] >> 64 - self.bits).view(
                    np.int64
                )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and per-bucket log probabilities for each language."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages and len(valid_rows):
            log_joint = np.repeat(self.log_priors[:, None], len(valid_rows), axis=1)
            for rows, buckets in self.grams.of(texts.take(valid_rows)):
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                for sums, log_probs in zip(log_joint, self.log_probabilities):
                    sums[rows[starts]] += np.add.reduceat(
                        log_probs[buckets], starts, dtype=float
                    )
            labels[valid_rows] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[valid_rows] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    examples: DataFrame,
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored; duplicate rows are all counted. The model
    stores one value per language and bucket, so exceeding ``max_languages`` raises ``ValueError``.
    """
    examples = examples.select("lang", sanitized_text()).where("lang IS NOT NULL")
    languages = sorted(
        lang for (lang,) in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    partial_counts = examples.where(F.col("text").rlike(r"\p{L}")).mapInArrow(
        partial(_count_ngrams, languages=languages, grams=grams),
        "cell BIGINT, n BIGINT",
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count_matrix = np.zeros((len(languages), (1 << grams.bits) + 1), np.float32)
    count_matrix.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    nonempty_rows = np.flatnonzero(count_matrix[:, -1])
    counts = count_matrix[nonempty_rows, :-1]
    n_texts = count_matrix[nonempty_rows, -1].astype(float)
    # Mask buckets unseen in training so they do not favour the language with the least text.
    is_seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * int(is_seen.sum())
    return LanguageModel(
        grams,
        languages=[languages[row] for row in nonempty_rows],
        log_priors=np.log(n_texts / n_texts.sum()),
        log_probabilities=np.log((counts + smoothing) / totals) * is_seen,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each row, using only the full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    Ties resolve to the first language by name, and duplicate rows get the same score. Existing
    columns with either name are replaced; the rest pass through. Empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], grams: CharNgramHasher
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero cells of a language-by-bucket count matrix, by flat index.

    An extra final column holds the number of texts per language.
    """
    counts = np.zeros((len(languages), (1 << grams.bits) + 1), np.int64)
    for batch in sliced(batches, "text"):
        for language in batch["lang"].unique():
            language_counts = counts[languages.index(language.as_py())]
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            language_counts[-1] += len(texts)
            for _, buckets in grams.of(texts):
                np.add.at(language_counts, buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})
