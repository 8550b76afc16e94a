"""Determine which pieces of a BPE vocabulary can be adjacent in an encoding."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Number of slots (a prime) in the direct-mapped cache of pair compatibility results.
_CACHE_SIZE = 1_048_573
_NO_MERGE_SCORE = -np.inf


class MergeOrder:
    """The merges that build each piece from characters: highest score first, leftmost on a tie."""

    def __init__(self, vocab: dict[str, int], scores: Sequence[float]) -> None:
        self._size = len(scores)
        shape = (self._size, max(map(len, vocab)))
        # Per piece and merge step: the merge score, and the first and last parts before the merge.
        self._step_scores = np.full(shape, _NO_MERGE_SCORE, np.float32)
        self._first_parts, self._last_parts = np.zeros((2, *shape), np.int32)
        self.is_reachable = np.zeros(self._size, bool)
        piece_scores = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
        for piece in vocab:
            if all(character in vocab for character in piece):
                self._grow(piece, vocab, piece_scores)
        merge_scores = {
            vocab[piece[:split]] * self._size + vocab[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        merge_scores[self._size**2] = _NO_MERGE_SCORE
        self._joints = np.array(sorted(merge_scores))
        self._joint_scores = np.array(
            [merge_scores[key] for key in sorted(merge_scores)], np.float32
        )
        self._verdicts: np.ndarray | None = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to exactly those two pieces."""
        if self._verdicts is None:
            self._verdicts = np.full(_CACHE_SIZE, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._size + right
        entries = self._verdicts[pair_keys % _CACHE_SIZE]
        if (is_miss := entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            computed = new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            self._verdicts[new_keys % _CACHE_SIZE], entries[is_miss] = (
                computed,
                computed[inverse],
            )
        return entries & 1 == 1

    def _grow(
        self, piece: str, vocab: dict[str, int], piece_scores: dict[str, float]
    ) -> None:
        piece_id, parts = vocab[piece], list(piece)
        for step in range(len(piece)):
            self._first_parts[piece_id, step] = vocab[parts[0]]
            self._last_parts[piece_id, step] = vocab[parts[-1]]
            scores = [
                piece_scores.get(a + b, _NO_MERGE_SCORE) for a, b in pairwise(parts)
            ]
            if (best_score := max(scores, default=_NO_MERGE_SCORE)) == _NO_MERGE_SCORE:
                break
            index = scores.index(best_score)
            self._step_scores[piece_id, step] = best_score
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self.is_reachable[piece_id] = len(parts) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Interleave both pieces' merges and check that no cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), bool)
        left_steps, right_steps = np.zeros((2, len(left)), np.int64)
        active = np.arange(len(left))
        while len(active):
            left_idx = (left[active], left_steps[active])
            right_idx = (right[active], right_steps[active])
            keys = (
                self._last_parts[left_idx] * np.int64(self._size)
                + self._first_parts[right_idx]
            )
            pos = np.searchsorted(self._joints, keys)
            cross_scores = np.where(
                self._joints[pos] == keys, self._joint_scores[pos], _NO_MERGE_SCORE
            )
            left_scores = self._step_scores[left_idx]
            right_scores = self._step_scores[right_idx]
            is_compatible[active] = (cross_scores <= left_scores) | (
                cross_scores < right_scores
            )
            left_steps[active] += left_scores >= right_scores
            right_steps[active] += left_scores < right_scores
            active = active[
                is_compatible[active]
                & (np.maximum(left_scores, right_scores) > _NO_MERGE_SCORE)
            ]
        return is_compatible
