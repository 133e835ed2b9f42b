"""Vectorized seed extension: check whether the words around shared seeds form matching passages.

A seed's *context* is a row of word codes: ``margin`` words, the seed, then ``margin`` more words.
Positions beyond either end of the text are padded with 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


@dataclass(frozen=True)
class PassageRule:
    """A passage has at least ``min_words`` words and an edit rate of at most ``1 - identity``.

    Neither end may be mostly edits, so adjacent words cannot pad a short quote into a passage.
    """

    min_words: int
    identity: float

    def __post_init__(self):
        if not 0 < self.identity <= 1:
            raise ValueError("The identity must be above 0 and at most 1")

    def allowed_edits(self, words):
        # The epsilon offsets floating-point error: (1 - 0.8) * 50 is slightly less than 10.
        return np.floor((1 - self.identity) * words + 1e-9).astype(int)

    @cached_property
    def seed_words(self) -> int:
        """The largest chunk length for which every passage contains at least one unedited chunk."""
        lengths = np.arange(self.min_words, 2 * self.min_words)
        return int(((lengths + 1) // (self.allowed_edits(lengths) + 2)).min())

    @cached_property
    def margin(self) -> int:
        return self.min_words + int(self.allowed_edits(self.min_words))

    @cached_property
    def context_words(self) -> int:
        return 2 * self.margin + self.seed_words

    @cached_property
    def common_pairs(self) -> int:
        """The minimum number of intact bigrams in a passage; each edit breaks at most two."""
        lengths = np.arange(self.min_words, self.context_words + 1)
        return max(int((lengths - 1 - 2 * self.allowed_edits(lengths)).min()), 0)

    @cached_property
    def common_words(self) -> int:
        """The minimum number of unedited words in a passage."""
        return self.min_words - int(self.allowed_edits(self.min_words))

    def holds(self, own: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return the row indices where two context matrices share a passage around the seed."""
        left, right = self._reaches(own, source)
        max_lengths = left.max(axis=1) + self.seed_words + right.max(axis=1)
        rows = np.flatnonzero(max_lengths >= self.min_words)
        return rows[self._fitting(left[rows], right[rows]).any(axis=(1, 2))]

    def passages(
        self, own: np.ndarray, source: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the earliest-starting and latest-ending passage for each row.

        Tuples hold the row index, the seed-relative start and end in each text, and the edit count.
        """
        width = self.seed_words
        seed = slice(self.margin, -self.margin)
        left, right = self._reaches(own, source)
        is_passage = self._fitting(left, right)
        seed_matches = (own[:, seed] == source[:, seed]).all(axis=1)
        rows = np.flatnonzero(seed_matches & is_passage.any(axis=(1, 2)))
        if not len(rows):
            return
        left_len, right_len, radix = (
            left[rows, :, None],
            right[rows, None, :],
            self.margin + 1,
        )
        first, last = (
            _last_argmax(np.where(is_passage[rows], rank, -1).reshape(len(rows), -1))
            for rank in (left_len * radix + right_len, right_len * radix + left_len)
        )
        is_distinct = np.column_stack([np.ones(len(rows), bool), first != last])
        edits = np.divmod(np.column_stack([first, last])[is_distinct], right.shape[1])
        rows = rows.repeat(is_distinct.sum(axis=1))
        left_len, right_len = left[rows, edits[0]], right[rows, edits[1]]
        sides = (
            self._sides(own[rows]),
            self._sides(source[rows]),
            (left_len, right_len),
            edits,
        )
        (source_left_len, left_edits), (source_right_len, right_edits) = map(
            _source_reach, *sides
        )
        columns = (
            rows,
            -left_len,
            width + right_len,
            -source_left_len,
            width + source_right_len,
            left_edits + right_edits,
        )
        yield from zip(*(column.tolist() for column in columns))

    def _sides(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return contexts[..., self.margin - 1 :: -1], contexts[..., -self.margin :]

    def _reaches(self, own: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
        max_edits = int(self.allowed_edits(self.margin + self.seed_words))
        return [
            _compute_extension_lengths(*sides, max_edits)
            for sides in zip(self._sides(own), self._sides(source))
        ]

    def _fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of valid passages, indexed by row, left edit count and right edit count."""
        lengths = left[:, :, None] + self.seed_words + right[:, None, :]
        edits = np.add.outer(np.arange(left.shape[1]), np.arange(right.shape[1]))
        return (lengths >= self.min_words) & (edits <= self.allowed_edits(lengths))


def _compute_extension_lengths(
    own: np.ndarray, source: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the aligned prefix length of ``own`` for each row and edit count up to ``max_edits``.

    The common prefix is skipped, so the edit distance matrix starts at the first mismatch.
    """
    num_rows, length = own.shape
    own, source = (
        np.hstack([side, np.zeros(side.shape, side.dtype)]) for side in (own, source)
    )
    prefix_lengths = ((own != source) | (own == 0)).argmax(axis=1)
    suffixes = (
        sliding_window_view(s, length, axis=1)[np.arange(num_rows), prefix_lengths]
        for s in (own, source)
    )
    extension_lengths = _compute_extension_lengths_banded(*suffixes, max_edits)
    extension_lengths += (extension_lengths > 0) * prefix_lengths[:, None]
    extension_lengths[:, 0] = prefix_lengths
    return extension_lengths


def _compute_extension_lengths_banded(
    own: np.ndarray, source: np.ndarray, max_edits: int
) -> np.ndarray:
    """Run the banded edit distance for ``_compute_extension_lengths``, vectorized across rows.

    An alignment may end only where its score (matches minus edits) is at its running maximum.
    Deleting a source word costs one less than other edits, so each cell also encodes the number
    of deletions.
    """
    (num_rows, length), band_width, cost = own.shape, 2 * max_edits + 1, max_edits + 2
    dtype = np.min_scalar_type(-cost * (length + 2 * band_width)).type
    own = own.T.copy()
    source = np.pad(source.T.copy(), ((max_edits, max_edits), (0, 0)))
    distances = np.full((band_width, num_rows), cost * (max_edits + 1), dtype)
    distances[max_edits:] = (cost - 1) * np.arange(max_edits + 1)[:, None]
    extension_lengths = np.zeros((num_rows, max_edits + 1), np.int32)
    rows = np.arange(num_rows)
    best_score = np.zeros(num_rows, np.int32)
    for pos in range(length):
        previous = distances
        distances = distances + dtype(cost) * (source[:band_width] != own[0])
        np.minimum(distances[:-1], previous[1:] + cost, out=distances[:-1])
        for step in (1 << power for power in range(max_edits.bit_length())):
            distances[step:] = np.minimum(
                distances[step:], distances[:-step] + step * (cost - 1)
            )
        min_distance = distances.min(axis=0).astype(np.int32)
        edits = (min_distance + cost - 1) // cost
        deletions = -min_distance % cost
        score, is_active = pos + 1 + deletions - 2 * edits, (edits <= max_edits) & (
            own[0] != 0
        )
        ends = np.flatnonzero(is_active & (score >= best_score))
        extension_lengths[rows[ends], edits[ends]] = pos + 1
        own = own[1:]
        source = source[1:]
        best_score = np.maximum(best_score, score)
        if not is_active.any():
            break
        if 2 * np.count_nonzero(is_active) < len(rows):
            state = own, source, distances, rows, best_score
            own, source, distances, rows, best_score = (
                array.compress(is_active, axis=-1) for array in state
            )
    return extension_lengths


def _last_argmax(ranks: np.ndarray) -> np.ndarray:
    return ranks.shape[1] - 1 - ranks[:, ::-1].argmax(axis=1)


def _source_reach(
    own: np.ndarray, source: np.ndarray, words: np.ndarray, edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's aligned source length and edit count for its first ``words`` words.

    The edit distance matrices are filled for all rows at once, one word of ``own`` at a time.
    """
    (num_rows, length), source = own.shape, source.T.copy()
    ends = np.arange(length + 1, dtype=np.min_scalar_type(2 * length))[:, None]
    distances = ends.repeat(num_rows, axis=1)
    final_distances = np.zeros((length + 1, num_rows), int)
    for pos in range(words.max()):
        previous, distances = distances, distances + 1
        np.minimum(
            distances[1:],
            previous[:-1] + (source != own[:, pos].copy()),
            out=distances[1:],
        )
        for step in (1 << power for power in range(length.bit_length())):
            np.minimum(distances[step:], distances[:-step] + step, out=distances[step:])
        finished_rows = np.flatnonzero(words == pos + 1)
        final_distances[:, finished_rows] = distances[:, finished_rows]
    is_valid_end = np.vstack(
        [words == 0, source == own[np.arange(num_rows), words - 1]]
    )
    final_distances[~is_valid_end | (np.abs(ends - words) > edits)] = length + 1
    return final_distances.argmin(axis=0), final_distances.min(axis=0)
