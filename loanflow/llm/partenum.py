"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006) for sets of hashed shingles.

Two sets of known sizes that meet a Jaccard threshold have a bounded Hamming distance. The hash
space is split into partitions of ``NUM_CELLS`` cells, and each partition produces one signature for
every subset that omits one cell. Changing all of a partition's signatures takes at least two
differences, so with enough partitions the two sets are guaranteed to share a signature.

The number of partitions depends on the *size band*. Bands double in size, and a set also generates
signatures for each higher band that could contain a similar set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from loanflow.llm.arrays import distinct, mix64

NUM_CELLS = 3
MIN_BAND_SIZE = 32
# One column per enumerated subset, with a 1 for each cell in it.
_SUBSETS = np.array(
    [
        [cell in subset for subset in combinations(range(NUM_CELLS), NUM_CELLS - 1)]
        for cell in range(NUM_CELLS)
    ],
    np.uint64,
)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold of ``percent / 100``."""

    percent: int = 75

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    def links(self, overlap, size, other_size):
        """Return whether sets of these sizes sharing ``overlap`` elements meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield ``(signatures, min_matches)`` for each of the set's size bands.

        Two sets that meet the threshold share at least ``min_matches`` signatures in the band of
        the larger set.
        """
        size, band = len(shingles), MIN_BAND_SIZE
        while size:
            if size <= band:
                yield self._in_band(shingles, band)
            if 100 * size // self.percent <= band:
                return
            band *= 2

    def _differences(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _in_band(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the signatures for one band and the minimum number that must match.

        Uses enough leading partitions that the allowed differences leave at least ``min_matches``
        signatures unchanged, which a shared header or footer alone does not provide. Empty subsets
        are skipped because they would match every set. A set left with too few signatures is
        padded: a similar set that falls short of ``min_matches`` is equally sparse and gets the
        same padding.
        """
        size = len(shingles)
        min_matches = band // MIN_BAND_SIZE
        n_partitions = self._differences(band, band) * 2 // 3 + min_matches + 8
        cells = np.zeros((n_partitions, NUM_CELLS), np.uint64)
        np.add.at(cells.reshape(-1), (shingles % cells.size).view(np.int64), shingles)
        cumulative_diffs = np.minimum((cells != 0).sum(axis=1), 2).cumsum()
        required_diffs = (
            self._differences(size, min(100 * size // self.percent, band)) + min_matches
        )
        sums = (
            cells[: np.searchsorted(cumulative_diffs, required_diffs) + 1] @ _SUBSETS
        ).reshape(-1)
        padding = np.arange(
            min(max(required_diffs - cumulative_diffs[-1], 0), min_matches),
            dtype=np.uint64,
        )
        return mix64(np.append(distinct(sums[sums != 0]), padding) + band), min_matches
