"""Routing of binned loans to tree leaves without reconstructing their feature values."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from loanflow.ml.bins import Bins, from_binary
from loanflow.ml.trees import Tree

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunk size chosen so that a chunk's bin codes and bitmasks fit in the CPU cache.
_LOANS_AT_ONCE = 1024


class Routing:
    """Bitmask-based traversal of equal-depth ``trees`` that split on thresholds from ``bins``.

    Each distinct split is assigned one bit. A bin's mask sets the bits of the splits that separate
    it from zero. Combining the masks of a loan's bins gives its direction at every split.
    """

    def __init__(self, bins: Bins, trees: Sequence[Tree]):
        # Nodes without a split map to a reserved bit that is never set.
        bits = {(None, None): 0}
        tree_splits = (zip(tree.columns, tree.thresholds) for tree in trees)
        self._bits = np.array(
            [[bits.setdefault(s, len(bits)) for s in splits] for splits in tree_splits],
            int,
        )
        differs_from_zero = np.zeros((bins.size, len(bits) + -len(bits) % 64), bool)
        zero_goes_right = np.zeros((1, differs_from_zero.shape[1]), bool)
        bin_starts, bin_ends = bins.beyond()
        for (column, threshold), bit in list(bits.items())[1:]:
            low, high = bins.columns.searchsorted([column, column + 1])
            split_index = low + bins.thresholds[low:high].searchsorted(threshold)
            differs_from_zero[bin_starts[split_index] : bin_ends[split_index], bit] = (
                True
            )
            zero_goes_right[0, bit] = threshold < 0
        self._of_bins = _words(differs_from_zero).T.copy()
        self._of_zeros = _words(zero_goes_right)
        self._bytes, shifts = np.divmod(np.arange(len(bits)), 8)
        self._masks = (128 >> shifts[:, None]).astype(np.uint8)
        self._code_type = bins.code_type

    def leaves(self, loans: pa.Array) -> np.ndarray:
        """Return the leaf indices of binned loans, with shape (trees, loans)."""
        codes, lengths = from_binary(loans, self._code_type)
        offsets, (num_trees, num_splits) = (
            np.append(0, lengths.cumsum()),
            self._bits.shape,
        )
        leaves = np.zeros((num_trees, len(lengths)), np.intp)
        for start in range(0, len(lengths) if num_splits else 0, _LOANS_AT_ONCE):
            directions = self._sides(codes, offsets[start : start + _LOANS_AT_ONCE + 1])
            # Reduce bottom-up: each node takes the leaf index of the child the loan is routed to.
            node_leaves = np.arange(
                num_splits + 1, dtype=np.min_scalar_type(num_splits)
            )[None, :, None]
            while num_nodes := node_leaves.shape[1] // 2:
                goes_right = directions.take(
                    self._bits[:, num_nodes - 1 : 2 * num_nodes - 1], axis=0
                )
                left = node_leaves[:, ::2]
                right = node_leaves[:, 1::2]
                node_leaves = left + goes_right * (right - left)
            leaves[:, start : start + _LOANS_AT_ONCE] = node_leaves[:, 0]
        return leaves

    def _sides(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split directions (0 for left, 1 for right), with shape (splits, loans)."""
        chunk_codes = codes[offsets[0] : offsets[-1]].astype(np.intp)
        nonempty_rows = np.diff(offsets).nonzero()[0]
        starts = offsets[nonempty_rows] - offsets[0]
        words = np.zeros((len(offsets) - 1, len(self._of_bins)), np.uint64)
        for word, bin_masks in zip(words.T, self._of_bins):
            word[nonempty_rows] = np.bitwise_or.reduceat(
                bin_masks.take(chunk_codes, mode="wrap"), starts
            )
        direction_bytes = (words ^ self._of_zeros).view(np.uint8).T.copy()
        return (direction_bytes.take(self._bytes, axis=0) & self._masks != 0).view(
            np.uint8
        )


def _words(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)
