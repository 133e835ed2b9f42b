"""Candidate split thresholds for trees, and binning of feature vectors.

The feature matrix is sparse. Zeros are omitted, so a binned loan takes about two bytes per non-zero
value, regardless of the number of features.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.ml.spooling import held_back, held_back_arrays
from loanflow.ml.vectors import sparse_parts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sample size for quantile estimation, as in MLlib. Column ranges are computed from all rows.
QUANTILE_ROWS = 10_000
# Values per batch, sized so that the bin search fits in the CPU cache.
_VALUE_BATCH_SIZE = 8192


class Bins(NamedTuple):
    """All candidate splits, sorted by column and threshold.

    Bin ``i`` is the interval adjacent to threshold ``i`` on the side away from zero. Values in the
    interval containing zero have no bin.
    """

    columns: np.ndarray
    thresholds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.columns)

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(self.size)

    def encode(self, indices: pa.ListArray, values: pa.ListArray) -> pa.Array:
        """Encode each sparse vector as a binary value of packed bin indices."""
        columns = indices.flatten().to_numpy()
        values = values.flatten().to_numpy()
        column_ids = np.arange(columns.max(initial=0) + 2)
        column_starts = self.columns.searchsorted(column_ids)
        zero_positions = (2 * self.columns + (self.thresholds >= 0)).searchsorted(
            2 * column_ids + 1
        )
        steps = [
            2**power
            for power in reversed(range(int(np.diff(column_starts).max()).bit_length()))
        ]
        codes = np.empty(len(values), self.code_type)
        has_bin = np.empty(len(values), bool)
        for start in range(0, len(values), _VALUE_BATCH_SIZE):
            batch = slice(start, start + _VALUE_BATCH_SIZE)
            batch_columns = columns[batch].astype(np.intp)
            positions = column_starts.take(batch_columns)
            ends = column_starts[1:].take(batch_columns)
            zero_pos = zero_positions.take(batch_columns)
            # Vectorised binary search of each value within its column's thresholds.
            for step in steps:
                probes = positions + (step - 1)
                is_above = self.thresholds.take(probes, mode="clip") < values[batch]
                positions += (is_above & (probes < ends)) * step
            codes[batch], has_bin[batch] = (
                positions - (positions > zero_pos),
                positions != zero_pos,
            )
        ends = indices.value_lengths().to_numpy().cumsum()
        return to_binary(
            codes[has_bin], ends - np.flatnonzero(~has_bin).searchsorted(ends)
        )

    def beyond(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, end)`` bin range on the side of each split that excludes zero."""
        split_ids = np.arange(self.size)
        is_negative = self.thresholds < 0
        start, end = (
            self.columns.searchsorted(self.columns, side) for side in ("left", "right")
        )
        return np.where(is_negative, start, split_ids), np.where(
            is_negative, split_ids + 1, end
        )


def fit_bins(df: DataFrame, row_count: int, max_bins: int, seed: int) -> Bins:
    """Compute up to ``max_bins - 1`` thresholds for each non-constant column of ``features``."""
    fraction = min(max(QUANTILE_ROWS, max_bins**2) / row_count, 1)
    flagged_df = df.select(
        *sparse_parts("features"), (F.rand(seed) < fraction).alias("drawn")
    )
    schema = "index long, low double, high double, rows long, drawn long"
    stats = (
        flagged_df.mapInArrow(
            lambda batches: held_back(_compute_column_ranges(batches)), schema
        )
        .groupBy("index", F.expr("IF(drawn > 0, low, NULL) AS drawn_value"))
        .agg(F.min("low"), F.max("high"), F.sum("rows"), F.sum("drawn"))
        .drop("drawn_value")
        .toArrow()
        .sort_by("index")
    )
    column_ids, mins, maxs, counts, sample_counts = (
        column.to_numpy() for column in stats.columns
    )
    if not np.isfinite([mins, maxs]).all():
        raise ValueError("Features must not be NaN or infinite")
    columns, thresholds = [], []
    for start, end in pairwise(
        [*np.unique(column_ids, return_index=True)[1], len(column_ids)]
    ):
        group = slice(start, end)
        zero_count = row_count - counts[group].sum()
        values = np.unique(
            np.concatenate([mins[group], maxs[group], [0.0] * bool(zero_count)])
        )
        weights = np.bincount(
            values.searchsorted(mins[group]), sample_counts[group], len(values)
        )
        weights[values == 0] = zero_count * fraction
        splits = _compute_bin_thresholds(values, weights, max_bins)
        columns += [column_ids[start]] * len(splits)
        thresholds += splits.tolist()
    return Bins(np.array(columns, int), np.array(thresholds, float))


def _compute_column_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the min, max and count of each column's non-zeros, plus a row per sampled non-zero."""
    names = ["index", "low", "high", "rows", "drawn"]
    for indices, values, is_sampled in (batch.columns for batch in batches):
        is_sampled = is_sampled.to_numpy(zero_copy_only=False).repeat(
            values.value_lengths().to_numpy()
        )
        values = values.flatten().to_numpy()
        is_nonzero = values != 0
        indices = indices.flatten().to_numpy()[is_nonzero].astype(np.int64)
        values = values[is_nonzero]
        counts = np.bincount(indices)
        is_sampled = is_sampled[is_nonzero]
        mins = np.full(len(counts), np.inf)
        maxs = np.full(len(counts), -np.inf)
        np.minimum.at(mins, indices, values)
        np.maximum.at(maxs, indices, values)
        column_ids = np.flatnonzero(counts)
        ones = np.ones(is_sampled.sum(), np.int64)
        yield pa.record_batch(
            [
                column_ids,
                mins[column_ids],
                maxs[column_ids],
                counts[column_ids],
                0 * column_ids,
            ],
            names,
        )
        yield pa.record_batch(
            [
                indices[is_sampled],
                values[is_sampled],
                values[is_sampled],
                0 * ones,
                ones,
            ],
            names,
        )


def _compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints for roughly equal-weight bins, capping each value at one bin's weight."""
    split_indices = np.arange(len(values) - 1)
    if len(values) > max_bins:
        cumulative_weights = np.minimum(weights, weights.sum() / max_bins).cumsum()
        targets = cumulative_weights[-1] * np.arange(1, max_bins) / max_bins
        split_indices = np.minimum(
            cumulative_weights.searchsorted(targets), split_indices[-1]
        )
    return np.unique((values[split_indices] + values[split_indices + 1]) / 2)


def bin_vector(vector: str, bins: Bins) -> Column:
    """Encode a vector column as a binary column of packed bin indices."""

    @F.arrow_udf("binary")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return held_back_arrays(bins.encode(*parts) for parts in batches)

    return encode_batches(*sparse_parts(vector))


def to_binary(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pack ``numbers`` into binary rows, which transfer to and from the JVM faster than arrays."""
    offsets = (np.append(0, ends) * numbers.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def from_binary(rows: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into a flat array of values and the value count of each row."""
    rows = rows.cast(pa.binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)
    numbers = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return numbers, np.diff(offsets).astype(np.intp) // numbers.itemsize
