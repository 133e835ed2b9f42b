"""Holdout and cross-validation splits for training loans.

Splits are derived from row positions in a single distributed sort, so they are deterministic
regardless of input order and partitioning, and skewed labels are still spread across all tasks.
Only the keys are sorted. The few boundary keys are collected to the driver, and each loan is
assigned to a split by comparing against them, so wide rows are never shuffled.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.operators.positions import assign_row_positions

SEED = 2019
NUM_FOLDS = 5


def with_holdout(
    loans: DataFrame, label: str = "label", fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for a random ``fraction`` of loans per label, rounded up or down."""
    holdout_ratio = Fraction(fraction).limit_denominator(10_000)

    def get_split_sizes(start: int, end: int) -> list[int]:
        holdout_size = int(end * holdout_ratio) - int(start * holdout_ratio)
        return [end - start - holdout_size, holdout_size]

    return loans.withColumn(
        "held_out", _stratified_split_index(loans, label, seed, get_split_sizes) == 1
    )


def with_stratified_folds(
    loans: DataFrame, label: str = "label", folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one, overall and within each label."""

    def get_split_sizes(start: int, end: int) -> list[int]:
        return [
            len(range(start + (fold - start) % folds, end, folds))
            for fold in range(folds)
        ]

    return loans.withColumn(
        "fold", _stratified_split_index(loans, label, seed, get_split_sizes)
    )


def with_contiguous_folds(loans: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold`` as contiguous blocks ordered by ``listing_id``, with the larger folds first."""
    keys, count = assign_row_positions(loans.select("listing_id"), "listing_id")
    boundary_keys = _collect_keys_at_positions(
        keys, _block_starts(count, folds)
    ).values()
    return loans.withColumn(
        "fold",
        _bucket_index("listing_id", [key["listing_id"] for key in boundary_keys]),
    )


def with_positions_and_folds(loans: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Sort narrow rows by ``listing_id``, and add ``row_position`` and the contiguous ``fold``."""
    loans, count = assign_row_positions(loans, "listing_id")
    return loans.withColumn(
        "fold", _bucket_index("row_position", _block_starts(count, folds))
    )


def with_latest_holdout(loans: DataFrame, num_splits: int = NUM_FOLDS) -> DataFrame:
    """Add ``held_out``, true for the top ``1 / num_splits`` of loans by ID, rounded down."""
    keys, count = assign_row_positions(loans.select("listing_id"), "listing_id")
    bounds = [
        key["listing_id"]
        for key in _collect_keys_at_positions(
            keys, [count - count // num_splits]
        ).values()
    ]
    return loans.withColumn("held_out", _bucket_index("listing_id", bounds) == 1)


def _block_starts(count: int, num_blocks: int) -> list[int]:
    block_size, remainder = divmod(count, num_blocks)
    return [
        block * block_size + min(block, remainder) for block in range(1, num_blocks)
    ]


def _bucket_index(column: str, bounds: Sequence[int]) -> Column:
    """Return the number of ``bounds`` less than or equal to the column value."""
    return sum(((F.col(column) >= bound).cast("int") for bound in bounds), F.lit(0))


def _collect_keys_at_positions(
    keys: DataFrame, positions: Sequence[int]
) -> dict[int, dict]:
    is_requested = F.array_contains(
        array_literal(positions, "bigint"), F.col("row_position")
    )
    return {
        row.row_position: row.asDict() for row in keys.filter(is_requested).collect()
    }


def _stratified_split_index(
    loans: DataFrame,
    label: str,
    seed: int,
    get_split_sizes: Callable[[int, int], list[int]],
) -> Column:
    """Return each loan's split index by sorting on label and a seeded hash, then splitting by label.

    ``get_split_sizes(start, end)`` returns the split sizes for the label in that position range.
    """
    seeded_hash = F.xxhash64(F.lit(seed), "listing_id").alias("draw")
    sort_key = F.struct(F.col(label).alias("label"), seeded_hash, "listing_id")
    unsorted_keys = loans.select(sort_key.alias("key")).select("key.*")
    keys, _ = assign_row_positions(unsorted_keys, *unsorted_keys.columns)
    split_starts, end = {}, 0
    for value, count in sorted(keys.groupBy("label").count().collect()):
        split_starts[value] = [
            end + offset
            for offset in accumulate(get_split_sizes(end, end + count)[:-1])
        ]
        end += count
    boundary_keys = _collect_keys_at_positions(
        keys, [pos for starts in split_starts.values() for pos in starts]
    )
    bounds = [
        [boundary_keys[pos] for pos in starts if pos in boundary_keys]
        for starts in split_starts.values()
    ]
    bounds_by_label = F.map_from_arrays(
        array_literal(
            split_starts, unsorted_keys.schema["label"].dataType.simpleString()
        ),
        array_literal(bounds, f"array<{unsorted_keys.schema.simpleString()}>"),
    )
    return F.size(
        F.filter(bounds_by_label[F.col(label)], lambda bound: bound <= sort_key)
    )
