"""Find duplicate hash keys in a large dataset where most keys are unique.

There are nearly as many signatures and seeds as words, and most are unique. They are shuffled as
compressed packs, one row per key range, and only duplicates are expanded into individual rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from loanflow.llm.arrays import mark_run_starts
from loanflow.llm.frames import Columns, map_batches

# Number of entries a task sorts per batch, on either side of the shuffle.
SORT_ENTRIES = 500_000
# Maximum number of packs per batch. More key ranges than this require multiple shuffle stages.
FAN_OUT = 2048
# Each stage rewrites all entries, so ranges may grow by up to this factor to avoid a second stage.
_STRETCH = 4
_PACK_SCHEMA = "key_range long, pack binary"


def find_repeated_keys(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    fields: Sequence[str],
    expected_count: int,
) -> DataFrame:
    """Return ``key`` and ``fields`` of every entry whose key occurs at least twice.

    ``extract_entries`` converts batches of ``df`` to int64 matrices with one column per entry: the
    hash key followed by the fields. ``expected_count`` is the approximate number of entries and
    determines the number of key ranges. An entry may be returned more than once.

    Hot keys are salted to avoid skew. Duplicates found on the map side go together to a negative,
    salted range chosen by that task, and only one of them also goes to the key's unsalted range.
    """
    columns = ["key", *fields]
    num_ranges = max(
        expected_count // SORT_ENTRIES + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if num_ranges <= _STRETCH * FAN_OUT:
        num_ranges = min(num_ranges, FAN_OUT)
    batch_size = SORT_ENTRIES
    ranges_per_stage = [num_ranges]
    while ranges_per_stage[0] > FAN_OUT:
        ranges_per_stage.insert(0, ranges_per_stage[0] // FAN_OUT + 1)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for matrix in _batch_matrices(extract_entries(batches), batch_size):
            yield _pack_by_key_range(matrix, ranges_per_stage[0], num_ranges)

    def repack_entries(
        stage_ranges: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in batches:
            is_salted = batch["key_range"].to_numpy() < 0
            yield batch.filter(is_salted).to_pydict()
            unsalted = (
                _unpack(pack.as_py(), len(columns))
                for pack in batch["pack"].filter(~is_salted)
            )
            for matrix in _batch_matrices(unsalted, batch_size):
                yield _pack_by_key_range(matrix, stage_ranges, num_ranges)

    def select_duplicates(packs: pa.Table) -> pa.Table:
        matrix = np.hstack(
            [_unpack(pack.as_py(), len(columns)) for pack in packs["pack"]]
        )
        order = np.argsort(matrix[0])
        duplicate_indices = order[_has_duplicate_key(mark_run_starts(matrix[0, order]))]
        return pa.table(dict(zip(columns, matrix.take(duplicate_indices, axis=1))))

    packs_df = map_batches(df, pack_entries, _PACK_SCHEMA)
    for stage_ranges in ranges_per_stage[1:]:
        rebalanced_df = packs_df.hint("rebalance", "key_range").sortWithinPartitions(
            "key_range"
        )
        packs_df = map_batches(
            rebalanced_df, partial(repack_entries, stage_ranges), _PACK_SCHEMA
        )
    return packs_df.groupBy("key_range").applyInArrow(
        select_duplicates, ", ".join(f"{c} long" for c in columns)
    )


def _batch_matrices(matrices: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        count += matrix.shape[1]
        if count >= size:
            batch, buffer, count = np.hstack(buffer), [], 0
            yield batch
    if count:
        yield np.hstack(buffer)


def _has_duplicate_key(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _pack_by_key_range(matrix: np.ndarray, num_ranges: int, num_salts: int) -> Columns:
    """Pack one entry per key by its range, and all entries of repeated keys under salted ranges."""
    order = np.argsort(matrix[0].view(np.uint64))
    keys = matrix[0, order].view(np.uint64)
    is_run_start = mark_run_starts(keys)
    key_ranges = ((keys >> 32) * num_ranges >> 32).view(np.int64)
    salted_ranges = -1 - (key_ranges + int(matrix.sum()) % num_salts) % num_salts
    packs = {"key_range": [], "pack": []}
    for mask, targets in (
        (is_run_start, key_ranges),
        (_has_duplicate_key(is_run_start), salted_ranges),
    ):
        targets, indices = targets[mask], order[mask]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(targets)), len(targets)]
        ):
            packs["key_range"].append(targets[start])
            packs["pack"].append(_pack(matrix.take(indices[start:end], axis=1)))
    return packs


def _pack(matrix: np.ndarray) -> bytes:
    """Byte-shuffle and compress a matrix, since the high bytes of ids and sorted keys repeat."""
    planes = matrix.view(np.uint8).reshape(len(matrix), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(pack: bytes, num_rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(pack), np.uint8).reshape(
        num_rows, 8, -1
    )
    return planes.transpose(0, 2, 1).copy().view(np.int64).reshape(num_rows, -1)
