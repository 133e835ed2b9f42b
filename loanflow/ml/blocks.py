"""Pack loans into *blocks*: rows that hold an array of a few thousand values per column.

Spark converts cached rows for Python one at a time, which costs more than the pass over the binned
loans itself. Training makes hundreds of passes, so blocks let it pay that cost only once.
"""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.ml.spooling import held_back
from loanflow.session import limit_arrow_batch_size

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def pack_blocks(loans: DataFrame, train_condition: str = "true") -> DataFrame:
    """Pack each partition's loans into blocks in row order, split by ``train_condition``.

    The ``fitted`` column indicates whether a block's loans satisfy the condition.
    """
    limit_arrow_batch_size(loans.sparkSession)

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            for is_train in batch["fitted"].unique():
                subset = batch.drop_columns("fitted").filter(
                    pc.equal(batch["fitted"], is_train)
                )
                yield _to_block(subset, is_train.as_py())

    array_fields = "".join(
        f"{name} array<{data_type}>, " for name, data_type in loans.dtypes
    )
    flagged_df = loans.withColumn("fitted", F.expr(f"({train_condition}) IS TRUE"))
    return flagged_df.mapInArrow(
        lambda batches: held_back(pack_batches(batches)),
        f"{array_fields}fitted boolean",
    )


def transform_blocks(
    blocks: DataFrame, transform: Callable[[pa.RecordBatch], dict[str, pa.Array]]
) -> DataFrame:
    """Apply ``transform`` to each block's loans and overwrite the columns it returns."""

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            for is_train, loans in zip(
                batch["fitted"], iter_loan_batches([batch.drop_columns("fitted")])
            ):
                columns = dict(zip(loans.column_names, loans.columns)) | transform(
                    loans
                )
                yield _to_block(pa.record_batch(columns), is_train.as_py())

    return blocks.mapInArrow(
        lambda batches: held_back(transform_batches(batches)), blocks.schema
    )


def unpack_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks back into one row per loan."""
    return blocks.select(F.inline(F.arrays_zip(*blocks.drop("fitted").columns)))


def iter_loan_batches(batches: Batches) -> Batches:
    """Yield one record batch of loans per block within a task. All columns must be arrays."""
    for batch in batches:
        for block in zip(*batch.columns):
            yield pa.record_batch(
                [column.values for column in block], batch.column_names
            )


def coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_block(loans: pa.RecordBatch, is_train: bool) -> pa.RecordBatch:
    arrays = [
        pa.ListArray.from_arrays([0, len(loans)], column) for column in loans.columns
    ]
    return pa.record_batch(
        [*arrays, pa.array([is_train])], [*loans.column_names, "fitted"]
    )
