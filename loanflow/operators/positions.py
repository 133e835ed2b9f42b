"""Global row numbering without shuffling all rows into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.sources.storage import checkpoint_dataframe

SEQUENCE_COLUMN = "_sequence"
# ``monotonically_increasing_id`` stores the row number within its partition in the low 33 bits.
_ROW_BITS = 33


def with_sequence_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``SEQUENCE_COLUMN``, increasing with ``order_by`` and with gaps only between partitions.

    ``order_by`` should be unique, because tied rows stay in one partition. If it is omitted, the
    existing row order is used. The result is checkpointed so every consumer sees the same IDs.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_dataframe(
        df.withColumn(SEQUENCE_COLUMN, F.monotonically_increasing_id())
    )


def assign_row_positions(
    df: DataFrame, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive, zero-based ``row_position``, and its row count.

    Positions follow ``order_by``. Only the partition sizes are collected to the driver.
    """
    df = with_sequence_id(df, *order_by)
    partition_id = F.expr(f"int(shiftright({SEQUENCE_COLUMN}, {_ROW_BITS}))")
    row_counts = dict(df.groupBy(partition_id).count().collect())
    sizes = [
        row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
    ]
    offset = F.get(
        array_literal(list(accumulate(sizes, initial=0)), "bigint"), partition_id
    )
    position = offset + F.expr(f"{SEQUENCE_COLUMN} % {1 << _ROW_BITS}")
    return df.withColumn("row_position", position).drop(SEQUENCE_COLUMN), sum(sizes)
