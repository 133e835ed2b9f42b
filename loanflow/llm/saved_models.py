"""Persist a fitted model's arrays as a small Parquet table so later runs score consistently."""

from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from loanflow.session import create_small_dataframe
from loanflow.sources.storage import replace_table


def save_arrays(
    spark: SparkSession, folder: str, model: str, **arrays: ArrayLike
) -> None:
    """Write ``<folder>/<model>.parquet`` with one row per array, serialized in ``.npy`` format."""

    def serialize(array: ArrayLike) -> bytes:
        buffer = BytesIO()
        np.save(buffer, array, allow_pickle=False)
        return buffer.getvalue()

    rows = [(name, serialize(array)) for name, array in arrays.items()]
    replace_table(
        create_small_dataframe(spark, rows, "name string, content binary"),
        folder,
        model,
    )


def load_arrays(spark: SparkSession, folder: str, model: str) -> dict[str, np.ndarray]:
    """Load arrays saved by ``save_arrays``. Pickle is disabled, so a model file cannot run code."""
    rows = spark.read.parquet(f"{folder}/{model}.parquet").collect()
    return {
        name: np.load(BytesIO(content), allow_pickle=False) for name, content in rows
    }
