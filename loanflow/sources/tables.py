"""Readers for the Parquet input tables."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from loanflow.sources.schemas import INPUT_TABLES, to_ddl

MAX_FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    source_path: str,
    name: str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files for the table ``name`` as they arrive in ``source_path``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    return reader.option("maxFilesPerTrigger", batch_files).parquet(source_path)


class FeatureInputs(NamedTuple):
    """The seven input tables used to build loan features."""

    loan_train: DataFrame
    loan_test: DataFrame
    listing_info: DataFrame
    user_repay_logs: DataFrame
    user_behavior_logs: DataFrame
    user_info: DataFrame
    user_taglist: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(read_table(spark, folder, name) for name in cls._fields))

    def union(self, other: Self) -> Self:
        return type(self)(*map(DataFrame.unionByName, self, other))
