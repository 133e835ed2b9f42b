"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.features.loans import (
    union_train_test_loans,
    prepare_training_loans,
    with_day_term,
    with_listing_terms,
)
from loanflow.sources.storage import create_scratch_folder
from loanflow.sources.tables import read_table


def read_training_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_training_loans(read_table(spark, data_dir, "loan_train"))


def read_test_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_term(read_table(spark, data_dir, "loan_test"))


def read_all_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_train_test_loans(
        read_table(spark, data_dir, "loan_train"),
        read_table(spark, data_dir, "loan_test"),
    )


def with_terms(loans: DataFrame, data_dir: str) -> DataFrame:
    return with_listing_terms(
        loans, read_table(loans.sparkSession, data_dir, "listing_info")
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or create_scratch_folder(spark, "output")
