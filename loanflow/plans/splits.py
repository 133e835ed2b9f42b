"""Jobs that split and weight the training loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.ml.weights import with_balanced_weights
from loanflow.operators.folds import (
    with_holdout,
    with_positions_and_folds,
    with_stratified_folds,
)
from loanflow.operators.positions import assign_row_positions
from loanflow.plans.inputs import read_all_loans, read_training_loans

__all__ = [
    "stratified_holdout",
    "stratified_folds",
    "contiguous_folds",
    "class_weights",
    "training_slice",
]

QUICK_RUN_LOANS = 20_000


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of the training loans, stratified by repayment class.

    Many classes are rare, and simple random sampling could leave them out of either set. The split
    depends only on the seed and the loans.
    """
    return with_holdout(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the training loans to five folds, stratified by repayment class.

    Bagging fits one model per fold. The assignment depends only on the seed and the loans.
    """
    return with_stratified_folds(_read_labels(spark, data_dir))


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training loans, ordered by ID, into five contiguous folds for stacking.

    IDs increase over time, so each fold is roughly one period. Any remainder is distributed over
    the first folds.
    """
    return with_positions_and_folds(_read_labels(spark, data_dir).select("listing_id"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each training loan so that all repayment classes have the same total weight.

    Otherwise the few classes near the due date would dominate training. The weights have a mean
    of 1.
    """
    return with_balanced_weights(_read_labels(spark, data_dir))


def training_slice(
    spark: SparkSession, data_dir: str, training_loans: int = QUICK_RUN_LOANS
) -> DataFrame:
    """Select a subset for a quick run: the first ``training_loans`` by ID, plus all test loans.

    ``row_position`` is the row's index in the full dataset, with training loans before test loans.
    """
    loans = read_all_loans(spark, data_dir).selectExpr(
        "listing_id",
        "due_amt",
        "label",
        "IF(label IS NULL, 'test', 'train') AS loan_set",
    )
    indexed_loans, _ = assign_row_positions(loans, F.desc("loan_set"), "listing_id")
    return indexed_loans.filter(
        f"loan_set = 'test' OR row_position < {training_loans}"
    ).select("listing_id", "row_position", "loan_set", "due_amt", "label")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_training_loans(spark, data_dir).select("listing_id", "label")
