"""Per-class training weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.functions.repayment import CLASS_COUNT


def count_loans_per_class(loans: DataFrame) -> list[int]:
    """Return the number of loans in each of the 33 classes."""
    counts_by_label = dict(loans.groupBy("label").count().collect())
    return [counts_by_label.get(label, 0) for label in range(CLASS_COUNT)]


def compute_balanced_weights(class_counts: Sequence[int]) -> list[float]:
    """Compute weights that average 1 per loan and give each non-empty class the same total."""
    num_classes = sum(count > 0 for count in class_counts)
    return [
        sum(class_counts) / (num_classes * count) if count else 0.0
        for count in class_counts
    ]


def with_class_weights(loans: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add each loan's class ``weight``, which is null for unlabeled loans."""
    return loans.withColumn("weight", F.get(array_literal(weights, "double"), "label"))


def with_balanced_weights(loans: DataFrame) -> DataFrame:
    """Add ``class_size`` and a ``weight`` that balances the classes in ``loans``."""
    class_counts = count_loans_per_class(loans)
    counted_df = loans.withColumn(
        "class_size", F.get(array_literal(class_counts, "bigint"), "label")
    )
    return with_class_weights(counted_df, compute_balanced_weights(class_counts))
