"""Column expressions over ``probs``, an array with one probability per repayment class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanflow.functions.repayment import CLASS_COUNT, OVERDUE_CLASS

PROBABILITY_FLOOR = 1e-15


def probability_columns(probs: str = "probs") -> list[Column]:
    """Expand the probability array into columns ``prob_0`` to ``prob_32``."""
    return [F.expr(f"{probs}[{k}] AS prob_{k}") for k in range(CLASS_COUNT)]


def blend_overdue(probs: str, estimate: str, weight: float = 0.5) -> Column:
    """Blend the overdue probability with a second estimate, giving that estimate ``weight``.

    The other classes are rescaled proportionally so that the array still sums to 1. If they all
    have zero probability, they cannot be rescaled and the array is returned unchanged.
    """
    if not 0 <= weight <= 1:
        raise ValueError(f"The blend weight must lie between 0 and 1, not {weight}")
    overdue = f"{probs}[{OVERDUE_CLASS}]"
    blended = f"({weight}D * {estimate} + (1 - {weight}D) * {overdue})"
    return F.expr(f"""
        IF({overdue} >= 1, {probs}, transform(
            {probs}, (p, k) -> IF(k = {OVERDUE_CLASS}, {blended}, p * (1 - {blended}) / (1 - {overdue}))
        ))""")


def log_loss(true_probability: str = "probs[label]") -> Column:
    """Return the log loss aggregate: the mean of ``-ln`` of the true-class probability."""
    return F.expr(f"avg(-ln(greatest({true_probability}, {PROBABILITY_FLOOR})))")


def amount_error(
    true_probability: str = "probs[label]", amount: str = "due_amt"
) -> Column:
    """Return the root mean square aggregate of the amount not allocated to the true class."""
    return F.expr(f"sqrt(avg(pow({amount} * (1 - {true_probability}), 2)))")


def error_metric_aggs() -> list[Column]:
    """Return the aggregates ``loans`` (row count), ``log_loss`` and ``amount_error``."""
    return [
        F.count("*").alias("loans"),
        log_loss().alias("log_loss"),
        amount_error().alias("amount_error"),
    ]
