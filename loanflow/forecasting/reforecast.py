"""Reforecast cash flow for loans that are still unpaid at the start of each day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.repayment import EARLIEST_CLASS, OVERDUE_CLASS
from loanflow.ml.shares import ClassShares

_AS_OF_KEYS = ("as_of_date", "due_date", "day_term")


def build_daily_reforecast(loans: DataFrame, model: ClassShares) -> DataFrame:
    """Compute open loans and expected and actual amounts per ``as_of_date`` and ``cash_date``.

    An open loan cannot be repaid on a past date, so its class shares by ``day_term`` are
    renormalized over the remaining classes. Loans with the same dates are aggregated before
    exploding, so the exploded row count is bounded by the date range rather than the loan count.
    """
    loan_groups = (
        loans.withColumn("last_open", F.least("due_date", "repay_date"))
        .filter("auditing_date <= last_open")
        .groupBy("auditing_date", "due_date", "day_term", "last_open")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("sum(due_amt) AS due_amt"),
            F.expr("sum(IF(repay_date = last_open, repay_amt, 0D)) AS paid"),
        )
    )
    daily_snapshots = (
        loan_groups.withColumn(
            "as_of_date", F.expr("explode(sequence(auditing_date, last_open))")
        )
        .groupBy(*_AS_OF_KEYS)
        .agg(
            F.expr("sum(loans) AS loans"),
            F.expr("sum(due_amt) AS due_amt"),
            F.expr(
                "map_from_entries(collect_list(struct(last_open, paid))) AS paid_on"
            ),
        )
    )
    remaining_probs = (
        f"slice(probs, 1, least(datediff(due_date, as_of_date), {EARLIEST_CLASS}) + 1)"
    )
    conditional_prob = f"IF(early <= {EARLIEST_CLASS}, probs[early] / remaining, 0D)"
    return (
        model.predict(daily_snapshots, spread_by=_AS_OF_KEYS)
        .selectExpr(
            "*",
            f"aggregate({remaining_probs}, probs[{OVERDUE_CLASS}], (a, b) -> a + b) AS remaining",
        )
        .selectExpr("*", "explode(sequence(as_of_date, due_date)) AS cash_date")
        .selectExpr("*", "datediff(due_date, cash_date) AS early")
        .groupBy("as_of_date", "cash_date")
        .agg(
            F.expr("sum(loans) AS loans"),
            F.expr(f"sum(due_amt * {conditional_prob}) AS expected_amt"),
            F.expr("coalesce(sum(paid_on[cash_date]), 0D) AS actual_amt"),
        )
    )
