"""Convert class probabilities to expected daily cash flow.

Class ``k`` maps to the date ``k`` days before a loan's due date, with an expected amount of
``due_amt`` times the class probability. Amounts for the overdue class or for dates that were not
requested are dropped rather than redistributed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.repayment import EARLIEST_CLASS, OVERDUE_CLASS
from loanflow.ml.shares import ClassShares


@dataclass(frozen=True)
class OverdueRule:
    """Forecast no repayment for high-risk loans and full repayment for low-risk loans.

    Both thresholds are multiples of the mean overdue probability per loan-day.
    """

    zero_above: float = 2.5
    raise_below: float = 0.4

    def with_branch(self, df: DataFrame, days_per_row: str = "1") -> DataFrame:
        """Add ``rule_branch``: ``zeroed``, ``raised`` or ``kept``."""
        overdue_prob = f"probs[{OVERDUE_CLASS}]"
        mean = F.expr(
            f"try_divide(sum({overdue_prob} * {days_per_row}), sum({days_per_row}))"
        )
        branch = f"""
            CASE WHEN {overdue_prob} > {self.zero_above}D * _mean THEN 'zeroed'
                 WHEN {overdue_prob} < {self.raise_below}D * _mean THEN 'raised'
                 ELSE 'kept' END"""
        return (
            df.withColumn("_mean", df.agg(mean).scalar())
            .withColumn("rule_branch", F.expr(branch))
            .drop("_mean")
        )


def explode_calendar_days(loans: DataFrame) -> DataFrame:
    """Explode each loan into one row per day from origination through the due date.

    Adds ``days_before_due`` and ``repay_date``. Loans due before origination produce no rows.
    """
    max_offset = "datediff(due_date, auditing_date)"
    return loans.selectExpr(
        "*",
        f"explode(IF({max_offset} >= 0, sequence(0, {max_offset}), NULL)) AS days_before_due",
    ).withColumn("repay_date", F.date_sub("due_date", "days_before_due"))


def join_template_days(loans: DataFrame, template: DataFrame) -> DataFrame:
    """Left join loans to distinct template dates; unmatched loans get one row with a null date."""
    # Repartition by the join key so that deduplication and the join share one shuffle.
    template = template.repartition("listing_id").distinct()
    # Force a sort-merge join: at under a byte per row on disk, millions of rows would be broadcast.
    loan_days = loans.join(template.hint("merge"), "listing_id", "left")
    return loan_days.withColumn("days_before_due", F.datediff("due_date", "repay_date"))


def with_expected_amount(
    loan_days: DataFrame, rule: OverdueRule | None = None
) -> DataFrame:
    """Set ``repay_amt`` to the expected repayment for each loan-day; null for a null date."""
    amount = "due_amt * probs[days_before_due]"
    if rule:
        loan_days = rule.with_branch(loan_days)
        amount = f"""CASE rule_branch WHEN 'zeroed' THEN 0D
                                      WHEN 'raised' THEN {amount} / (1 - probs[{OVERDUE_CLASS}])
                                      ELSE {amount} END"""
    expected = f"""CASE WHEN days_before_due BETWEEN 0 AND {EARLIEST_CLASS} THEN {amount}
                        WHEN days_before_due IS NOT NULL THEN 0D END"""
    return loan_days.withColumn("repay_amt", F.expr(expected))


def aggregate_daily_totals(
    scored_loans: DataFrame, by: Sequence[str] = (), loans: str = "1"
) -> DataFrame:
    """Aggregate the open loan count (``loans``) and ``expected_amt`` per ``repay_date``.

    For pre-aggregated input, pass ``loans`` as a SQL expression for the number of loans per row.
    """
    return (
        with_expected_amount(explode_calendar_days(scored_loans))
        .groupBy(*by, "repay_date")
        .agg(F.expr(f"sum({loans}) AS loans"), F.expr("sum(repay_amt) AS expected_amt"))
    )


def aggregate_daily_totals_by_shares(
    loans: DataFrame, model: ClassShares, by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily totals for a share model, pre-aggregating loans by dates and model key."""
    group_keys = [*by, "auditing_date", "due_date", model.key]
    loan_groups = loans.groupBy(*group_keys).agg(
        F.expr("count(*) AS size"), F.expr("sum(due_amt) AS due_amt")
    )
    return aggregate_daily_totals(
        model.predict(loan_groups, spread_by=group_keys), by, loans="size"
    )


def with_covered_classes(loans: DataFrame, template: DataFrame) -> DataFrame:
    """Add ``covered``, a bitmask of the classes (0 to 31) whose dates appear in the template."""
    bit = f"IF(days_before_due BETWEEN 0 AND {EARLIEST_CLASS}, shiftleft(1L, days_before_due), 0L)"
    loan_days = join_template_days(loans, template)
    return loan_days.groupBy(*loans.columns).agg(F.expr(f"bit_or({bit}) AS covered"))


def reconcile(scored_loans: DataFrame) -> DataFrame:
    """Split ``due_amt`` into forecast, dropped (no template date) and overdue amounts."""

    def build_amount_expr(covered: int) -> str:
        probs = f"filter(probs, (p, k) -> k < {OVERDUE_CLASS} AND getbit(covered, k) = {covered})"
        return f"due_amt * aggregate({probs}, 0D, (total, p) -> total + p)"

    return scored_loans.selectExpr(
        "listing_id",
        "due_amt",
        "bit_count(covered) AS covered_days",
        f"{build_amount_expr(covered=1)} AS forecast_amt",
        f"{build_amount_expr(covered=0)} AS dropped_amt",
        f"due_amt * probs[{OVERDUE_CLASS}] AS overdue_amt",
    )
