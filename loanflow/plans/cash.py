"""Cash flow forecasts for the test loans from empirical class shares, with no model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.features.repayments import build_delinquency_history
from loanflow.forecasting import cashflow
from loanflow.forecasting.portfolios import held_loans
from loanflow.functions.probabilities import blend_overdue, probability_columns
from loanflow.functions.repayment import OVERDUE_CLASS
from loanflow.ml.shares import ClassShares
from loanflow.operators.timeline import attach_histories
from loanflow.plans.inputs import (
    resolve_output_folder,
    read_test_loans,
    read_training_loans,
    with_terms,
)
from loanflow.sources.csv_files import write_forecast, write_template
from loanflow.sources.tables import read_table

__all__ = [
    "baseline_repayment_forecast",
    "repayment_calendar",
    "daily_expected_cash",
    "portfolio_daily_forecast",
    "rate_class_probabilities",
    "overdue_rule_cash_flow",
    "blended_overdue_probabilities",
    "forecast_reconciliation",
]


def baseline_repayment_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "baseline",
) -> DataFrame:
    """Forecast repayments from class shares by ``day_term`` and write ``<name>_sub.csv``.

    This is the baseline that models are evaluated against.
    """
    template = read_table(spark, data_dir, "forecast_template")
    loan_days = cashflow.join_template_days(read_test_loans(spark, data_dir), template)
    forecast = cashflow.with_expected_amount(
        fit_shares_by_day_term(spark, data_dir).predict(loan_days)
    )
    return write_forecast(forecast, resolve_output_folder(spark, output_dir), name)


def repayment_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each test loan into its possible repayment dates and write them as a template.

    Use this when no template is provided. ``days_before_due`` is each date's repayment class.
    """
    loan_days = cashflow.explode_calendar_days(read_test_loans(spark, data_dir))
    write_template(loan_days, resolve_output_folder(spark, output_dir))
    return loan_days.select("listing_id", "repay_date", "days_before_due")


def daily_expected_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and cumulative expected cash flow from first instalments.

    This is the baseline forecast summed over all test loans, for liquidity planning. ``loans``
    counts the loans that are between origination and due date on each day.
    """
    daily_totals = cashflow.aggregate_daily_totals_by_shares(
        read_test_loans(spark, data_dir), fit_shares_by_day_term(spark, data_dir)
    )
    # The unpartitioned window is safe: there is one row per day, regardless of the loan count.
    return daily_totals.selectExpr(
        "*", "sum(expected_amt) OVER (ORDER BY repay_date) AS cumulative_amt"
    )


def portfolio_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each portfolio's daily cash. A loan counts fully in every portfolio holding it."""
    holdings = held_loans(
        read_table(spark, data_dir, "portfolio_loans"), read_test_loans(spark, data_dir)
    )
    model = fit_shares_by_day_term(spark, data_dir)
    return cashflow.aggregate_daily_totals_by_shares(
        holdings, model, by=["portfolio_id"]
    )


def rate_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 33 class probability columns per test loan, from training loans with the same rate.

    The interest rate reflects the lender's own risk assessment. Loans with a null or unseen rate
    fall back to the class shares of all training loans.
    """
    predictions = fit_shares_by_rate(spark, data_dir).predict(
        _read_test_loans_with_rate(spark, data_dir)
    )
    return predictions.select(
        "listing_id", "auditing_date", "due_date", "due_amt", *probability_columns()
    )


def overdue_rule_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from class shares by rate, zeroing high-risk loans and scaling up low-risk ones.

    ``rule_branch`` is ``zeroed`` above 2.5 times the mean overdue probability of all rows,
    ``raised`` below 0.4 times that mean, and ``kept`` otherwise. A ``raised`` loan is treated as
    having zero overdue probability.
    """
    template = read_table(spark, data_dir, "forecast_template")
    loan_days = cashflow.join_template_days(
        _read_test_loans_with_rate(spark, data_dir), template
    )
    forecast = cashflow.with_expected_amount(
        fit_shares_by_rate(spark, data_dir).predict(loan_days), cashflow.OverdueRule()
    )
    return forecast.select("listing_id", "repay_date", "repay_amt", "rule_branch")


def blended_overdue_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend class shares by rate with the borrower's first-instalment delinquency rate.

    The delinquency rate is smoothed with one pseudo-observation at the overall overdue share, so
    new borrowers default to the average.
    """
    history = build_delinquency_history(read_table(spark, data_dir, "user_repay_logs"))
    loans = attach_histories(_read_test_loans_with_rate(spark, data_dir), history)
    delinquency_rate = F.expr(
        f"(late_instalments + overall_probs[{OVERDUE_CLASS}]) / (due_instalments + 1)"
    )
    return (
        fit_shares_by_rate(spark, data_dir)
        .predict(loans)
        .withColumn("record", delinquency_rate)
        .withColumn("probs", blend_overdue("probs", "record"))
        .selectExpr("listing_id", "posexplode(probs) AS (class_id, prob)")
    )


def forecast_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each test loan's ``due_amt`` into forecast, dropped and overdue amounts.

    Dropped amounts fall on dates missing from the template. The three parts sum to ``due_amt``,
    which explains why a forecast totals less than the amount owed. Uses class shares by rate.
    """
    template = read_table(spark, data_dir, "forecast_template")
    loans = cashflow.with_covered_classes(
        _read_test_loans_with_rate(spark, data_dir), template
    )
    return cashflow.reconcile(fit_shares_by_rate(spark, data_dir).predict(loans))


def fit_shares_by_day_term(spark: SparkSession, data_dir: str) -> ClassShares:
    return ClassShares.fit(read_training_loans(spark, data_dir), "day_term")


def fit_shares_by_rate(spark: SparkSession, data_dir: str) -> ClassShares:
    return ClassShares.fit(
        with_terms(read_training_loans(spark, data_dir), data_dir), "rate"
    )


def _read_test_loans_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_terms(read_test_loans(spark, data_dir), data_dir).drop(
        "term", "principal"
    )
