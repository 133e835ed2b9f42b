"""Backtests of the class share models on the training loans, whose outcomes are known."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.forecasting.cashflow import OverdueRule, aggregate_daily_totals_by_shares
from loanflow.forecasting.portfolios import held_loans, portfolio_errors
from loanflow.forecasting.reforecast import build_daily_reforecast
from loanflow.functions.probabilities import error_metric_aggs
from loanflow.functions.repayment import OVERDUE_CLASS
from loanflow.ml.shares import ClassShares
from loanflow.operators.folds import with_positions_and_folds
from loanflow.plans.inputs import read_test_loans, read_training_loans, with_terms
from loanflow.sources.storage import checkpoint_dataframe
from loanflow.sources.tables import read_table

__all__ = [
    "daily_cash_backtest",
    "open_loan_reforecast",
    "portfolio_daily_error",
    "fold_probability_errors",
    "out_of_fold_frequencies",
    "overdue_calibration",
    "walk_forward_backtest",
    "overdue_rule_effect",
]


def daily_cash_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's expected daily cash flow with actual on-time and late repayments.

    Errors that recur on certain dates indicate effects that the classes do not capture.
    """
    loans = read_training_loans(spark, data_dir)
    expected_df = aggregate_daily_totals_by_shares(
        loans, ClassShares.fit(loans, "day_term")
    )
    actual_df = loans.filter("repay_date IS NOT NULL").selectExpr(
        "repay_date",
        f"IF(label < {OVERDUE_CLASS}, repay_amt, 0D) AS on_time_amt",
        f"IF(label = {OVERDUE_CLASS}, repay_amt, 0D) AS late_amt",
    )
    amount_cols = ("expected_amt", "on_time_amt", "late_amt")
    return (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(F.col("repay_date").alias("cash_date"))
        .agg(*(F.expr(f"coalesce(sum({c}), 0D) AS {c}") for c in amount_cols))
    )


def open_loan_reforecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the baseline forecast, updating it at the start of each day for outstanding loans.

    Each as-of date's forecast for every remaining day is paired with the actual cash received,
    which shows how accuracy improves as the forecast horizon shrinks.
    """
    loans = read_training_loans(spark, data_dir)
    return build_daily_reforecast(loans, ClassShares.fit(loans, "day_term"))


def portfolio_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's daily repayment RMSE per portfolio and its mean across portfolios.

    Lenders care about portfolio cash flow rather than individual loans, so this is the evaluation
    metric for forecasts. Late payments do not count as received.
    """
    loans = read_training_loans(spark, data_dir)
    portfolio_loans = held_loans(read_table(spark, data_dir, "portfolio_loans"), loans)
    expected_df = aggregate_daily_totals_by_shares(
        portfolio_loans, ClassShares.fit(loans, "day_term"), ["portfolio_id"]
    )
    errors = checkpoint_dataframe(portfolio_errors(expected_df, portfolio_loans))
    return errors.withColumn("mean_rmse", errors.agg(F.avg("rmse")).scalar())


def fold_probability_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate class shares by rate on five contiguous folds, with log loss and amount error.

    The shares are not smoothed, so log loss reveals rates with too few loans.
    """
    loans = _read_loans_with_folds(spark, data_dir)
    model = ClassShares.fit_without_each_fold(loans, "rate")
    return model.predict(loans).groupBy("fold").agg(*error_metric_aggs())


def out_of_fold_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold class shares by rate as a cheap base model for stacking.

    Training loans use the shares of the other four folds to avoid label leakage. Test loans use the
    mean of all five fits.
    """
    loans = _read_loans_with_folds(spark, data_dir)
    model = ClassShares.fit_without_each_fold(loans, "rate")
    test_predictions = model.predict_by_all_folds(
        with_terms(read_test_loans(spark, data_dir), data_dir)
    )
    return (
        model.predict(loans)
        .unionByName(test_predictions, allowMissingColumns=True)
        .selectExpr("listing_id", "fold", "posexplode(probs) AS (class_id, prob)")
        .select("listing_id", "class_id", "fold", "prob")
    )


def overdue_calibration(
    spark: SparkSession, data_dir: str, bands: int = 16
) -> DataFrame:
    """Compare predicted and actual overdue rates per band, using out-of-fold class shares by rate.

    The overdue rule acts on the lowest and highest probabilities, so those must be well calibrated.
    Each equal-width probability band is identified by its lower bound, ``band_start``.
    """
    loans = _read_loans_with_folds(spark, data_dir)
    band_expr = f"int(least(floor(probs[{OVERDUE_CLASS}] * {bands}), {bands - 1}))"
    return (
        ClassShares.fit_without_each_fold(loans, "rate")
        .predict(loans)
        .groupBy(
            F.expr(f"{band_expr} AS band"),
            F.expr(f"{band_expr} / {bands} AS band_start"),
        )
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("sum(due_amt) AS due_total"),
            *_overdue_rate_aggregates(),
        )
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate class shares by rate for each month, fitting only on previously known outcomes.

    Unlike cross-validation, this never trains on future data. ``known_loans`` counts the loans due
    before the start of the month; months with none are omitted.
    """
    loans = _read_training_loans_with_terms(spark, data_dir).withColumn(
        "auditing_month", F.trunc("auditing_date", "month")
    )
    return (
        ClassShares.fit_before_each_month(loans, "rate")
        .predict(loans)
        .filter("fitted_loans > 0")
        .groupBy("auditing_month", F.col("fitted_loans").alias("known_loans"))
        .agg(*error_metric_aggs(), *_overdue_rate_aggregates())
    )


def overdue_rule_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected cash with and without the overdue rule to actual cash, per rule branch.

    The rule improves a branch if its ``ruled_amt`` is closer to ``actual_amt`` than its unadjusted
    ``plain_amt`` is.
    """
    loans = _read_training_loans_with_terms(spark, data_dir)
    predictions = ClassShares.fit(loans, "rate").predict(loans)
    adjusted_amount = "CASE rule_branch WHEN 'zeroed' THEN 0D WHEN 'raised' THEN due_total ELSE plain_amt END"
    return (
        OverdueRule()
        .with_branch(predictions, days_per_row="greatest(day_term + 1, 0)")
        .groupBy("rule_branch")
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("sum(due_amt) AS due_total"),
            F.expr(f"sum(due_amt * (1 - probs[{OVERDUE_CLASS}])) AS plain_amt"),
            F.expr(f"sum(IF(label < {OVERDUE_CLASS}, repay_amt, 0D)) AS actual_amt"),
        )
        .selectExpr(
            "rule_branch",
            "loans",
            "due_total",
            "plain_amt",
            f"{adjusted_amount} AS ruled_amt",
            "actual_amt",
        )
    )


def _read_training_loans_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_terms(read_training_loans(spark, data_dir), data_dir)


def _read_loans_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = _read_training_loans_with_terms(spark, data_dir).select(
        "listing_id", "due_amt", "rate", "label"
    )
    return with_positions_and_folds(loans)


def _overdue_rate_aggregates() -> list[Column]:
    return [
        F.expr(f"avg(probs[{OVERDUE_CLASS}]) AS expected_overdue"),
        F.expr(f"avg(int(label = {OVERDUE_CLASS})) AS actual_overdue"),
    ]
