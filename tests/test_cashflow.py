"""Tests for probabilities, daily cash flow and portfolio errors against hand-computed values."""

from datetime import date
from math import log, sqrt

import pytest
from pytest import approx

from loanflow.forecasting import cashflow
from loanflow.functions.probabilities import amount_error, blend_overdue, log_loss
from loanflow.session import create_small_dataframe
from tests.support import collect_by_key, table

DUE_DATE = date(2019, 3, 1)


def make_scored_loans(spark, *overdue_probs: float):
    """Create one two-day loan of 100 for each overdue probability.

    The repayment probability is 0.24 on the due date, with the remainder on the day before.
    """
    rows = [
        (n, date(2019, 2, 28), DUE_DATE, 100.0, [0.24, 0.76 - p, *[0.0] * 30, p])
        for n, p in enumerate(overdue_probs)
    ]
    loan_schema = "listing_id long, auditing_date date, due_date date, due_amt double"
    return create_small_dataframe(spark, rows, f"{loan_schema}, probs array<double>")


def test_overdue_rule_zeroes_high_risk_and_scales_up_low_risk_amounts(spark):
    template = table(spark, "forecast_template", [(n, DUE_DATE) for n in range(4)])
    loan_days = cashflow.join_template_days(
        make_scored_loans(spark, 0.04, 0.1, 0.1, 0.56), template
    )
    forecast = cashflow.with_expected_amount(loan_days, cashflow.OverdueRule())
    assert collect_by_key(forecast, "listing_id", "rule_branch", "repay_amt") == {
        0: ("raised", approx(25)),
        1: ("kept", 24),
        2: ("kept", 24),
        3: ("zeroed", 0),
    }


def test_out_of_range_dates_get_zero_amount_and_unmatched_loans_are_preserved(spark):
    dates = [date(2019, 3, 2), DUE_DATE, DUE_DATE, date(2019, 1, 28)]
    template = table(
        spark, "forecast_template", [(0, day) for day in dates] + [(9, DUE_DATE)]
    )
    loan_days = cashflow.join_template_days(
        make_scored_loans(spark, 0.5, 0.5), template
    )
    forecast = cashflow.with_expected_amount(loan_days)
    assert forecast.count() == 4
    assert collect_by_key(forecast, "repay_date", "repay_amt") == {
        dates[0]: 0,
        DUE_DATE: 24,
        dates[3]: 0,
        None: None,
    }


def test_amount_error_and_log_loss(spark):
    rows = [(100.0, 0, [0.7, 0.3]), (200.0, 1, [0.2, 0.8]), (0.0, 1, [1.0, 0.0])]
    loans = create_small_dataframe(
        spark, rows, "due_amt double, label int, probs array<double>"
    )
    assert tuple(loans.agg(amount_error(), log_loss()).first()) == approx(
        (sqrt((30**2 + 40**2) / 3), -log(0.7 * 0.8 * 1e-15) / 3)
    )


def test_blend_preserves_proportions_and_skips_loans_certain_to_be_overdue(spark):
    rows = [(0, [0.6, 0.2, *[0.0] * 30, 0.2], 0.6), (1, [*[0.0] * 32, 1.0], 0.0)]
    loans = create_small_dataframe(spark, rows, "id int, probs array<double>, q double")
    blended = collect_by_key(
        loans.withColumn("probs", blend_overdue("probs", "q", 0.75)), "id", "probs"
    )
    assert blended == {0: approx([0.375, 0.125, *[0] * 30, 0.5]), 1: rows[1][1]}
    with pytest.raises(ValueError, match="blend weight"):
        blend_overdue("probs", "q", 1.5)


def test_template_is_not_broadcast_even_when_small_on_disk(spark, tmp_path):
    day_offsets = spark.range(64).selectExpr(
        "id DIV 32 AS listing_id", "int(id % 32) AS early"
    )
    template = day_offsets.selectExpr(
        "listing_id", f"date_sub('{DUE_DATE}', early) AS repay_date"
    )
    template.write.parquet(path := str(tmp_path / "template"))
    joined = cashflow.join_template_days(
        make_scored_loans(spark, 0.1, 0.2, 0.3), spark.read.parquet(path)
    )
    assert len(joined.collect()) == 65
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
