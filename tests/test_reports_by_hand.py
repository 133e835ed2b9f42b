"""Tests for audits, reports and backtests on a loan book small enough to verify by hand."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from loanflow.plans import (
    audits,
    backtests,
    cash,
    features,
    monitoring,
    reports,
    splits,
)
from tests.support import collect_by_key, write_tables


def day(month: int, day_of_month: int) -> date:
    return date(2018, month, day_of_month)


# Every loan is due after two days. The training labels are 0, 2, 32 in January and 0, 32 in March.
LOAN_TABLES = {
    "loan_train": [
        (1, 1, day(1, 1), day(1, 3), 100.0, "2018-01-03", "100"),
        (2, 2, day(1, 1), day(1, 3), 200.0, "2018-01-01", "200"),
        (3, 3, day(1, 1), day(1, 3), 300.0, r"\N", r"\N"),
        (4, 1, day(3, 1), day(3, 3), 400.0, "2018-03-03", "400"),
        (5, 3, day(3, 1), day(3, 3), 500.0, "2018-03-09", "500"),
    ],
    "loan_test": [(6, 1, day(3, 30), day(4, 1), 1000.0)],
    "listing_info": [
        (1, 1, day(1, 1), 3, 7.0, 300.0),
        (2, 2, day(1, 1), 3, 7.0, 600.0),
        (3, 3, day(1, 1), 3, 9.0, 900.0),
        (4, 1, day(3, 1), 2, 7.0, 800.0),
        (5, 3, day(3, 1), 3, 9.0, None),
    ],
    "user_repay_logs": [
        (1, 1, 1, day(2, 1), 100.0, day(1, 3), 100.0),
        (1, 1, 1, day(2, 1), 100.0, day(1, 3), 100.0),
        (1, 1, 2, day(3, 1), 100.0, day(3, 1), 100.0),
    ],
    "user_behavior_logs": [(1, datetime(2018, 1, 2, 12), 1)] * 3,
    "user_info": [
        (1, None, "女", 30, "p", "p", "c", date(2017, 1, 1)),
        (3, None, "男", 40, "p", "q", "c", day(2, 1)),
    ],
    "user_taglist": [
        (1, "safe|all", date(2017, 12, 1)),
        (3, "risky|all|risky", date(2017, 12, 1)),
        (2, "old", date(2017, 12, 1)),
        (2, "new", day(6, 1)),
        (2, "newer", day(6, 1)),
    ],
    "forecast_template": [
        (6, day(3, 29)),
        (6, day(4, 1)),
        (6, day(4, 2)),
        (7, day(4, 1)),
    ],
}


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("book"), LOAN_TABLES)


def collect_as_dict(df) -> dict:
    return collect_by_key(df, *df.columns)


def test_input_audit(spark, book):
    assert collect_as_dict(audits.input_audit(spark, book)) == {
        "no_listing": (6, 1),
        "no_profile": (6, 1),
        "no_tags": (6, 0),
        "paid_late": (5, 1),
        "paid_before_loan": (5, 0),
        "incomplete_listing": (5, 1),
        "repeated_instalment": (3, 1),
        "repeated_event": (3, 2),
        "profile_conflict": (2, 0),
        "tag_conflict": (5, 2),
    }


def test_template_audit(spark, book):
    assert sorted(audits.template_audit(spark, book).collect()) == [
        (6, day(3, 29), "before_loan"),
        (6, day(3, 30), "missing_day"),
        (6, day(3, 31), "missing_day"),
        (6, day(4, 2), "after_due"),
        (7, day(4, 1), "unknown_loan"),
    ]


def test_leakage_audit(spark, book):
    assert sorted(audits.leakage_audit(spark, book).collect()) == [
        ("test", day(3, 1), 1, 0, 0, 0, 0),
        ("train", day(1, 1), 3, 1, 1, 1, 1),
        ("train", day(3, 1), 2, 0, 0, 0, 0),
    ]


def test_repayment_timing_curve(spark, book):
    curve = collect_as_dict(
        reports.repayment_timing_curve(spark, book).drop("day_term")
    )
    assert curve[0] == approx((2, 500, 2 / 5, 1 / 3, 3 / 5))
    assert curve[1] == approx((0, 0, 0, 0, 1 / 5))
    assert curve[32] == approx((2, 800, 2 / 5, 8 / 15, None))


def test_payday_effects(spark, book):
    effects = reports.payday_effects(spark, book).filter("calendar = 'day_of_week'")
    by_weekday = collect_as_dict(effects.drop("calendar"))
    # January's three loans originated on a Monday, and March's two were due on a Saturday.
    assert by_weekday[0] == approx((3 / 5, 1, 5 / 3))
    assert by_weekday[5] == approx((4 / 5, 1, 5 / 4))


def test_overdue_rate_by_segment(spark, book):
    rates = reports.overdue_rate_by_segment(spark, book).filter(
        "column_name = 'gender'"
    )
    assert collect_as_dict(rates.drop("column_name")) == {
        "女": (2, 0, 0, 0),
        "男": (2, 2, 1, None),
        None: (1, 0, 0, 2),
    }


def test_tag_overdue_rates(spark, book):
    assert collect_as_dict(reports.tag_overdue_rates(spark, book, min_loans=2)) == {
        "all": (4, 2, 0.5, 1.25),
        "safe": (2, 0, 0, 0),
        "risky": (2, 2, 1, 2.5),
    }


def test_train_test_drift(spark, book):
    drift = collect_as_dict(monitoring.train_test_drift(spark, book))
    stddev = math.sqrt(25_000)
    assert drift["due_amt"] == approx((0, 0, 300, 1000, stddev, None, 700 / stddev))
    assert drift["principal"][:3] == approx((1 / 5, 1, 650))


def test_walk_forward_backtest(spark, book):
    """In January, the loans at 7% have labels 0 and 2, and the loan at 9% is overdue."""
    expected = (3, 2, math.log(2) / 2, 200 / math.sqrt(2), 0.5, 0.5)
    assert collect_as_dict(backtests.walk_forward_backtest(spark, book)) == {
        day(3, 1): approx(expected)
    }


def test_overdue_calibration(spark, book):
    assert collect_as_dict(backtests.overdue_calibration(spark, book, bands=4)) == {
        0: (0, 3, 700, 0, 0),
        3: (0.75, 2, 800, 1, 1),
    }


def test_open_loan_reforecast(spark, book):
    forecast_df = backtests.open_loan_reforecast(spark, book).filter(
        "cash_date = '2018-01-03'"
    )
    # From the start of day two, loan 2 is already repaid and class 2 is no longer possible.
    assert collect_as_dict(forecast_df.drop("cash_date")) == {
        day(1, 1): approx((3, 600 * 2 / 5, 100)),
        day(1, 2): approx((2, 400 * 2 / 4, 100)),
        day(1, 3): approx((2, 400 * 2 / 4, 100)),
    }


def test_debt_burden_features(spark, book):
    assert collect_as_dict(features.debt_burden_features(spark, book)) == {
        1: (0, 0, 0, 0, 0),
        2: (0, 0, 0, 0, 0),
        3: (0, 0, 0, 0, 0),
        4: (1, 200, 0, 1, 100),
        5: (1, 900, 1, 1, 300),
        6: (2, 900, 0, 2, 500),
    }


def test_forecast_reconciliation(spark, book):
    """The template includes the dates for classes 0 and 3 but not the date for class 2."""
    assert collect_as_dict(cash.forecast_reconciliation(spark, book)) == {
        6: approx((1000, 2, 400, 200, 400))
    }


def test_calendar_features(spark, book):
    assert collect_as_dict(features.calendar_features(spark, book))[6] == (
        2018,
        4,
        1,
        6,
        2018,
        3,
        30,
        4,
    )


def test_training_slice_limits_only_training_loans(spark, book):
    sliced_df = splits.training_slice(spark, book, training_loans=2)
    assert collect_by_key(sliced_df, "listing_id", "row_position") == {1: 0, 2: 1, 6: 5}
