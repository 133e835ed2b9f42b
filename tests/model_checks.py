"""Shared assertions for model probabilities and forecasts."""

import numpy as np
import pandas as pd
from pytest import approx

from loanflow.plans.cash_sql import (
    BASELINE_REPAYMENT_FORECAST,
    TEST_LOANS_WITH_RATE,
    TRAINING_LOANS_WITH_RATE,
)
from tests.support import run_sql


def read_training_outcomes(data_dir: str) -> pd.DataFrame:
    return run_sql(TRAINING_LOANS_WITH_RATE, data_dir).to_pandas()


def probabilities(column: pd.Series) -> np.ndarray:
    """Assert that each row is a distribution over 33 classes and return the rows as a matrix."""
    probs = np.stack(column)
    assert probs.shape[1] == 33 and (probs >= 0).all()
    assert probs.sum(axis=1) == approx(1)
    return probs


def assert_plausible_forecast(forecast: pd.DataFrame, data_dir: str) -> None:
    """Assert that dates match the template and repaid shares are plausible and lower at high rates."""
    baseline = run_sql(BASELINE_REPAYMENT_FORECAST, data_dir).to_pandas()
    joined = forecast.merge(baseline, on=["listing_id", "repay_date"], validate="1:1")
    assert len(joined) == len(forecast) == len(baseline)
    assert (forecast.repay_amt.isna() == forecast.repay_date.isna()).all()
    assert forecast.repay_amt.min() >= 0

    loans = run_sql(TEST_LOANS_WITH_RATE, data_dir).to_pandas().set_index("listing_id")
    loans["paid"] = forecast.groupby("listing_id").repay_amt.sum() / loans.due_amt
    assert loans.paid.max() <= 1 + 1e-9
    assert loans.paid.mean() == approx(
        (read_training_outcomes(data_dir).label < 32).mean(), abs=0.1
    )
    paid_by_rate = loans.paid.groupby(loans.rate > loans.rate.median()).mean()
    assert paid_by_rate[True] < paid_by_rate[False] - 0.02
