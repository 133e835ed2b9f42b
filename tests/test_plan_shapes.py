"""Check physical plans for scalability problems that small inputs would not expose."""

import re

import pytest

from loanflow.features.table import build_features
from loanflow.plans import (
    audits,
    backtests,
    cash,
    features,
    monitoring,
    reports,
    splits,
)
from loanflow.sources.tables import FeatureInputs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        features.asof_repayment_profile,
        features.prior_loan_pairs,
        features.cohort_rate_features,
        splits.stratified_folds,
        cash.overdue_rule_cash_flow,
        cash.portfolio_daily_forecast,
        backtests.walk_forward_backtest,
        audits.leakage_audit,
        reports.tag_overdue_rates,
        monitoring.approx_active_borrowers,
    ],
)
def test_large_input_plans_avoid_broadcasts_and_global_windows(
    spark, awkward_dir, as_if_huge, job
):
    plan = physical_plan(job(spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|EvalPython|InPandas|InArrow", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_histories_share_one_sort_and_use_pruned_scans(spark, awkward_dir):
    plan = physical_plan(build_features(FeatureInputs.read(spark, awkward_dir)))
    assert len(re.findall(r"Window .*\n.*Sort ", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[[^\]]*behavior_time", plan)) == 1
    for scan in re.findall(r"FileScan parquet \[[^\]]*order_id.*", plan):
        assert "EqualTo(order_id,1)" in scan and "repay_amt" not in scan
