"""Check that every job with an exact expected result matches its reference SQL query."""

import pytest

from loanflow.plans import (
    audits,
    audits_sql,
    backtests,
    backtests_sql,
    cash,
    cash_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    splits,
    splits_sql,
)
from tests.support import assert_matches_sql, data_folder

SQL_BY_JOB = {
    features.loan_feature_table: features_sql.LOAN_FEATURE_TABLE,
    features.asof_feature_table: features_sql.ASOF_FEATURE_TABLE,
    features.feature_file_roundtrip: features_sql.FEATURE_FILE_ROUNDTRIP,
    features.labelled_loans: features_sql.LABELLED_LOANS,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.cohort_rate_features: features_sql.COHORT_RATE_FEATURES,
    features.prior_loan_features: features_sql.PRIOR_LOAN_FEATURES,
    features.prior_loan_pairs: features_sql.PRIOR_LOAN_PAIRS,
    features.prior_repayment_features: features_sql.PRIOR_REPAYMENT_FEATURES,
    features.prior_behavior_features: features_sql.PRIOR_BEHAVIOR_FEATURES,
    features.borrower_features: features_sql.BORROWER_FEATURES,
    features.asof_borrower_features: features_sql.ASOF_BORROWER_FEATURES,
    features.tag_features: features_sql.TAG_FEATURES,
    features.asof_tag_features: features_sql.ASOF_TAG_FEATURES,
    features.repayment_profile: features_sql.REPAYMENT_PROFILE,
    features.asof_repayment_profile: features_sql.ASOF_REPAYMENT_PROFILE,
    features.debt_burden_features: features_sql.DEBT_BURDEN_FEATURES,
    preparation.model_matrix: preparation_sql.MODEL_MATRIX,
    preparation.configured_model_matrix: preparation_sql.CONFIGURED_MODEL_MATRIX,
    preparation.saved_preparation_matrix: preparation_sql.SAVED_PREPARATION_MATRIX,
    preparation.scaled_features: preparation_sql.SCALED_FEATURES,
    preparation.one_hot_features: preparation_sql.ONE_HOT_FEATURES,
    preparation.tag_vocabulary: preparation_sql.TAG_VOCABULARY,
    preparation.loan_tag_counts: preparation_sql.LOAN_TAG_COUNTS,
    splits.contiguous_folds: splits_sql.CONTIGUOUS_FOLDS,
    splits.class_weights: splits_sql.CLASS_WEIGHTS,
    splits.training_slice: splits_sql.TRAINING_SLICE,
    cash.baseline_repayment_forecast: cash_sql.BASELINE_REPAYMENT_FORECAST,
    cash.repayment_calendar: cash_sql.REPAYMENT_CALENDAR,
    cash.daily_expected_cash: cash_sql.DAILY_EXPECTED_CASH,
    cash.portfolio_daily_forecast: cash_sql.PORTFOLIO_DAILY_FORECAST,
    cash.rate_class_probabilities: cash_sql.RATE_CLASS_PROBABILITIES,
    cash.overdue_rule_cash_flow: cash_sql.OVERDUE_RULE_CASH_FLOW,
    cash.blended_overdue_probabilities: cash_sql.BLENDED_OVERDUE_PROBABILITIES,
    cash.forecast_reconciliation: cash_sql.FORECAST_RECONCILIATION,
    backtests.daily_cash_backtest: backtests_sql.DAILY_CASH_BACKTEST,
    backtests.open_loan_reforecast: backtests_sql.OPEN_LOAN_REFORECAST,
    backtests.portfolio_daily_error: backtests_sql.PORTFOLIO_DAILY_ERROR,
    backtests.fold_probability_errors: backtests_sql.FOLD_PROBABILITY_ERRORS,
    backtests.out_of_fold_frequencies: backtests_sql.OUT_OF_FOLD_FREQUENCIES,
    backtests.overdue_calibration: backtests_sql.OVERDUE_CALIBRATION,
    backtests.walk_forward_backtest: backtests_sql.WALK_FORWARD_BACKTEST,
    backtests.overdue_rule_effect: backtests_sql.OVERDUE_RULE_EFFECT,
    audits.input_audit: audits_sql.INPUT_AUDIT,
    audits.template_audit: audits_sql.TEMPLATE_AUDIT,
    audits.leakage_audit: audits_sql.LEAKAGE_AUDIT,
    reports.repayment_timing_curve: reports_sql.REPAYMENT_TIMING_CURVE,
    reports.payday_effects: reports_sql.PAYDAY_EFFECTS,
    reports.overdue_rate_by_segment: reports_sql.OVERDUE_RATE_BY_SEGMENT,
    reports.tag_overdue_rates: reports_sql.TAG_OVERDUE_RATES,
    monitoring.train_test_drift: monitoring_sql.TRAIN_TEST_DRIFT,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_sample_tables(spark, job):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize(
    "job",
    [
        features.cohort_rate_features,
        features.repayment_profile,
        features.asof_repayment_profile,
        features.prior_loan_pairs,
        features.debt_burden_features,
        preparation.one_hot_features,
        splits.training_slice,
        cash.overdue_rule_cash_flow,
        cash.portfolio_daily_forecast,
        backtests.out_of_fold_frequencies,
        backtests.walk_forward_backtest,
    ],
)
def test_job_matches_sql_on_large_input_code_paths(spark, awkward_dir, as_if_huge, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)
