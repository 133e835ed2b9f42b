"""The feature table: one row of 59 columns per training and test loan."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from loanflow.features.behavior import (
    build_behavior_history_from_counts,
    aggregate_daily_behavior,
)
from loanflow.features.borrowers import (
    build_point_in_time_profile_history,
    build_earliest_profile_history,
)
from loanflow.features.cohorts import with_cohort_rate
from loanflow.features.listings import listing_history, with_listing_changes
from loanflow.features.loans import (
    union_train_test_loans,
    with_calendar,
    with_listing_terms,
)
from loanflow.features.repayments import (
    build_early_repayment_history,
    build_point_in_time_repayment_history,
    build_full_repayment_history,
)
from loanflow.features.tags import (
    build_current_tag_history,
    build_point_in_time_tag_history,
)
from loanflow.operators.timeline import History, attach_histories
from loanflow.session import run_concurrently
from loanflow.sources.schemas import FEATURE_TABLE
from loanflow.sources.tables import FeatureInputs


def build_features(inputs: FeatureInputs, point_in_time: bool = False) -> DataFrame:
    """Build the feature table.

    Prior listings, payments and events are always evaluated as of the origination date.
    ``point_in_time`` applies the same cutoff to the repayment profile, borrower profile and tags,
    which prevents target leakage.
    """
    loans, histories = run_concurrently(
        inputs.loan_train.sparkSession,
        [
            partial(priced_loans, inputs),
            partial(borrower_histories, inputs, point_in_time),
        ],
    )
    return with_history_features(loans, histories).selectExpr(*FEATURE_TABLE)


def priced_loans(inputs: FeatureInputs) -> DataFrame:
    """Return all loans with their label, listing terms and cohort rate."""
    loans = union_train_test_loans(inputs.loan_train, inputs.loan_test)
    return with_cohort_rate(with_listing_terms(loans, inputs.listing_info))


def borrower_histories(
    inputs: FeatureInputs,
    point_in_time: bool = False,
    daily_counts: DataFrame | None = None,
) -> list[History]:
    """Build the histories for all borrower features, which depend only on that borrower's rows.

    If provided, ``daily_counts`` is used instead of reading the behaviour log.
    """
    if daily_counts is None:
        daily_counts = aggregate_daily_behavior(inputs.user_behavior_logs)
    histories = [
        listing_history(inputs.listing_info),
        build_early_repayment_history(inputs.user_repay_logs),
        build_behavior_history_from_counts(daily_counts),
    ]
    if point_in_time:
        loans = union_train_test_loans(inputs.loan_train, inputs.loan_test)
        return histories + [
            build_point_in_time_profile_history(inputs.user_info),
            build_point_in_time_tag_history(inputs.user_taglist),
            build_point_in_time_repayment_history(inputs.user_repay_logs, loans),
        ]
    return histories + [
        build_earliest_profile_history(inputs.user_info),
        build_current_tag_history(inputs.user_taglist),
        build_full_repayment_history(inputs.user_repay_logs),
    ]


def with_history_features(loans: DataFrame, histories: Sequence[History]) -> DataFrame:
    """Add history, listing-change and calendar features to any subset of ``priced_loans``."""
    return with_calendar(with_listing_changes(attach_histories(loans, *histories)))
