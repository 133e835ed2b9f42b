"""Feature engineering jobs for the full feature table and for each feature group."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.features import behavior, borrowers, listings, repayments, tags
from loanflow.features.cohorts import with_cohort_rate
from loanflow.features.debts import DEBT_BURDEN_COLUMNS, with_debt_burden
from loanflow.features.loans import CALENDAR_EXPRESSIONS, with_calendar
from loanflow.features.table import build_features
from loanflow.operators.timeline import History, attach_histories
from loanflow.plans.inputs import resolve_output_folder, read_all_loans, with_terms
from loanflow.sources.csv_files import (
    FEATURE_FILE,
    read_feature_file,
    write_feature_file,
)
from loanflow.sources.storage import replace_table
from loanflow.sources.tables import FeatureInputs, read_table

__all__ = [
    "loan_feature_table",
    "asof_feature_table",
    "feature_file_roundtrip",
    "labelled_loans",
    "calendar_features",
    "cohort_rate_features",
    "prior_loan_features",
    "prior_loan_pairs",
    "prior_repayment_features",
    "prior_behavior_features",
    "borrower_features",
    "asof_borrower_features",
    "tag_features",
    "asof_tag_features",
    "repayment_profile",
    "asof_repayment_profile",
    "debt_burden_features",
]


def loan_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Turn the seven input tables into one 59-column row per loan and write ``features.csv``.

    This is what the models learn from. No loan is lost for lack of a listing, profile or history,
    and none is doubled by repeated snapshots. ``docs/features.md`` defines every column.
    """
    features = build_features(FeatureInputs.read(spark, data_dir))
    return write_feature_file(features, resolve_output_folder(spark, output_dir))


def asof_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write point-in-time features, free of label leakage, to ``asof_features.parquet``.

    The cohort rate is the only feature that still uses the loan's whole origination month.
    """
    features = build_features(FeatureInputs.read(spark, data_dir), point_in_time=True)
    return replace_table(
        features, resolve_output_folder(spark, output_dir), "asof_features"
    )


def feature_file_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``features.csv`` and return it as a model job receives it.

    Use it to see what the hand-over costs: empty text comes back as null and a character that GBK
    lacks as ``?``, while everything else is unchanged.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    loan_feature_table(spark, data_dir, output_folder)
    return read_feature_file(spark, f"{output_folder}/{FEATURE_FILE}")


def labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and label each training loan's repayment outcome, then union with the test loans.

    ``label`` is the days repaid early, capped at 31, or 32 for a loan that was repaid late or has
    no valid payment date. The label, payment date and payment amount are null for test loans.
    """
    return read_all_loans(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and weekday of each loan's origination and due dates.

    These capture weekend and payday effects. Weekdays run from 0 (Monday) to 6 (Sunday).
    """
    return with_calendar(read_all_loans(spark, data_dir)).select(
        "listing_id", *CALENDAR_EXPRESSIONS
    )


def cohort_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loan's interest rate with the median for its origination month and term.

    Rates are risk-based but move with the market, so the spread to the cohort is more informative
    than the raw rate. Cohorts pool training and test loans and exclude all other listings.
    """
    loans = with_cohort_rate(with_terms(read_all_loans(spark, data_dir), data_dir))
    return loans.select("listing_id", "term", "rate", "cohort_rate", "rate_delta")


def prior_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, principal and recency of the borrower's listings before each loan.

    Same-day listings are excluded. A first loan has counts of 0 and null for the other aggregates.
    """
    history = listings.listing_history(read_table(spark, data_dir, "listing_info"))
    loans = attach_histories(
        with_terms(read_all_loans(spark, data_dir), data_dir), history
    )
    return listings.with_listing_changes(loans).select(
        "listing_id",
        "principal",
        *history.features,
        "time_difference",
        "delta_principal",
    )


def prior_loan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan to all of its borrower's prior listings, ranked most recent first.

    Use this to audit the inputs of ``prior_loan_features``. Same-day ties are broken by descending
    id, and a loan with no prior listings gets a single row of nulls. History is never truncated.
    """
    return listings.join_prior_listings(
        read_all_loans(spark, data_dir), read_table(spark, data_dir, "listing_info")
    )


def prior_repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how early the borrower had repaid first instalments before each loan.

    A payment counts from the day after it was made, regardless of due date. Late ones are -1 days.
    """
    history = repayments.build_early_repayment_history(
        read_table(spark, data_dir, "user_repay_logs")
    )
    return _build_history_features(spark, data_dir, history)


def prior_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the borrower's app events before each loan, by type and at night, with their shares.

    The cutoff is midnight at the start of the origination date. The total includes events of
    unknown type, so the shares of the three types may not sum to 1.
    """
    history = behavior.build_behavior_history(
        read_table(spark, data_dir, "user_behavior_logs")
    )
    return behavior.with_behavior_shares(
        _build_history_features(spark, data_dir, history)
    )


def debt_burden_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borrower's outstanding debt at each loan's origination.

    Aggregates all instalments of prior listings into the open listings and principal, the
    instalments in arrears, and the debt falling due by the new loan's first due date.
    """
    loans_with_debt_burden = with_debt_burden(
        read_all_loans(spark, data_dir),
        read_table(spark, data_dir, "listing_info"),
        read_table(spark, data_dir, "user_repay_logs"),
    )
    return loans_with_debt_burden.select("listing_id", *DEBT_BURDEN_COLUMNS)


def borrower_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the borrower's earliest profile, with an age band and a province mismatch flag.

    The earliest profile describes the borrower at sign-up. It is used even if it was recorded
    after origination; see ``asof_borrower_features`` for the point-in-time version.
    """
    history = borrowers.build_earliest_profile_history(
        read_table(spark, data_dir, "user_info")
    )
    return _build_history_features(spark, data_dir, history)


def asof_borrower_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the latest borrower profile recorded before each loan's origination.

    The schema matches ``borrower_features``. Profiles recorded on the origination date are
    excluded.
    """
    history = borrowers.build_point_in_time_profile_history(
        read_table(spark, data_dir, "user_info")
    )
    return _build_history_features(spark, data_dir, history)


def tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the previous day's tags, falling back to the latest snapshot if it predates the loan.

    ``new_tag`` is 1 for a previous-day match. The fallback is null if the borrower was retagged on
    or after the origination date; ``leakage_audit`` counts these loans.
    """
    history = tags.build_current_tag_history(
        read_table(spark, data_dir, "user_taglist")
    )
    return _build_history_features(spark, data_dir, history)


def asof_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the latest tag list recorded before each loan, ignoring any later snapshots.

    Null lists are skipped. ``tag_insert_date`` is the date of the selected snapshot.
    """
    history = tags.build_point_in_time_tag_history(
        read_table(spark, data_dir, "user_taglist")
    )
    return _build_history_features(spark, data_dir, history)


def repayment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each borrower's first instalments: share repaid, days early and amounts due.

    Uses the full log with no date cutoff. Late and unpaid instalments count as -1 days early.
    """
    repay_logs = read_table(spark, data_dir, "user_repay_logs")
    return repayments.build_repayment_profiles(repay_logs).drop("instalments")


def asof_repayment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borrower's repayment profile as of each loan's origination.

    Only ``instalments`` due before the origination date are included, so unlike
    ``repayment_profile`` this cannot leak the loan's own outcome.
    """
    history = repayments.build_point_in_time_repayment_history(
        read_table(spark, data_dir, "user_repay_logs"), read_all_loans(spark, data_dir)
    )
    return _build_history_features(spark, data_dir, history)


def _build_history_features(
    spark: SparkSession, data_dir: str, history: History
) -> DataFrame:
    loans = attach_histories(read_all_loans(spark, data_dir), history)
    return loans.selectExpr("listing_id", *history.features)
