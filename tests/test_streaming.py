"""Tests that streaming matches batch results despite out-of-order rows and micro-batch replay."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanflow.features.behavior import build_behavior_history, aggregate_daily_behavior
from loanflow.features.listings import listing_history
from loanflow.ml.boosting import BoostedTrees
from loanflow.ml.recipes import QUICK
from loanflow.operators.timeline import attach_histories
from loanflow.plans.cash import fit_shares_by_day_term
from loanflow.plans.cash_sql import DAILY_TOTALS
from loanflow.plans.features_sql import LATEST_TAGS, REPAYMENT_PROFILE_WITH_COUNT
from loanflow.plans.inputs import read_all_loans
from loanflow.plans.preparation import stored_features
from loanflow.sources.tables import read_table, stream_table
from loanflow.streaming import features, forecasts
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def run_stream(spark, awkward_dir, tmp_path):
    """Return a function that streams three files through a job.

    Simulates a crash after the second micro-batch is written but before Spark commits it.
    """

    def run(make_job):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        for batch_ids in ([0, 1], [2]):
            for commit_file in job_dir.glob("*/progress/commits/*1*"):
                commit_file.unlink()
            job = make_job(spark, str(job_dir))
            source_table = pq.read_table(Path(awkward_dir) / f"{job.source}.parquet")
            for batch_id in batch_ids:
                pq.write_table(
                    source_table[batch_id::3], input_dir / f"{batch_id}.parquet"
                )
            query = job.start(
                stream_table(spark, str(input_dir), job.source, batch_files=1)
            )
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return job

    return run


def assert_result(job, expected):
    result = job.result()
    assert_same_rows(result.toArrow(), expected.select(result.columns).toArrow())


def test_behavior_counts(spark, awkward_dir, run_stream):
    events = read_table(spark, awkward_dir, "user_behavior_logs")
    assert_result(run_stream(features.BehaviorCounts), aggregate_daily_behavior(events))


def test_prior_behavior_features(spark, awkward_dir, run_stream):
    loans = read_all_loans(spark, awkward_dir)
    history = build_behavior_history(
        read_table(spark, awkward_dir, "user_behavior_logs")
    )
    job = run_stream(partial(features.PriorBehaviorFeatures, loans=loans))
    assert_result(job, attach_histories(loans, history))


@pytest.mark.parametrize("huge", [False, True])
def test_listing_history(spark, awkward_dir, run_stream, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    listings = read_table(spark, awkward_dir, "listing_info")
    expected = attach_histories(listings, listing_history(listings))
    assert_result(run_stream(features.ListingHistory), expected)


def test_latest_tags(awkward_dir, run_stream):
    assert_matches_sql(
        run_stream(features.LatestTags).result(), LATEST_TAGS, awkward_dir
    )


def test_repayment_profiles(awkward_dir, run_stream):
    profiles = run_stream(features.RepaymentProfiles).result()
    assert_matches_sql(profiles, REPAYMENT_PROFILE_WITH_COUNT, awkward_dir)


def test_expected_cash(spark, awkward_dir, run_stream):
    job = run_stream(
        partial(
            forecasts.ExpectedCash, model=fit_shares_by_day_term(spark, awkward_dir)
        )
    )
    assert_matches_sql(job.result(), DAILY_TOTALS, awkward_dir)


def test_behavior_counts_are_zero_before_any_event_arrives(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    loans = read_all_loans(spark, awkward_dir)
    job = features.PriorBehaviorFeatures(spark, str(tmp_path), loans)
    counts = job.catch_up(str(tmp_path / "inbox")).drop("listing_id").collect()
    assert counts == [(0, 0, 0, 0, 0)] * loans.count()


@pytest.fixture(scope="module")
def scorer(spark, awkward_dir, tmp_path_factory):
    features_df = stored_features(spark, awkward_dir)
    model_dir = str(tmp_path_factory.mktemp("model"))
    forecasts.save_scorer(features_df, BoostedTrees(QUICK.fixed), model_dir)
    return features_df, model_dir


def assert_batch_scores(job, features_df):
    batch_scores = job.model.transform(
        job.preparation.transform(features_df.filter("label IS NULL"))
    )
    assert_result(
        job, batch_scores.selectExpr("*", "due_amt * (1 - probs[32]) AS expected_amt")
    )
    assert job.held_back().isEmpty()


def test_model_scoring(run_stream, scorer):
    features_df, model_dir = scorer
    job = run_stream(
        partial(
            forecasts.ModelScoring, model_dir=model_dir, features=lambda: features_df
        )
    )
    assert_batch_scores(job, features_df)


def test_loan_with_late_features_stays_pending_across_replay(
    spark, awkward_dir, scorer, tmp_path
):
    features_df, model_dir = scorer
    loans = read_table(spark, awkward_dir, "loan_test")
    late_listing_id = loans.first().listing_id
    feature_versions = [features_df.filter(f"listing_id != {late_listing_id}")]
    job = forecasts.ModelScoring(
        spark, str(tmp_path), model_dir, lambda: feature_versions[-1]
    )
    job.absorb(loans, 0)
    assert job.result().count() == loans.count() - 1

    # Simulate a crash between the job's two writes, with the features arriving before the restart.
    next(tmp_path.glob("*/waiting/*/_SUCCESS")).unlink()
    feature_versions.append(features_df)
    job.absorb(loans, 0)
    assert [loan.listing_id for loan in job.held_back().collect()] == [late_listing_id]
    job.absorb(loans.limit(0), 1)
    assert_batch_scores(job, features_df)
