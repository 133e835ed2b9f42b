"""Recurring jobs that incrementally update a stored result in ``output_dir``.

A ``follow_`` job streams the files that were added to its input table's folder since its last run,
and returns the stored table. A run can be safely interrupted at any time.
"""

from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from loanflow.features.store import FeatureStore
from loanflow.ml.boosting import BoostedTrees
from loanflow.ml.recipes import Budget, default_budget
from loanflow.plans.cash import fit_shares_by_day_term
from loanflow.plans.inputs import read_all_loans
from loanflow.plans.preparation import stored_features
from loanflow.sources.storage import list_complete_subfolders
from loanflow.sources.tables import FeatureInputs
from loanflow.streaming import features, forecasts
from loanflow.streaming.jobs import StreamingJob

__all__ = [
    "follow_behavior_counts",
    "follow_prior_behavior_features",
    "follow_listing_history",
    "follow_latest_tags",
    "follow_repayment_profiles",
    "follow_expected_cash",
    "follow_model_scores",
    "update_feature_table",
]


def follow_behavior_counts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update each borrower's daily event counts with new events."""
    return _run_incremental_job(features.BehaviorCounts(spark, output_dir), data_dir)


def follow_prior_behavior_features(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update each loan's prior event counts, including loans affected by late-arriving events."""
    loans = read_all_loans(spark, data_dir)
    return _run_incremental_job(
        features.PriorBehaviorFeatures(spark, output_dir, loans), data_dir
    )


def follow_listing_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Compute history features for new listings and update those affected by late arrivals."""
    return _run_incremental_job(features.ListingHistory(spark, output_dir), data_dir)


def follow_latest_tags(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update each borrower's latest tag list from new snapshots."""
    return _run_incremental_job(features.LatestTags(spark, output_dir), data_dir)


def follow_repayment_profiles(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update each borrower's repayment profile with new repayment records."""
    return _run_incremental_job(features.RepaymentProfiles(spark, output_dir), data_dir)


def follow_expected_cash(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Update the daily cash flow forecast with new loans."""
    model = fit_shares_by_day_term(spark, data_dir)
    return _run_incremental_job(
        forecasts.ExpectedCash(spark, output_dir, model), data_dir
    )


def follow_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Score new loans with the preprocessing and model in ``scorer``, fitted on the first run.

    Features are built once per run, and only if there are loans to score.
    """
    budget = budget or default_budget()
    get_features = cache(partial(stored_features, spark, data_dir))
    model_dir = f"{output_dir}/scorer"
    if not forecasts.has_scorer(spark, model_dir):
        forecasts.save_scorer(get_features(), BoostedTrees(budget.fixed), model_dir)
    return _run_incremental_job(
        forecasts.ModelScoring(spark, output_dir, model_dir, get_features), data_dir
    )


def update_feature_table(
    spark: SparkSession, deliveries_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the loans added or affected by new deliveries into the stored feature table.

    Each delivery is a subfolder with the new rows of the seven tables and a ``_SUCCESS`` file.
    Subfolder names must sort in arrival order.
    """
    subfolders = list_complete_subfolders(spark, deliveries_dir)
    if not subfolders:
        raise ValueError(f"{deliveries_dir} holds no complete delivery")
    deliveries = [
        FeatureInputs.read(spark, f"{deliveries_dir}/{name}") for name in subfolders
    ]
    store = FeatureStore(spark, f"{output_dir}/feature_store")
    store.create(deliveries[0])
    for index in range(store.last_delivery() + 1, len(deliveries)):
        store.merge(
            index, reduce(FeatureInputs.union, deliveries[:index]), deliveries[index]
        )
    return store.read()


def _run_incremental_job(job: StreamingJob, data_dir: str) -> DataFrame:
    # Use a glob so the path can also be a single file, which the streaming source otherwise rejects.
    return job.catch_up(f"{data_dir}/{job.source}.{{parquet}}")
