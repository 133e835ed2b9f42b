"""Monitoring jobs for features and source logs, using mergeable sketches where estimates suffice."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.features.table import build_features
from loanflow.functions import moments
from loanflow.functions.arrays import array_literal
from loanflow.functions.text import tag_tokens
from loanflow.ml.preparation import NUMERIC_FEATURES
from loanflow.operators.sketches import find_frequent_values, with_rolling_distinct
from loanflow.sources.tables import FeatureInputs, read_table

__all__ = [
    "train_test_drift",
    "approx_feature_quantiles",
    "approx_cohort_rates",
    "approx_frequent_tags",
    "approx_active_borrowers",
]

PERCENTILES = (1, 25, 50, 75, 99)
# Inverse of the quantile sketch's maximum relative rank error.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct user counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between training and test loans.

    ``shift`` is the difference in means, in training standard deviations.
    """
    summaries = (
        _unpivot_numeric_features(spark, data_dir)
        .groupBy("position", "side")
        .agg(F.count("*").alias("loans"), moments.summarize("value").alias("summary"))
        .select(
            _feature_name(),
            "side",
            F.expr("(loans - summary.n) / loans AS null_share"),
            moments.mean("summary").alias("mean"),
            moments.sample_std("summary").alias("std"),
        )
    )
    pivot_columns = [
        F.expr(f"max(IF(side = '{split}', {statistic}, NULL)) AS {split}_{statistic}")
        for statistic in ("null_share", "mean", "std")
        for split in ("train", "test")
    ]
    mean_shift = F.expr("try_divide(test_mean - train_mean, train_std)")
    return (
        summaries.groupBy("feature").agg(*pivot_columns).withColumn("shift", mean_shift)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quantiles to detect outliers that would distort scaling.

    Returns one row per feature and ``percent``. A ``max_abs`` far above the 99th percentile
    compresses all other scaled values towards 0.
    """
    percentiles_sql = f"array({', '.join(map(str, PERCENTILES))})"
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        _unpivot_numeric_features(spark, data_dir)
        .groupBy("position")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("max(abs(value)) AS max_abs"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", _feature_name())
        .selectExpr("*", f"posexplode({percentiles_sql}) AS (place, percent)")
        .selectExpr(
            "feature",
            "percent",
            "value_count",
            "max_abs",
            "estimates[place] AS estimate",
        )
    )


def approx_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median rate per origination month and term across all listings.

    This tracks pricing further back than the loans covered by the exact cohort medians.
    """
    return (
        read_table(spark, data_dir, "listing_info")
        .filter("term IS NOT NULL AND rate IS NOT NULL")
        .groupBy(F.trunc("auditing_date", "month").alias("auditing_month"), "term")
        .agg(
            F.count("*").alias("listings"),
            F.percentile_approx("rate", 0.5, QUANTILE_ACCURACY).alias("median_rate"),
        )
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tags make up at least 0.1% of all tag occurrences, to size the vocabulary.

    Counts all snapshots, including duplicates. There are no false negatives, and the error in each
    count is at most 0.01% of all occurrences.
    """
    tokens = read_table(spark, data_dir, "user_taglist").select(
        F.explode(tag_tokens("taglist", if_null="")).alias("token")
    )
    return find_frequent_values(tokens, "token", share=0.001, tolerance=0.0001)


def approx_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of borrowers active in the app per day and over a trailing 60-day window.

    The behaviour features depend on the log's coverage, and a drop here indicates missing data.
    """
    daily_activity = (
        read_table(spark, data_dir, "user_behavior_logs")
        .filter("behavior_time IS NOT NULL")
        .groupBy(F.expr("date(behavior_time) AS event_date"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", DISTINCT_PRECISION).alias("users"),
        )
    )
    return with_rolling_distinct(
        daily_activity, "event_date", "users", span=60
    ).selectExpr(
        "event_date",
        "events",
        "hll_sketch_estimate(users) AS active_users",
        "rolling_distinct AS active_users_60d",
    )


def _unpivot_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row per loan and numeric feature with its ``position`` and nullable raw ``value``."""
    return build_features(FeatureInputs.read(spark, data_dir)).selectExpr(
        "IF(label IS NULL, 'test', 'train') AS side",
        f"posexplode(array({', '.join(NUMERIC_FEATURES)})) AS (position, value)",
    )


def _feature_name() -> Column:
    return F.get(array_literal(NUMERIC_FEATURES, "string"), "position").alias("feature")
