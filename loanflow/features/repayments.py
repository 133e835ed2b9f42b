"""Features derived from a borrower's first-instalment repayments. Logs are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions import moments
from loanflow.functions.repayment import days_early, is_repaid
from loanflow.operators import timeline
from loanflow.operators.medians import aggregate_with_medians, running_medians
from loanflow.operators.timeline import History, distinct_loan_days, alias_columns
from loanflow.sources.schemas import REPAYMENT_PROFILE

_MEDIAN_COLUMNS = ("early_repay_days", "due_amt")


def get_first_instalments(repay_logs: DataFrame) -> DataFrame:
    """Filter to first instalments and add ``repaid`` and ``early_repay_days``."""
    return repay_logs.filter("order_id = 1").withColumns(
        {
            "repaid": is_repaid("repay_date"),
            "early_repay_days": days_early("due_date", "repay_date"),
        }
    )


def build_early_repayment_history(repay_logs: DataFrame) -> History:
    """Compute the prior payment count and the mean and standard deviation of days paid early."""
    daily_stats = (
        get_first_instalments(repay_logs)
        .filter("repaid")
        .groupBy("user_id", F.col("repay_date").alias("day"))
        .agg(moments.summarize("early_repay_days").alias("advances"))
    )
    return History(
        days=[daily_stats],
        centres={
            "advance_centre": moments.first_mean("advances", timeline.THROUGH_DAY)
        },
        carried={
            "advances": moments.merge("advances", "advance_centre", timeline.BEFORE_DAY)
        },
        features={
            "prior_repayments": F.expr("advances.n"),
            "advance_mean": moments.mean("advances"),
            "advance_std": moments.sample_std("advances"),
        },
    )


def build_delinquency_history(repay_logs: DataFrame) -> History:
    """Count the instalments due before each loan and how many were not paid on time."""
    daily_counts = (
        get_first_instalments(repay_logs)
        .groupBy("user_id", F.col("due_date").alias("day"))
        .agg(
            F.expr("count(*) AS due_instalments"),
            F.expr("count_if(repay_date > due_date) AS late_instalments"),
        )
    )
    running_totals = {
        name: timeline.total(name) for name in ("due_instalments", "late_instalments")
    }
    return History.plain(daily_counts, running_totals)


def build_repayment_profiles(repay_logs: DataFrame) -> DataFrame:
    """Aggregate the full log per borrower into ``instalments`` and the 15 profile columns."""
    borrower_stats = aggregate_with_medians(
        get_first_instalments(repay_logs),
        ["user_id"],
        _MEDIAN_COLUMNS,
        F.count_if("repaid").alias("repaid"),
        *_summary_aggs(),
    )
    instalment_count = F.expr("early_days.n AS instalments")
    return borrower_stats.select(
        "user_id", instalment_count, *alias_columns(_profile_columns())
    )


def build_full_repayment_history(repay_logs: DataFrame) -> History:
    """Build repayment profiles with no date cutoff, which can leak the loan's own outcome."""
    features = {name: F.expr(name) for name in REPAYMENT_PROFILE}
    return History(borrowers=[build_repayment_profiles(repay_logs)], features=features)


def build_point_in_time_repayment_history(
    repay_logs: DataFrame, loans: DataFrame
) -> History:
    """Build repayment profiles from instalments due before each loan's origination date.

    An instalment counts as repaid only if it was also paid before that date.
    """
    instalments = get_first_instalments(repay_logs).withColumn("day", F.col("due_date"))
    due_stats = instalments.groupBy("user_id", "day").agg(*_summary_aggs())
    repaid_counts = (
        instalments.filter("repaid")
        .groupBy("user_id", F.greatest("due_date", "repay_date").alias("day"))
        .agg(F.count("*").alias("repaid"))
    )
    medians = running_medians(
        instalments, distinct_loan_days(loans), ["user_id"], _MEDIAN_COLUMNS
    )
    return History(
        days=[due_stats, repaid_counts, medians],
        centres={
            "early_centre": moments.first_mean("early_days", timeline.THROUGH_DAY),
            "amount_centre": moments.first_mean("amounts", timeline.THROUGH_DAY),
        },
        carried={
            "repaid": timeline.total("repaid"),
            "early_days": moments.merge(
                "early_days", "early_centre", timeline.BEFORE_DAY
            ),
            "amounts": moments.merge(
                "amounts", "amount_centre", timeline.BEFORE_DAY, shape=True
            ),
            **{
                f"{c}_median": timeline.last_non_null(
                    f"{c}_median", timeline.THROUGH_DAY
                )
                for c in _MEDIAN_COLUMNS
            },
        },
        features={"instalments": F.expr("early_days.n"), **_profile_columns()},
    )


def _summary_aggs() -> list[Column]:
    return [
        moments.summarize("early_repay_days").alias("early_days"),
        moments.summarize("due_amt", shape=True).alias("amounts"),
    ]


def _profile_columns() -> dict[str, Column]:
    return {
        "repay_mean": F.expr("try_divide(repaid, early_days.n)"),
        "early_repay_days_max": F.expr("early_days.high"),
        "early_repay_days_median": F.expr("early_repay_days_median"),
        "early_repay_days_sum": F.expr("early_days.total"),
        "early_repay_days_mean": moments.mean("early_days"),
        "early_repay_days_std": moments.sample_std("early_days"),
        "due_amt_max": F.expr("amounts.high"),
        "due_amt_min": F.expr("amounts.low"),
        "due_amt_median": F.expr("due_amt_median"),
        "due_amt_mean": moments.mean("amounts"),
        "due_amt_sum": F.expr("amounts.total"),
        "due_amt_std": moments.sample_std("amounts"),
        "due_amt_skew": moments.skewness("amounts"),
        "due_amt_kurt": moments.excess_kurtosis("amounts"),
        "due_amt_ptp": F.expr("amounts.high - amounts.low"),
    }
