"""Reports on repayment timing and overdue rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.features.borrowers import build_earliest_profile_history
from loanflow.features.loans import with_calendar
from loanflow.features.tags import build_current_tag_history
from loanflow.forecasting.cashflow import aggregate_daily_totals_by_shares
from loanflow.functions.repayment import CLASS_COUNT, OVERDUE_CLASS
from loanflow.functions.text import tag_tokens
from loanflow.ml.shares import ClassShares
from loanflow.operators.timeline import attach_histories
from loanflow.plans.inputs import read_training_loans, with_terms
from loanflow.sources.tables import read_table

__all__ = [
    "repayment_timing_curve",
    "payday_effects",
    "overdue_rate_by_segment",
    "tag_overdue_rates",
]

SEGMENTS = (
    "gender",
    "map_age",
    "cell_province",
    "id_province",
    "same_province_label",
    "new_tag",
    "term",
    "due_dayofweek",
)


def repayment_timing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of loans and amounts due over the 33 classes, by first-month length.

    ``paid_by_share`` is the share of loans that were repaid at least ``label`` days early.
    """
    class_totals = (
        read_training_loans(spark, data_dir)
        .groupBy("day_term", "label")
        .agg(F.expr("struct(count(*) AS loans, sum(due_amt) AS due_total) AS cell"))
        .groupBy("day_term")
        .agg(F.expr("map_from_entries(collect_list(struct(label, cell))) AS cells"))
        .selectExpr("*", f"explode(sequence(0, {CLASS_COUNT - 1})) AS label")
        .selectExpr(
            "day_term",
            "label",
            "coalesce(cells[label].loans, 0L) AS loans",
            "coalesce(cells[label].due_total, 0D) AS due_total",
        )
    )
    window = "PARTITION BY day_term"
    cum_paid = f"sum(IF(label < {OVERDUE_CLASS}, loans, NULL)) OVER ({window} ORDER BY label DESC)"
    return class_totals.selectExpr(
        "*",
        f"loans / sum(loans) OVER ({window}) AS loan_share",
        f"try_divide(due_total, sum(due_total) OVER ({window})) AS amount_share",
        f"{cum_paid} / sum(loans) OVER ({window}) AS paid_by_share",
    )


def payday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected repayment counts by day of month and day of week.

    Repayment classes are relative to the due date, so they do not capture paydays. ``lift`` is the
    number of on-time repayments on each day divided by the number the baseline predicts.
    """
    loans = read_training_loans(spark, data_dir)
    # Setting due_amt to 1 makes the expected amount equal the expected payment count.
    expected = aggregate_daily_totals_by_shares(
        loans.withColumn("due_amt", F.lit(1.0)), ClassShares.fit(loans, "day_term")
    )
    paid_on_time = loans.filter("repay_date BETWEEN auditing_date AND due_date")
    return (
        expected.join(paid_on_time.groupBy("repay_date").count(), "repay_date", "left")
        .selectExpr(
            "*", "day(repay_date) AS day_of_month", "weekday(repay_date) AS day_of_week"
        )
        .unpivot(
            ["expected_amt", "count"],
            ["day_of_month", "day_of_week"],
            "calendar",
            "day_no",
        )
        .groupBy("calendar", "day_no")
        .agg(
            F.expr("sum(expected_amt) AS expected_payments"),
            F.expr("coalesce(sum(count), 0L) AS payments"),
        )
        .withColumn("lift", F.try_divide("payments", "expected_payments"))
    )


def overdue_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdue rate and mean days early for each value of the categorical features.

    This helps identify predictive features before training a model. Null is treated as a separate
    category, so every feature's rows cover all training loans.
    """
    loans = attach_histories(
        with_terms(read_training_loans(spark, data_dir), data_dir),
        build_earliest_profile_history(read_table(spark, data_dir, "user_info")),
        build_current_tag_history(read_table(spark, data_dir, "user_taglist")),
    )
    return (
        with_calendar(loans)
        .selectExpr(
            "label", *(f"string({segment}) AS {segment}" for segment in SEGMENTS)
        )
        .unpivot("label", list(SEGMENTS), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            *_overdue_aggregates(),
            F.expr(f"avg(nullif(label, {OVERDUE_CLASS})) AS mean_days_early"),
        )
    )


def tag_overdue_rates(
    spark: SparkSession, data_dir: str, min_loans: int = 10
) -> DataFrame:
    """Compute the overdue rate per tag. ``lift`` is its ratio to the overall overdue rate."""
    loans = read_training_loans(spark, data_dir)
    overall_rate = loans.agg(*_overdue_aggregates()).select("overdue_rate").scalar()
    return (
        attach_histories(
            loans,
            build_current_tag_history(read_table(spark, data_dir, "user_taglist")),
        )
        .select(
            "label", F.explode(F.array_distinct(tag_tokens("taglist"))).alias("token")
        )
        .groupBy("token")
        .agg(*_overdue_aggregates())
        .filter(f"loans >= {min_loans}")
        .withColumn("lift", F.try_divide("overdue_rate", overall_rate))
    )


def _overdue_aggregates() -> list[Column]:
    overdue_count = f"count_if(label = {OVERDUE_CLASS})"
    return [
        F.expr("count(*) AS loans"),
        F.expr(f"{overdue_count} AS overdue_loans"),
        F.expr(f"try_divide({overdue_count}, count(*)) AS overdue_rate"),
    ]
