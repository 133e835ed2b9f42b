"""Data quality checks to run on the inputs before relying on a feature table or a forecast."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.features.loans import union_train_test_loans, prepare_training_loans
from loanflow.features.repayments import get_first_instalments
from loanflow.operators import timeline
from loanflow.operators.timeline import History, attach_histories
from loanflow.plans.inputs import read_all_loans
from loanflow.sources.tables import FeatureInputs, read_table

__all__ = ["input_audit", "template_audit", "leakage_audit"]


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched join keys, invalid dates, duplicate rows and conflicting snapshots.

    Returns one row per check. The feature jobs tolerate all of these, but a spike in any count
    indicates a change in the upstream data.
    """
    inputs = FeatureInputs.read(spark, data_dir)
    loans = union_train_test_loans(inputs.loan_train, inputs.loan_test)
    checks = [
        _check_unmatched_keys("no_listing", loans, inputs.listing_info, "listing_id"),
        _check_unmatched_keys("no_profile", loans, inputs.user_info, "user_id"),
        _check_unmatched_keys("no_tags", loans, inputs.user_taglist, "user_id"),
        _summarize_checks(
            prepare_training_loans(inputs.loan_train),
            paid_late="int(repay_date > due_date)",
            paid_before_loan="int(repay_date < auditing_date)",
        ),
        _summarize_checks(
            inputs.listing_info,
            incomplete_listing="int(term IS NULL OR rate IS NULL OR principal IS NULL)",
        ),
        _check_duplicates(
            "repeated_instalment",
            inputs.user_repay_logs.select("listing_id", "order_id"),
        ),
        _check_duplicates("repeated_event", inputs.user_behavior_logs),
        _check_snapshot_conflicts("profile_conflict", inputs.user_info),
        _check_snapshot_conflicts("tag_conflict", inputs.user_taglist),
    ]
    return reduce(DataFrame.unionByName, checks)


def template_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing or unexpected loan-day in the forecast template.

    Cash on a missing day is silently dropped from the forecast. Each test loan requires every day
    from origination through its due date. The result is empty for a valid template.
    """
    # Each loan's collected set is bounded by the date range.
    template_dates = (
        read_table(spark, data_dir, "forecast_template")
        .groupBy("listing_id")
        .agg(F.collect_set("repay_date").alias("offered"))
    )
    return (
        read_table(spark, data_dir, "loan_test")
        .join(template_dates, "listing_id", "full")
        .selectExpr(
            "listing_id",
            "auditing_date",
            "due_date",
            "coalesce(offered, array()) AS offered",
            "IF(auditing_date <= due_date, sequence(auditing_date, due_date), array()) AS needed",
        )
        .selectExpr(
            "*",
            "explode(array_except(needed, offered) || array_except(offered, needed)) AS repay_date",
        )
        .selectExpr(
            "listing_id",
            "repay_date",
            """CASE WHEN auditing_date IS NULL THEN 'unknown_loan'
                    WHEN repay_date < auditing_date THEN 'before_loan'
                    WHEN repay_date > due_date THEN 'after_due'
                    ELSE 'missing_day' END AS problem""",
        )
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the loans whose default features leak future data or drop valid tags.

    ``own_outcome``: the repayment log contains the loan's own first instalment.
    ``later_instalments``: the borrower has a first instalment due on or after the origination date.
    ``later_profile``: the borrower's earliest profile was recorded on or after that date.
    ``lost_tags``: an earlier tag list is superseded by a snapshot from that date or later.
    """
    instalments = get_first_instalments(read_table(spark, data_dir, "user_repay_logs"))
    leakage_history = _build_leakage_history(
        instalments,
        read_table(spark, data_dir, "user_info"),
        read_table(spark, data_dir, "user_taglist"),
    )
    logged_loans = instalments.selectExpr(
        "user_id", "listing_id", "true AS own_outcome"
    ).distinct()
    return (
        attach_histories(read_all_loans(spark, data_dir), leakage_history)
        .join(logged_loans, ["user_id", "listing_id"], "left")
        .groupBy(
            F.expr("IF(label IS NULL, 'test', 'train') AS loan_set"),
            F.expr("trunc(auditing_date, 'month') AS auditing_month"),
        )
        .agg(
            F.count("*").alias("loans"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ["own_outcome", *leakage_history.features]
            ),
        )
    )


def _build_leakage_history(
    instalments: DataFrame, user_info: DataFrame, user_taglist: DataFrame
) -> History:
    daily_tags = user_taglist.groupBy("user_id", F.col("insertdate").alias("day")).agg(
        F.max("insertdate").alias("tagged"), F.count("taglist").alias("lists")
    )
    return History(
        days=[daily_tags],
        carried={
            "last_tagged": timeline.last_non_null("tagged", timeline.ALL_DAYS),
            "tagged": timeline.last_non_null("tagged"),
            "lists": timeline.total("lists"),
        },
        borrowers=[
            instalments.groupBy("user_id").agg(F.max("due_date").alias("last_due")),
            user_info.groupBy("user_id").agg(
                F.min("insertdate").alias("first_profile")
            ),
        ],
        features={
            "later_instalments": F.expr("last_due >= day"),
            "later_profile": F.expr("first_profile >= day"),
            "lost_tags": F.expr(
                "lists > 0 AND datediff(day, tagged) > 1 AND last_tagged >= day"
            ),
        },
    )


def _summarize_checks(
    df: DataFrame, checked_expr: str = "1", **failed_exprs: str
) -> DataFrame:
    """Return one row per named check, summing the expressions to count checked and failed rows."""
    total_aggs = [
        F.expr(f"coalesce(sum({count_expr}), 0L) AS {name}")
        for name, count_expr in {"rows_checked": checked_expr, **failed_exprs}.items()
    ]
    return (
        df.agg(*total_aggs)
        .unpivot("rows_checked", list(failed_exprs), "check_name", "rows_failed")
        .select("check_name", "rows_checked", "rows_failed")
    )


def _check_unmatched_keys(
    name: str, loans: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    lookup_keys = lookup_df.selectExpr(key, "true AS present").distinct()
    joined_df = loans.groupBy(key).count().join(lookup_keys, key, "left")
    return _summarize_checks(joined_df, "count", **{name: "IF(present, 0, count)"})


def _check_duplicates(name: str, df: DataFrame) -> DataFrame:
    return _summarize_checks(
        df.groupBy(df.columns).count(), "count", **{name: "count - 1"}
    )


def _check_snapshot_conflicts(name: str, snapshots: DataFrame) -> DataFrame:
    daily_counts = (
        snapshots.groupBy(snapshots.columns)
        .count()
        .groupBy("user_id", "insertdate")
        .agg(F.expr("sum(count) AS count"), F.expr("count(*) AS variants"))
    )
    return _summarize_checks(
        daily_counts, "count", **{name: "IF(variants > 1, count, 0)"}
    )
