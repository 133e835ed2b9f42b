"""Point-in-time borrower features as of each loan's origination date.

Joining loans to their borrower's history would pair every loan with every event. Instead, each
history is pre-aggregated to one row per borrower and day. Those rows are unioned with the loan
dates into one timeline per borrower, and a single window pass computes the running totals.

The timeline's size is bounded by the date range, however many rows a borrower has. Results are
joined back to the loans on a salted key, so even a skewed borrower-day is spread across many tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.operators.lookup import SALT_COLUMN, with_salt


def _range_window(start: str, end: str) -> str:
    return f"PARTITION BY user_id ORDER BY day RANGE BETWEEN {start} AND {end}"


def lagged_window(lag_days: int) -> str:
    """Return a SQL window spec covering rows at least ``lag_days`` before the current day."""
    return _range_window("UNBOUNDED PRECEDING", f"{lag_days} PRECEDING")


BEFORE_DAY = lagged_window(1)
THROUGH_DAY = _range_window("UNBOUNDED PRECEDING", "CURRENT ROW")
ALL_DAYS = _range_window("UNBOUNDED PRECEDING", "UNBOUNDED FOLLOWING")


def total(column: str, window: str = BEFORE_DAY) -> Column:
    """Sum a count column over the window, returning 0 if there are no values."""
    return F.expr(f"coalesce(sum({column}) OVER ({window}), 0L)")


def last_non_null(column: str, window: str = BEFORE_DAY) -> Column:
    """Return the latest non-null value in the window."""
    return F.expr(f"last({column}, true) OVER ({window})")


@dataclass(frozen=True, kw_only=True)
class History:
    """The source data and expressions that define a group of point-in-time borrower features.

    Attributes:
        days: DataFrames of ``user_id``, ``day`` and measures, with one row per borrower and day.
        centres: intermediate window expressions over the measures, referenced by ``carried``.
        carried: window expressions over the measures.
        borrowers: DataFrames of time-invariant attributes, with one row per ``user_id``.
        features: columns added to the loans, computed from ``carried``, ``borrowers`` and ``day``.

    Histories that are attached together share a timeline, so their column names must not collide.
    """

    days: Sequence[DataFrame] = ()
    centres: Mapping[str, Column] = field(default_factory=dict)
    carried: Mapping[str, Column] = field(default_factory=dict)
    borrowers: Sequence[DataFrame] = ()
    features: Mapping[str, Column]

    @classmethod
    def plain(cls, daily_df: DataFrame, window_exprs: Mapping[str, Column]) -> Self:
        """Create a history that exposes ``window_exprs`` directly as its features."""
        return cls(
            days=[daily_df],
            carried=window_exprs,
            features={name: F.expr(name) for name in window_exprs},
        )


def distinct_loan_days(loans: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and loan origination ``day``."""
    return loans.selectExpr("user_id", "auditing_date AS day").distinct()


def attach_histories(loans: DataFrame, *histories: History) -> DataFrame:
    """Add the features of ``histories`` to each loan as of its ``auditing_date``."""
    salted_loans = with_salt(loans, ["listing_id"])
    timeline = salted_loans.selectExpr(
        "user_id", "auditing_date AS day", SALT_COLUMN
    ).distinct()
    intermediate_exprs = {}
    window_exprs = {}
    feature_exprs = {}
    for history in histories:
        for daily_df in history.days:
            timeline = timeline.unionByName(daily_df, allowMissingColumns=True)
        intermediate_exprs |= history.centres
        window_exprs |= history.carried
        feature_exprs |= history.features

    as_of_df = timeline.withColumns(intermediate_exprs).select(
        "user_id", "day", SALT_COLUMN, *alias_columns(window_exprs)
    )
    as_of_df = as_of_df.filter(f"{SALT_COLUMN} IS NOT NULL")
    # Both sides of these joins are already partitioned by borrower.
    for history in histories:
        for borrowers in history.borrowers:
            as_of_df = as_of_df.join(borrowers, "user_id", "left")
    as_of_df = as_of_df.select(
        "user_id",
        F.expr("day AS auditing_date"),
        SALT_COLUMN,
        *alias_columns(feature_exprs),
    )

    joined_df = salted_loans.join(
        as_of_df, ["user_id", "auditing_date", SALT_COLUMN], "left"
    )
    return joined_df.selectExpr(*loans.columns, *feature_exprs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
