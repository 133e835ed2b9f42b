"""Loan-level labels, listing terms and calendar features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.parsing import parse
from loanflow.functions.repayment import repayment_class

# Weekdays run from 0 (Monday) to 6 (Sunday).
CALENDAR_EXPRESSIONS = {
    "due_year": "year(due_date)",
    "due_month": "month(due_date)",
    "due_day": "day(due_date)",
    "due_dayofweek": "weekday(due_date)",
    "auditing_year": "year(auditing_date)",
    "auditing_mon": "month(auditing_date)",
    "auditing_day": "day(auditing_date)",
    "aud_dayofweek": "weekday(auditing_date)",
}


def with_day_term(loans: DataFrame) -> DataFrame:
    """Add ``day_term``, the number of days from origination to the first due date."""
    return loans.withColumn("day_term", F.datediff("due_date", "auditing_date"))


def prepare_training_loans(loan_train: DataFrame) -> DataFrame:
    """Parse the repayment columns and add ``label`` and ``day_term``.

    A missing or invalid payment date is treated as unpaid. A missing or invalid amount becomes 0.
    """
    parsed_columns = {
        "repay_date": parse("repay_date", "date"),
        "repay_amt": F.coalesce(parse("repay_amt", "double"), F.lit(0.0)),
    }
    label = repayment_class("due_date", "repay_date")
    return with_day_term(
        loan_train.withColumns(parsed_columns).withColumn("label", label)
    )


def union_train_test_loans(loan_train: DataFrame, loan_test: DataFrame) -> DataFrame:
    """Union training and test loans. ``label`` is null for test loans and non-null otherwise."""
    return prepare_training_loans(loan_train).unionByName(
        with_day_term(loan_test), allowMissingColumns=True
    )


def with_listing_terms(loans: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``term``, ``rate`` and ``principal`` from the loan's listing; null if unmatched."""
    terms = listings.select("listing_id", "term", "rate", "principal")
    return loans.join(terms, "listing_id", "left")


def with_calendar(loans: DataFrame) -> DataFrame:
    """Add year, month, day and weekday of the origination and due dates."""
    return loans.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in CALENDAR_EXPRESSIONS.items())
    )
