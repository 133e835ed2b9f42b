"""Repayment classes: 0 to 31 is the number of days early an instalment was paid; 32 is overdue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARLIEST_CLASS = 31
OVERDUE_CLASS = 32
CLASS_COUNT = 33

# Sentinel payment date for unpaid instalments in the repayment log.
UNPAID_DATE = "DATE '2200-01-01'"


def repayment_class(due_date: str, repay_date: str) -> Column:
    """Return days paid early, capped at 31. Late payments and null dates get the overdue class."""
    days = f"datediff({due_date}, {repay_date})"
    return F.expr(f"IF({days} >= 0, least({days}, {EARLIEST_CLASS}), {OVERDUE_CLASS})")


def is_repaid(repay_date: str) -> Column:
    """Return whether an instalment in the repayment log was paid, either on time or late."""
    return F.expr(f"{repay_date} != {UNPAID_DATE}")


def days_early(due_date: str, repay_date: str) -> Column:
    """Return how many days early a logged instalment was paid, or -1 if it was late or unpaid."""
    return F.expr(
        f"IF({repay_date} = {UNPAID_DATE}, -1, greatest(datediff({due_date}, {repay_date}), -1))"
    )
