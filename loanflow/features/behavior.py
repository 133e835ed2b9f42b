"""Features derived from a borrower's app activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators import timeline
from loanflow.operators.timeline import History
from loanflow.sources.schemas import BEHAVIOR_COUNTS

BEHAVIOR_TYPES = (1, 2, 3)
# Events before this hour of the day count as night-time activity.
NIGHT_END_HOUR = 6


def aggregate_daily_behavior(events: DataFrame) -> DataFrame:
    """Compute total, per-type and night-time event counts per borrower and ``event_date``.

    Rows are not deduplicated. Rows with a null timestamp have no event date and are dropped.
    """
    return (
        events.filter("behavior_time IS NOT NULL")
        .groupBy("user_id", F.expr("date(behavior_time) AS event_date"))
        .agg(
            F.expr("count(*) AS behavior_count"),
            *(
                F.expr(f"count_if(behavior_type = {t}) AS behavior_{t}")
                for t in BEHAVIOR_TYPES
            ),
            F.expr(
                f"count_if(hour(behavior_time) < {NIGHT_END_HOUR}) AS behavior_dawn"
            ),
        )
    )


def build_behavior_history(events: DataFrame) -> History:
    """Build cumulative counts of events strictly before each loan's origination date."""
    return build_behavior_history_from_counts(aggregate_daily_behavior(events))


def build_behavior_history_from_counts(daily_counts: DataFrame) -> History:
    """Build the behaviour history from the output of ``aggregate_daily_behavior``."""
    counts = daily_counts.withColumnRenamed("event_date", "day")
    return History.plain(
        counts, {name: timeline.total(name) for name in BEHAVIOR_COUNTS}
    )


def with_behavior_shares(loans: DataFrame) -> DataFrame:
    """Add each count's share of all events; null for a loan without events."""
    suffixes = (*BEHAVIOR_TYPES, "dawn")
    share_exprs = [
        f"try_divide(behavior_{s}, behavior_count) AS share_{s}" for s in suffixes
    ]
    return loans.selectExpr("*", *share_exprs)
