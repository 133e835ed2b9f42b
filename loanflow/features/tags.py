"""Select a borrower tag snapshot for each loan.

Rows are deduplicated to one snapshot per borrower and day, keeping the maximum non-null tag list.
``new_tag`` flags snapshots taken on the day before origination.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.operators import timeline
from loanflow.operators.timeline import History

_IS_FRESH = "datediff(day, tags.insertdate) <=> 1"


def latest_tags(user_taglist: DataFrame) -> DataFrame:
    """Return the latest tag snapshot for each borrower."""
    return _get_latest_snapshot(user_taglist, "user_id").select(
        "user_id", "tags.taglist", "tags.insertdate"
    )


def build_current_tag_history(user_taglist: DataFrame) -> History:
    """Select the previous day's snapshot, or else the latest overall if it predates the loan.

    The fallback is null for borrowers retagged on or after the origination date;
    ``build_point_in_time_tag_history`` avoids this.
    """
    return History(
        days=[_get_daily_snapshots(user_taglist)],
        carried={
            "tags": timeline.last_non_null("tags"),
            "last_tagged": timeline.last_non_null("tags.insertdate", timeline.ALL_DAYS),
        },
        features={
            "taglist": F.expr(
                f"IF({_IS_FRESH} OR last_tagged < day, tags.taglist, NULL)"
            ),
            "new_tag": F.expr(f"int({_IS_FRESH})"),
        },
    )


def build_point_in_time_tag_history(user_taglist: DataFrame) -> History:
    """Select the latest non-null tag list recorded before each loan's origination date."""
    return History(
        days=[_get_daily_snapshots(user_taglist.filter("taglist IS NOT NULL"))],
        carried={"tags": timeline.last_non_null("tags")},
        features={
            "taglist": F.expr("tags.taglist"),
            "tag_insert_date": F.expr("tags.insertdate"),
            "new_tag": F.expr(f"int({_IS_FRESH})"),
        },
    )


def _get_daily_snapshots(user_taglist: DataFrame) -> DataFrame:
    return _get_latest_snapshot(
        user_taglist.selectExpr("*", "insertdate AS day"), "user_id", "day"
    )


def _get_latest_snapshot(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr("max(struct(insertdate, taglist)) AS tags"))
