"""Features derived from a borrower's prior listings. Same-day listings are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions import moments
from loanflow.operators import timeline
from loanflow.operators.lookup import salted_join
from loanflow.operators.positions import assign_row_positions
from loanflow.operators.timeline import History, attach_histories

RECENT_DAYS = 60
PAGE_ROWS = 256


def listing_history(listings: DataFrame, lookback_days: int = RECENT_DAYS) -> History:
    """Compute the count, principal statistics and latest date of each loan's prior listings.

    ``recent_list_num`` counts listings fewer than ``lookback_days`` days before the loan.
    """
    daily_stats = listings.groupBy("user_id", F.col("auditing_date").alias("day")).agg(
        F.count("*").alias("listings"),
        moments.summarize("principal").alias("principals"),
    )
    return History(
        days=[daily_stats],
        centres={
            "principal_centre": moments.first_mean("principals", timeline.THROUGH_DAY)
        },
        carried={
            "listings": timeline.total("listings"),
            "old_listings": timeline.total(
                "listings", timeline.lagged_window(lookback_days)
            ),
            "principals": moments.merge(
                "principals", "principal_centre", timeline.BEFORE_DAY
            ),
            "last_list_time": timeline.last_non_null("IF(listings > 0, day, NULL)"),
        },
        features={
            "total_list_count": F.expr("listings"),
            "mean_principal": moments.mean("principals"),
            "std_principal": moments.sample_std("principals"),
            "recent_list_num": F.expr("listings - old_listings"),
            "last_list_time": F.expr("last_list_time"),
        },
    )


def with_listing_changes(loans: DataFrame) -> DataFrame:
    """Add days since the last listing and the principal's relative change from the prior mean."""
    return loans.selectExpr(
        "*",
        "datediff(auditing_date, last_list_time) AS time_difference",
        "try_divide(principal - mean_principal, mean_principal) AS delta_principal",
    )


def join_prior_listings(loans: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join each loan to its borrower's prior listings, returning one row per pair.

    Intended for audits that need individual listings; features use ``listing_history``. Listings
    are indexed by borrower and date, so a loan's history is a contiguous range of row positions.
    Each loan joins only the pages in its range, and recency rank is derived from the position.
    This avoids generating non-matching candidate pairs, and the output, which can be far larger
    than the input, is never shuffled or sorted.
    """
    indexed_listings, _ = assign_row_positions(
        listings.select("user_id", "auditing_date", "listing_id", "principal"),
        "user_id",
        "auditing_date",
        "listing_id",
    )
    pages = indexed_listings.groupBy(
        F.expr(f"row_position DIV {PAGE_ROWS} AS page"), "user_id"
    ).agg(
        F.expr(
            """sort_array(collect_list(
                      struct(row_position, listing_id, auditing_date, principal))) AS entries"""
        )
    )
    loan_pages = (
        attach_histories(
            loans.select("listing_id", "user_id", "auditing_date"),
            _build_listing_range_history(indexed_listings),
        )
        .repartition(
            int(loans.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "listing_id",
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(oldest DIV {PAGE_ROWS}, latest DIV {PAGE_ROWS})) AS page",
        )
    )
    slice_length = f"int(least(latest - entries[0].row_position + 1, {PAGE_ROWS}))"
    return (
        salted_join(loan_pages, pages, ["page", "user_id"], spread_by=["listing_id"])
        .selectExpr(
            "listing_id",
            "auditing_date",
            "latest",
            f"explode_outer(slice(entries, 1, {slice_length})) AS prior",
        )
        .selectExpr(
            "listing_id",
            "prior.listing_id AS prior_listing_id",
            "prior.auditing_date AS prior_date",
            "prior.principal AS prior_principal",
            "datediff(auditing_date, prior.auditing_date) AS days_before",
            "int(latest - prior.row_position + 1) AS recency_rank",
        )
    )


def _build_listing_range_history(indexed_listings: DataFrame) -> History:
    """Compute the row positions of each loan's ``oldest`` and ``latest`` prior listings."""
    daily_ranges = indexed_listings.groupBy(
        "user_id", F.col("auditing_date").alias("day")
    ).agg(F.min("row_position").alias("oldest"), F.max("row_position").alias("latest"))
    window_exprs = {
        "oldest": F.expr(f"min(oldest) OVER ({timeline.BEFORE_DAY})"),
        "latest": timeline.last_non_null("latest"),
    }
    return History.plain(daily_ranges, window_exprs)
