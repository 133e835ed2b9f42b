"""Streaming jobs that update features incrementally.

Without a watermark Spark could never evict rows from its state store, so these jobs keep their
state in stored tables instead. Each job applies the batch feature definition to the keys affected
by a micro-batch, so its final result matches the batch job's. Tables looked up by borrower are
sorted by ``user_id``, so a small micro-batch scans only a small part of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanflow.features.behavior import build_behavior_history, aggregate_daily_behavior
from loanflow.features.listings import listing_history
from loanflow.features.repayments import get_first_instalments, build_repayment_profiles
from loanflow.features.tags import latest_tags
from loanflow.operators.lookup import LookupTable
from loanflow.operators.timeline import attach_histories
from loanflow.sources.schemas import (
    BEHAVIOR_COUNTS,
    INPUT_TABLES,
    LISTING_HISTORY,
    REPAYMENT_PROFILE,
)
from loanflow.sources.stored_table import add_up_by, replace_by
from loanflow.streaming.jobs import UpsertJob

_BORROWER_KEY = ["user_id"]


class BehaviorCounts(UpsertJob):
    """Maintains daily event counts per borrower."""

    name = "behavior_counts"
    source = "user_behavior_logs"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        key_schema = {"user_id": "bigint", "event_date": "date"}
        self.table = self._table(
            "counts", key_schema | BEHAVIOR_COUNTS, add_up_by(*key_schema)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, aggregate_daily_behavior(batch_df))


class PriorBehaviorFeatures(UpsertJob):
    """Maintains counts of the events preceding each loan in ``loans``, initialised to zero.

    The set of loans is fixed when the job is first started.
    """

    name = "prior_behavior_features"
    source = "user_behavior_logs"

    def __init__(self, spark: SparkSession, base_dir: str, loans: DataFrame):
        super().__init__(spark, base_dir)
        self.given_loans = loans
        key_schema = {
            "listing_id": "bigint",
            "user_id": "bigint",
            "auditing_date": "date",
        }
        self.loans = self._table("loans", key_schema, sorted_by="user_id")
        schema = {"listing_id": "bigint"} | BEHAVIOR_COUNTS
        self.table = self._table("features", schema, add_up_by("listing_id"))

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        self.loans.upsert(0, self.given_loans)
        zero_counts = (f"0L AS {column}" for column in BEHAVIOR_COUNTS)
        self.table.upsert(0, self.loans.read().selectExpr("listing_id", *zero_counts))
        return super().start(stream_df, **trigger)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the events to the counts of later loans. Change 0 is reserved for the initial zeros."""
        borrowers = _build_borrower_lookup(batch_df)
        loans_df = borrowers.prefilter(self.loans.read_around(borrowers), _BORROWER_KEY)
        counts_df = attach_histories(loans_df, build_behavior_history(batch_df))
        self.table.upsert(batch_id + 1, counts_df.filter("behavior_count > 0"))


class ListingHistory(UpsertJob):
    """Maintains per-listing features derived from the borrower's earlier listings."""

    name = "listing_history"
    source = "listing_info"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.listings = self._table(
            "listings", INPUT_TABLES[self.source], sorted_by="user_id"
        )
        schema = {"listing_id": "bigint"} | LISTING_HISTORY
        self.table = self._table("features", schema, replace_by("listing_id"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute each affected borrower's features from their earliest date in the batch onward."""
        self.listings.upsert(batch_id, batch_df)
        borrowers = LookupTable.of(
            batch_df.groupBy(_BORROWER_KEY).agg(F.min("auditing_date").alias("since"))
        )
        candidates_df = borrowers.attach(
            self.listings.read_around(borrowers), _BORROWER_KEY
        )
        matched_df = candidates_df.filter("since IS NOT NULL").persist()
        try:
            stale_df = matched_df.filter("auditing_date >= since")
            self.table.upsert(
                batch_id, attach_histories(stale_df, listing_history(matched_df))
            )
        finally:
            matched_df.unpersist()


class LatestTags(UpsertJob):
    """Maintains each borrower's latest tag list, by record date rather than arrival order."""

    name = "latest_tags"
    source = "user_taglist"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = self._table("tags", INPUT_TABLES[self.source], latest_tags)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, latest_tags(batch_df))


class RepaymentProfiles(UpsertJob):
    """Maintains each borrower's repayment profile."""

    name = "repayment_profiles"
    source = "user_repay_logs"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        source_schema = INPUT_TABLES[self.source]
        self.instalments = self._table(
            "first_instalments", source_schema, sorted_by="user_id"
        )
        schema = {"user_id": "bigint", "instalments": "bigint"} | REPAYMENT_PROFILE
        self.table = self._table("profiles", schema, replace_by("user_id"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Fully recompute the affected borrowers' profiles, since exact medians need every value."""
        new_instalments_df = get_first_instalments(batch_df)
        self.instalments.upsert(batch_id, new_instalments_df)
        borrowers = _build_borrower_lookup(new_instalments_df)
        history_df = borrowers.matching(
            self.instalments.read_around(borrowers), _BORROWER_KEY
        )
        self.table.upsert(batch_id, build_repayment_profiles(history_df))


def _build_borrower_lookup(batch_df: DataFrame) -> LookupTable:
    return LookupTable.of(batch_df.select(_BORROWER_KEY).distinct())
