"""A persisted feature table that is updated incrementally with each input batch."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.features.behavior import aggregate_daily_behavior
from loanflow.features.repayments import get_first_instalments
from loanflow.features.table import (
    borrower_histories,
    build_features,
    priced_loans,
    with_history_features,
)
from loanflow.operators.lookup import LookupTable
from loanflow.operators.timeline import History
from loanflow.session import run_concurrently
from loanflow.sources.schemas import BEHAVIOR_COUNTS, FEATURE_TABLE, INPUT_TABLES
from loanflow.sources.storage import checkpoint_dataframe
from loanflow.sources.stored_table import StoredTable, add_up_by, replace_by
from loanflow.sources.tables import FeatureInputs

_MONTH_EXPR = "trunc(auditing_date, 'month')"
_PRICING_STRUCT_EXPR = "struct(term, rate, principal, cohort_rate)"
_BORROWER_DAY_SCHEMA = {"user_id": "bigint", "event_date": "date"}


class FeatureStore:
    """The feature table plus ``added_in``, the ID of the batch that inserted each loan.

    Daily event counts and first-instalment records are also stored, both sorted by borrower, so
    historical behaviour and repayment logs never need to be rescanned.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = FEATURE_TABLE | {"added_in": "int"}
        # Borrower and date are immutable; using them as merge keys enables predicate pushdown.
        merge_fn = replace_by("listing_id", "user_id", "auditing_date")
        self.table = StoredTable(
            spark, f"{base_dir}/features", schema, merge_fn, sorted_by="listing_id"
        )
        self.daily_counts = StoredTable(
            spark,
            f"{base_dir}/daily_counts",
            _BORROWER_DAY_SCHEMA | dict.fromkeys(BEHAVIOR_COUNTS, "bigint"),
            add_up_by(*_BORROWER_DAY_SCHEMA),
            sorted_by="user_id",
        )
        self.instalments = StoredTable(
            spark,
            f"{base_dir}/instalments",
            INPUT_TABLES["user_repay_logs"],
            sorted_by="user_id",
        )

    def create(self, inputs: FeatureInputs) -> None:
        """Write the features for ``inputs`` as batch 0, unless that batch already exists."""
        if not self.table.has(0):
            self._take_in_logs(0, inputs)
            self.table.upsert(
                0, build_features(inputs).withColumn("added_in", F.lit(0))
            )

    def merge(
        self, batch_id: int, prior_inputs: FeatureInputs, batch: FeatureInputs
    ) -> None:
        """Upsert features for the batch's loans and any stored loans it may affect.

        ``prior_inputs`` holds all earlier rows; its behaviour and repayment logs are not read. The
        feature update is atomic and idempotent per ``batch_id``. An interrupted merge must be
        retried before merging the next batch.
        """
        if self.table.has(batch_id):
            return
        self._take_in_logs(batch_id, batch)
        inputs = prior_inputs.union(batch)
        stale = checkpoint_dataframe(self._stale_loans(inputs, batch)).fillna(
            {"added_in": batch_id}
        )
        borrowers = LookupTable.of(stale.select("user_id").distinct())
        self.table.upsert(
            batch_id, with_history_features(stale, self._histories(inputs, borrowers))
        )

    def last_delivery(self) -> int | None:
        return self.table.last_change()

    def read(self) -> DataFrame:
        """Read the features, with ``is_new`` flagging loans inserted by the latest batch."""
        is_new = F.col("added_in") == self.last_delivery()
        return self.table.read().withColumn("is_new", is_new).drop("added_in")

    def _take_in_logs(self, batch_id: int, batch: FeatureInputs) -> None:
        writes = [
            partial(
                self.daily_counts.upsert,
                batch_id,
                aggregate_daily_behavior(batch.user_behavior_logs),
            ),
            partial(
                self.instalments.upsert,
                batch_id,
                get_first_instalments(batch.user_repay_logs),
            ),
        ]
        run_concurrently(self.table.spark, writes)

    def _histories(
        self, inputs: FeatureInputs, borrowers: LookupTable
    ) -> list[History]:
        """Build histories for at least ``borrowers``, using stored tables instead of raw logs."""
        prefilter = partial(borrowers.prefilter, keys=["user_id"])
        inputs = inputs._replace(
            user_repay_logs=self.instalments.read_around(borrowers)
        )
        daily_counts = prefilter(self.daily_counts.read_around(borrowers))
        return borrower_histories(
            FeatureInputs(*map(prefilter, inputs)), daily_counts=daily_counts
        )

    def _stale_loans(self, inputs: FeatureInputs, batch: FeatureInputs) -> DataFrame:
        """Return new loans and those whose borrower data, listing terms or cohort rate changed.

        Pricing columns are recomputed only for months with a new loan or listing. Other loans keep
        their stored values.
        """
        user_ids = reduce(DataFrame.union, (df.select("user_id") for df in batch))
        affected_users = LookupTable.of(
            user_ids.distinct().withColumn("touched", F.lit(True))
        )
        stored = self.table.read()
        new_listing_ids = LookupTable.of(batch.listing_info.select("listing_id"))
        matched_loans = new_listing_ids.matching(stored, ["listing_id"])
        changed_dfs = (batch.loan_train, batch.loan_test, matched_loans)
        months = reduce(
            DataFrame.union, (df.selectExpr(_MONTH_EXPR) for df in changed_dfs)
        ).distinct()
        needs_repricing = F.expr(_MONTH_EXPR).isin(
            [month for (month,) in months.collect()]
        )

        train = inputs.loan_train.filter(needs_repricing)
        test = inputs.loan_test.filter(needs_repricing)
        old_pricing = stored.filter(needs_repricing).selectExpr(
            "listing_id", "added_in", f"{_PRICING_STRUCT_EXPR} AS old"
        )
        repriced = (
            priced_loans(inputs._replace(loan_train=train, loan_test=test))
            .join(old_pricing, "listing_id", "left")
            .withColumn("moved", F.expr(f"old IS DISTINCT FROM {_PRICING_STRUCT_EXPR}"))
            .drop("old")
        )
        not_repriced = (
            stored.filter(~needs_repricing)
            .withColumn("moved", F.lit(False))
            .select(repriced.columns)
        )
        loans = affected_users.attach(repriced.union(not_repriced), ["user_id"])
        return loans.filter("touched OR moved").drop("touched", "moved")
