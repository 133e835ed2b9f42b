"""Streaming forecasts for newly originated loans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanflow.features.loans import with_day_term
from loanflow.forecasting.cashflow import aggregate_daily_totals
from loanflow.functions.repayment import OVERDUE_CLASS
from loanflow.ml.boosting import BoostedTrees, BoostedTreesModel
from loanflow.ml.preparation import Preparation, PreparationModel
from loanflow.ml.shares import ClassShares
from loanflow.operators.lookup import LookupTable
from loanflow.session import temporary_setting
from loanflow.sources.schemas import INPUT_TABLES
from loanflow.sources.storage import list_complete_subfolders, materialize_to_parquet
from loanflow.sources.stored_table import replace_by
from loanflow.streaming.jobs import UpsertJob


class ExpectedCash(UpsertJob):
    """Maintains daily open-loan counts and expected cash flow from class shares per ``day_term``.

    The running totals are a streaming aggregation with one state row per calendar day. Each
    micro-batch commits one file per state partition, and the state is small, so
    ``state_partitions`` can stay low.
    """

    name = "expected_cash"
    source = "loan_test"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model: ClassShares,
        state_partitions: int = 2,
    ):
        super().__init__(spark, base_dir)
        self.model = model
        self.state_partitions = state_partitions
        schema = {"repay_date": "date", "loans": "bigint", "expected_amt": "double"}
        self.table = self._table("days", schema, replace_by("repay_date"))

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        # A streaming query captures the session config at startup, so a temporary override suffices.
        num_partitions = str(self.state_partitions)
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", num_partitions
        ):
            return super().start(stream_df, **trigger)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # A replayed batch must still be evaluated, or the aggregation state would miss it.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_id, batch_df)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = aggregate_daily_totals(self.model.predict(with_day_term(stream_df)))
        return super()._writer(totals_df).outputMode("update")


def save_scorer(features: DataFrame, booster: BoostedTrees, model_dir: str) -> None:
    """Fit a preprocessor and a model on the labelled rows of a feature table, and save both."""
    train_df = features.filter("label IS NOT NULL")
    preprocessor = Preparation().fit(train_df)
    model = booster.fit(
        materialize_to_parquet(
            preprocessor.transform(train_df).select("features", "label")
        )
    )
    preprocessor.save(features.sparkSession, model_dir)
    model.save(features.sparkSession, model_dir)


def has_scorer(spark: SparkSession, model_dir: str) -> bool:
    """Return whether both the preprocessor and the model were fully written."""
    return len(list_complete_subfolders(spark, model_dir)) == 2


class ModelScoring(UpsertJob):
    """Scores new loans with the preprocessor and model saved by ``save_scorer``.

    ``features`` is called for every micro-batch and returns the current feature table, e.g.
    ``FeatureStore.read``. Loans without a feature row stay pending and are retried in each
    subsequent batch.
    """

    name = "model_scoring"
    source = "loan_test"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        model_dir: str,
        features: Callable[[], DataFrame],
    ):
        super().__init__(spark, base_dir)
        self.preparation = PreparationModel.load(spark, model_dir)
        self.model = BoostedTreesModel.load(spark, model_dir)
        self.features = features
        schema = {
            "listing_id": "bigint",
            "due_amt": "double",
            "probs": "array<double>",
            "expected_amt": "double",
        }
        self.table = self._table("scores", schema)
        self.waiting = self._table(
            "waiting", INPUT_TABLES[self.source] | {"after_batch": "bigint"}
        )

    def score(self, features: DataFrame) -> DataFrame:
        return self.model.transform(self.preparation.transform(features)).selectExpr(
            "listing_id",
            "due_amt",
            "probs",
            f"due_amt * (1 - probs[{OVERDUE_CLASS}]) AS expected_amt",
        )

    def held_back(self) -> DataFrame:
        """Return the pending loans, which had no feature row as of the last batch."""
        return self._waiting_after(self.waiting.last_change())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score new and pending loans, and record those that remain unscored.

        The pending set is derived from the stored scores, so a replay stays consistent even if
        more features have arrived in the meantime.
        """
        loans = LookupTable.of(batch_df.unionByName(self._waiting_after(batch_id - 1)))
        min_id, max_id = loans.table.agg(
            F.min("listing_id"), F.max("listing_id")
        ).first()
        # IDs increase over time, so this range filter lets the scans skip files of older loans.
        in_range = F.col("listing_id").between(min_id, max_id)
        features_df = loans.matching(self.features().filter(in_range), ["listing_id"])
        self.table.upsert(batch_id, self.score(features_df))
        unscored_df = loans.table.join(
            self.table.read().filter(in_range), "listing_id", "left_anti"
        )
        self.waiting.upsert(
            batch_id, unscored_df.selectExpr("*", f"{batch_id}L AS after_batch")
        )

    def _waiting_after(self, batch_id: int | None) -> DataFrame:
        return (
            self.waiting.read()
            .filter(F.col("after_batch") == batch_id)
            .drop("after_batch")
        )
