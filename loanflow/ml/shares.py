"""Baseline model that predicts the class distribution of training loans with the same key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.functions.repayment import CLASS_COUNT
from loanflow.operators.folds import NUM_FOLDS
from loanflow.operators.lookup import LookupTable


@dataclass(frozen=True)
class ClassShares:
    """Repayment class distribution for each value of ``key``.

    Loans with a null or unseen key fall back to the overall training distribution, which is stored
    under a null key. One table can hold multiple models, identified by the ``scope`` columns.
    """

    shares: LookupTable
    key: str
    scope: Sequence[str] = ()

    @classmethod
    def fit(cls, loans: DataFrame, key: str) -> Self:
        return cls._from_counts(loans.select(key, "label", F.lit(1).alias("n")), key)

    @classmethod
    def fit_without_each_fold(
        cls, loans: DataFrame, key: str, num_folds: int = NUM_FOLDS
    ) -> Self:
        """Fit one model per ``fold`` on the loans in all other folds."""
        other_folds = F.expr(
            f"explode(array_remove(sequence(0, {num_folds - 1}), fold))"
        )
        counts_df = loans.select(
            key, "label", F.lit(1).alias("n"), other_folds.alias("fold")
        )
        return cls._from_counts(counts_df, key, ["fold"])

    @classmethod
    def fit_before_each_month(cls, loans: DataFrame, key: str) -> Self:
        """Fit one model per ``auditing_month`` on the loans due before the start of that month."""
        months_df = (
            loans.select("auditing_month")
            .distinct()
            .agg(F.collect_list("auditing_month"))
        )
        counts_df = (
            loans.groupBy(key, "label", F.last_day("due_date").alias("due_by"))
            .agg(F.count("*").alias("n"))
            .withColumn("months", months_df.scalar())
            .withColumn(
                "auditing_month", F.expr("explode(filter(months, m -> due_by < m))")
            )
        )
        return cls._from_counts(counts_df, key, ["auditing_month"])

    @classmethod
    def _from_counts(
        cls, counts_df: DataFrame, key: str, scope: Sequence[str] = ()
    ) -> Self:
        rollup_keys = F.expr(f"explode(array_distinct(array({key}, NULL)))")
        shares_df = (
            counts_df.withColumn(key, rollup_keys)
            .groupBy(*scope, key, "label")
            .agg(F.sum("n").alias("n"))
            .groupBy(*scope, key)
            .agg(
                F.expr("sum(n) AS fitted_loans"),
                F.expr("map_from_entries(collect_list(struct(label, n))) AS sizes"),
            )
            .selectExpr(
                *scope,
                key,
                "fitted_loans",
                f"""transform(sequence(0, {CLASS_COUNT - 1}),
                              k -> coalesce(sizes[k], 0) / fitted_loans) AS probs""",
            )
        )
        return cls(LookupTable.of(shares_df), key, scope)

    def overall(self) -> LookupTable:
        """Return each model's ``fitted_loans`` and its class priors as ``overall_probs``."""
        return self.shares.reduced(
            lambda df: df.filter(f"{self.key} IS NULL").selectExpr(
                *self.scope, "fitted_loans", "probs AS overall_probs"
            )
        )

    def predict(
        self, loans: DataFrame, spread_by: Sequence[str] = ("listing_id",)
    ) -> DataFrame:
        """Add ``probs`` and ``overall_probs``. Both are null if the model had no training loans."""
        if self.scope:
            loans = self.overall().attach(loans, self.scope, spread_by)
        else:
            overall_row = self.shares.table.filter(f"{self.key} IS NULL").first()
            probs = overall_row.probs if overall_row else [None] * CLASS_COUNT
            loans = loans.withColumn("overall_probs", array_literal(probs, "double"))
        probs_lookup = self.shares.reduced(lambda df: df.drop("fitted_loans"))
        return probs_lookup.attach(
            loans, [*self.scope, self.key], spread_by
        ).withColumn("probs", F.coalesce("probs", "overall_probs"))

    def predict_by_all_folds(
        self, loans: DataFrame, num_folds: int = NUM_FOLDS
    ) -> DataFrame:
        """Add ``probs`` averaged over all fold models, computed once per distinct key."""
        keys_df = loans.select(self.key).distinct()
        per_fold_df = keys_df.withColumn(
            "fold", F.expr(f"explode(sequence(0, {num_folds - 1}))")
        )
        means_sql = ", ".join(f"avg(probs[{k}])" for k in range(CLASS_COUNT))
        # Wrap the key in a struct to make the join null-safe.
        join_key = F.struct(self.key).alias("_value")
        means_df = (
            self.predict(per_fold_df, spread_by=[self.key])
            .groupBy(join_key)
            .agg(F.expr(f"array({means_sql}) AS probs"))
        )
        return (
            LookupTable.of(means_df)
            .attach(loans.select("*", join_key), ["_value"])
            .drop("_value")
        )
