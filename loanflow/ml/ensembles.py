"""Ensemble models. Independent fits run concurrently, each distributed across the whole cluster."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.arrays import elementwise_mean
from loanflow.functions.probabilities import blend_overdue
from loanflow.functions.repayment import CLASS_COUNT, OVERDUE_CLASS
from loanflow.ml.boosting import BoostedTrees, BoostingSettings
from loanflow.ml.trees import with_probabilities
from loanflow.ml.vectors import sized_vector
from loanflow.operators.folds import (
    NUM_FOLDS,
    with_contiguous_folds,
    with_stratified_folds,
)
from loanflow.session import run_concurrently
from loanflow.sources.storage import checkpoint_dataframe


class AveragedModel(Model):
    """Adds a ``probs`` column that averages the predictions of its ``members``."""

    def __init__(self, members: Sequence[Model]):
        super().__init__()
        self.members = members

    def _transform(self, dataset: DataFrame) -> DataFrame:
        members = {
            f"member_{index}": member for index, member in enumerate(self.members)
        }
        scored_df = _score_with_models(dataset, members)
        return scored_df.select(
            *dataset.columns, elementwise_mean(list(members)).alias("probs")
        )


class Bagging(Estimator):
    """Fits one boosted model per stratified fold, holding that fold out for early stopping."""

    def __init__(self, booster: BoostedTrees, folds: int = NUM_FOLDS):
        super().__init__()
        self.booster = booster
        self.folds = folds

    def _fit(self, dataset: DataFrame) -> AveragedModel:
        loans = with_stratified_folds(
            dataset, folds=self.folds, seed=self.booster.settings.seed
        )
        fit_tasks = [
            partial(
                self.booster.fit, loans.withColumn("held_out", F.col("fold") == fold)
            )
            for fold in range(self.folds)
        ]
        return AveragedModel(run_concurrently(dataset.sparkSession, fit_tasks))


class OutOfFoldModels:
    """Fits each base estimator once per ``fold``, excluding that fold from training.

    Both scoring methods add one probability column per estimator, named after that estimator.
    """

    def __init__(
        self,
        estimators: Mapping[str, Estimator],
        loans: DataFrame,
        folds: int = NUM_FOLDS,
    ):
        keys = [(fold, name) for fold in range(folds) for name in estimators]
        fit_tasks = [
            partial(estimators[name].fit, loans.filter(f"fold != {fold}"))
            for fold, name in keys
        ]
        self.names = list(estimators)
        self.by_fold = [{} for _ in range(folds)]
        for (fold, name), model in zip(
            keys, run_concurrently(loans.sparkSession, fit_tasks)
        ):
            self.by_fold[fold][name] = model

    def score_training(self, loans: DataFrame) -> DataFrame:
        """Score each training loan with the models that were trained without its fold."""
        score_tasks = [
            partial(_score_with_models, loans.filter(f"fold = {fold}"), models)
            for fold, models in enumerate(self.by_fold)
        ]
        return reduce(
            DataFrame.unionByName, run_concurrently(loans.sparkSession, score_tasks)
        )

    def score_new(self, loans: DataFrame) -> DataFrame:
        """Score unseen loans by averaging each estimator's predictions across folds."""
        averaged_models = {
            name: AveragedModel([models[name] for models in self.by_fold])
            for name in self.names
        }
        return _score_with_models(loans, averaged_models)


class StackedModel(Model):
    def __init__(self, first_level: OutOfFoldModels, second_level: Model):
        super().__init__()
        self.first_level = first_level
        self.second_level = second_level

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base_probs_df = self.first_level.score_new(dataset).withColumnRenamed(
            "features", "_own"
        )
        scored_df = self.second_level.transform(
            _assemble_probability_features(base_probs_df, self.first_level.names)
        )
        return scored_df.withColumn("features", F.col("_own")).select(
            *dataset.columns, "probs"
        )


class Stacking(Estimator):
    """Fits ``second_level`` using only the out-of-fold probabilities of ``bases`` as features."""

    def __init__(
        self,
        bases: Mapping[str, Estimator],
        second_level: Estimator,
        folds: int = NUM_FOLDS,
    ):
        super().__init__()
        self.bases = bases
        self.second_level = second_level
        self.folds = folds

    def _fit(self, dataset: DataFrame) -> StackedModel:
        loans = with_contiguous_folds(dataset, self.folds)
        first_level = OutOfFoldModels(self.bases, loans, self.folds)
        base_probs_df = _assemble_probability_features(
            first_level.score_training(loans), first_level.names
        )
        second_level = self.second_level.fit(
            checkpoint_dataframe(base_probs_df.select("features", "label"))
        )
        return StackedModel(first_level, second_level)


class BlendedModel(Model):
    """Blends the overdue probabilities of ``classes`` and ``overdue``, giving the latter ``weight``."""

    def __init__(self, classes: Model, overdue: Model, weight: float = 0.5):
        super().__init__()
        self.classes = classes
        self.overdue = overdue
        self.weight = weight

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = _score_with_models(
            dataset, {"by_class": self.classes, "binary": self.overdue}
        )
        blended_probs = blend_overdue("by_class", "binary[1]", self.weight)
        return scored_df.select(*dataset.columns, blended_probs.alias("probs"))


class Blending(Estimator):
    """Fits two boosted models: one for all 33 classes and a binary overdue-vs-rest model."""

    def __init__(self, settings: BoostingSettings, weight: float = 0.5):
        super().__init__()
        self.settings = settings
        self.weight = weight

    def _fit(self, dataset: DataFrame) -> BlendedModel:
        fit_tasks = [
            partial(BoostedTrees(self.settings).fit, dataset),
            partial(
                BoostedTrees(self.settings, classes=2).fit,
                with_binary_overdue_label(dataset),
            ),
        ]
        return BlendedModel(
            *run_concurrently(dataset.sparkSession, fit_tasks), self.weight
        )


def with_binary_overdue_label(loans: DataFrame) -> DataFrame:
    """Set ``label`` to 1 for overdue loans and 0 otherwise."""
    return loans.withColumn("label", F.expr(f"int(label = {OVERDUE_CLASS})"))


def _score_with_models(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a probability column named after each model, in one pass and without a join."""
    ensembles = {
        name: ensemble
        for name, m in models.items()
        if (ensemble := getattr(m, "ensemble", None))
    }
    scored_df = with_probabilities(rows, ensembles) if ensembles else rows
    for name, model in models.items():
        if name not in ensembles:
            scored_df = model.transform(scored_df).withColumnRenamed("probs", name)
    return scored_df


def _assemble_probability_features(
    rows: DataFrame, probability_cols: Sequence[str]
) -> DataFrame:
    assembled_df = rows.withColumn(
        "features", array_to_vector(F.concat(*probability_cols))
    )
    num_features = CLASS_COUNT * len(probability_cols)
    return assembled_df.withColumn("features", sized_vector("features", num_features))
