"""Multiclass boosted trees. MLlib's implementation only supports binary classification.

Each round adds one tree whose leaves hold a factor for each class. A loan's probabilities are the
class priors multiplied by its leaf factors, then normalised. Passes over the data dominate the
cost, so rounds are batched into *stages* that share them:

1. Grow the stage's trees over all features. Each loan is weighted by how much the current model
   underestimates its true class, so the trees split where the model is still wrong.
2. Aggregate the observed and expected weight per leaf and class. Their ratio, shrunk by the
   learning rate, is the leaf factor.
3. If there is a validation set for early stopping, score the stage's rounds in one more aggregation.

All classes share one tree, so the cost barely grows with the number of classes. Only trees,
thresholds and per-node sums are collected to the driver.

MLlib grows the trees when its dense copy of the data is small. Larger matrices are binned and
packed into blocks once for all stages, and their trees are grown on non-zero entries only.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.arrays import array_literal
from loanflow.functions.probabilities import log_loss
from loanflow.functions.repayment import CLASS_COUNT
from loanflow.ml import growing
from loanflow.ml.bins import Bins, fit_bins
from loanflow.ml.blocks import pack_blocks, unpack_blocks
from loanflow.ml.trees import (
    Ensemble,
    Tree,
    apply_trees,
    leaf_totals,
    read_trees,
    with_probabilities,
)
from loanflow.ml.vectors import class_label
from loanflow.ml.weights import with_class_weights
from loanflow.operators.folds import SEED
from loanflow.sources.storage import (
    checkpoint_dataframe,
    read_json_document,
    release_shuffles,
    write_json_document,
)

# Checkpoint interval in stages. Truncating lineage limits recomputation after an executor is lost.
CHECKPOINT_STAGES = 5
# Initial weight for a class absent from the training data, so its probability is not zero.
UNSEEN_CLASS_WEIGHT = 0.1
# Maximum matrix size to train with MLlib, which stores four bytes per feature per row.
DENSE_BYTES = 400 << 20

_TRAINING_FILTER = "NOT held_out AND weight > 0"
_TREE_INPUT_COLUMNS = ("bins", "draw", "probs", "growing_weight")

# Builds an aggregate (lower is better) from a SQL expression for the true class probability. It may
# also reference the ``due_amt`` column.
Metric = Callable[[str], Column]


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are intended for a full training run.

    Attributes:
        patience: stop after this many consecutive rounds without a better validation score.
        row_sample, column_sample: fractions of rows sampled per tree and of features per split.
        smoothing: pseudocount, in units of loan weight, that shrinks each leaf factor towards 1.
        stage_rounds: number of trees per stage. With 1, every tree is fitted to the latest errors.
        max_surprise: cap on the weight multiplier of a poorly predicted loan when growing trees.
    """

    learning_rate: float = 0.05
    max_rounds: int = 10_000
    patience: int = 20
    row_sample: float = 0.8
    column_sample: float = 0.8
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 32
    smoothing: float = 2.0
    stage_rounds: int = 10
    max_surprise: float = 20.0
    seed: int = SEED

    def __post_init__(self):
        # A stage's trees all correct the same errors, so their combined step size must not exceed 1.
        if not 0 < self.learning_rate * self.stage_rounds <= 1:
            raise ValueError(
                "learning_rate times stage_rounds must be above 0 and at most 1"
            )
        if min(self.max_rounds, self.patience, self.smoothing) <= 0:
            raise ValueError("max_rounds, patience and smoothing must be positive")
        if not (0 < self.row_sample <= 1 and 0 < self.column_sample <= 1):
            raise ValueError(
                "row_sample and column_sample must be above 0 and at most 1"
            )
        if self.max_bins < 2 or self.min_leaf_rows < 1 or self.max_depth < 0:
            raise ValueError(
                "max_bins must be at least 2, min_leaf_rows 1 and max_depth 0"
            )


class RoundScore(NamedTuple):
    """Training and validation metrics after one boosting round."""

    fit: float
    held_out: float


class BoostedTreesModel(Model):
    """Fitted boosted trees that add a ``probs`` column computed from ``features``.

    ``curve`` holds the scores of every evaluated round, or is empty if there was no validation set.
    """

    def __init__(
        self,
        shares: Sequence[float],
        trees: Sequence[Tree],
        curve: Sequence[RoundScore] = (),
    ):
        super().__init__()
        self.shares = shares
        self.trees = trees
        self.curve = curve

    @property
    def rounds(self) -> int:
        return len(self.trees)

    @property
    def ensemble(self) -> Ensemble:
        return Ensemble(self.trees, self.shares)

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index across all trees."""
        return Counter(c for tree in self.trees for c in tree.columns if c is not None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_probabilities(dataset, {"probs": self.ensemble})

    def save(self, spark: SparkSession, folder: str) -> None:
        model_data = {"shares": self.shares, "trees": self.trees, "curve": self.curve}
        write_json_document(spark, folder, "boosted_trees", model_data)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        model_data = read_json_document(spark, folder, "boosted_trees")
        curve = [RoundScore(*score) for score in model_data["curve"]]
        return cls(
            model_data["shares"], [Tree(*tree) for tree in model_data["trees"]], curve
        )


class BoostedTrees(Estimator):
    """Fits boosted trees to ``features`` and ``label``.

    The optional ``weight`` column holds sample weights. The optional ``held_out`` column marks
    validation rows, which are not trained on; the model is truncated to their best ``metric`` round.
    """

    def __init__(
        self,
        settings: BoostingSettings = BoostingSettings(),
        classes: int = CLASS_COUNT,
        metric: Metric = log_loss,
    ):
        super().__init__()
        self.settings = settings
        self.classes = classes
        self.metric = metric

    def refitter(
        self, dataset: DataFrame
    ) -> Callable[[Sequence[float]], BoostedTreesModel]:
        """Return a function that fits a model to ``dataset`` with the given class weights.

        Bins do not depend on the weights, so a large matrix is binned once and reused across fits.
        """
        get_binned = cache(
            partial(self._binned, _select_training_columns(dataset.drop("weight")))
        )

        def fit(class_weights: Sequence[float]) -> BoostedTreesModel:
            def get_weighted_binned(row_count: int) -> tuple[Bins, DataFrame]:
                bins, binned_df = get_binned(row_count)
                return bins, with_class_weights(binned_df, class_weights)

            weighted_df = with_class_weights(dataset, class_weights)
            # Zero-weight classes are excluded from training, so they must not affect the bins either.
            all_positive = all(weight > 0 for weight in class_weights)
            return (
                self._boost(weighted_df, get_weighted_binned)
                if all_positive
                else self.fit(weighted_df)
            )

        return fit

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        return self._boost(
            dataset, partial(self._binned, _select_training_columns(dataset))
        )

    def _binned(self, df: DataFrame, row_count: int) -> tuple[Bins, DataFrame]:
        """Fit bins on the ``row_count`` training rows and return them with all rows binned."""
        bins = fit_bins(
            df.filter(_TRAINING_FILTER),
            row_count,
            self.settings.max_bins,
            self.settings.seed,
        )
        return bins, growing.bin_loans(df, bins)

    def _boost(
        self, dataset: DataFrame, get_binned: Callable[[int], tuple[Bins, DataFrame]]
    ) -> BoostedTreesModel:
        df = _select_training_columns(dataset)
        early_stopping = "held_out" in dataset.columns
        train_df = df.filter(_TRAINING_FILTER)
        shares, row_count, mean_weight = self._class_shares(train_df)
        bins = None
        if 4 * row_count * len(train_df.first().features) > DENSE_BYTES:
            bins, df = get_binned(row_count)
        trees, curve, best_round = [], [], 0
        with closing(
            self._stages(df, bins, shares, mean_weight, early_stopping)
        ) as stages:
            for new_trees, scored_df in stages:
                trees += new_trees
                for score in (
                    self._scores(scored_df, len(new_trees)) if early_stopping else ()
                ):
                    curve.append(score)
                    if (
                        best_round == 0
                        or score.held_out < curve[best_round - 1].held_out
                    ):
                        best_round = len(curve)
                    if len(curve) - best_round >= self.settings.patience:
                        return BoostedTreesModel(shares, trees[:best_round], curve)
        return BoostedTreesModel(shares, trees[:best_round] if curve else trees, curve)

    def _stages(
        self,
        df: DataFrame,
        bins: Bins | None,
        shares: Sequence[float],
        mean_weight: float,
        trace: bool,
    ) -> Iterator[tuple[list[Tree], DataFrame]]:
        """Yield each stage's trees and updated DataFrame, keeping the last two versions cached."""
        settings, cached_dfs = self.settings, []
        if bins is None:
            df = df.drop("listing_id").withColumn(
                "probs", array_literal(shares, "double")
            )
            grow = partial(self._grow_dense, shares)
            update = partial(apply_trees, trace=trace)
        else:
            df = pack_blocks(
                growing.with_initial_probabilities(df, shares), _TRAINING_FILTER
            )
            df = self._with_growing_weights(df, shares, mean_weight)
            cached_dfs.append(df.persist())
            grow = partial(self._grow_sparse, bins)
            update = partial(self._advance_sparse, bins, shares, mean_weight)
        try:
            for stage, start_round in enumerate(
                range(0, settings.max_rounds, settings.stage_rounds), 1
            ):
                num_trees = min(
                    settings.stage_rounds, settings.max_rounds - start_round
                )
                trees = self._weigh(*grow(df, num_trees, settings.seed + start_round))
                if len(cached_dfs) > 1:
                    cached_dfs.pop(0).unpersist()
                df = update(df, trees=trees)
                if start_round + num_trees < settings.max_rounds:
                    if stage % CHECKPOINT_STAGES == 0:
                        df = checkpoint_dataframe(df)
                        release_shuffles(df.sparkSession)
                    cached_dfs.append(df.persist())
                yield trees, (
                    df if bins is None else unpack_blocks(df.drop(*_TREE_INPUT_COLUMNS))
                )
        finally:
            for cached_df in reversed(cached_dfs):
                cached_df.unpersist()

    def _class_shares(self, df: DataFrame) -> tuple[list[float], int, float]:
        """Return the weighted class priors, the row count and the mean row weight."""
        class_stats = df.groupBy("label").agg(F.sum("weight"), F.count("*")).collect()
        if not class_stats:
            raise ValueError("There are no loans to fit")
        labels, totals, counts = map(list, zip(*class_stats))
        if not set(labels) <= set(range(self.classes)):
            raise ValueError(f"Labels must run from 0 to {self.classes - 1}")
        weights = np.full(self.classes, UNSEEN_CLASS_WEIGHT)
        weights[labels] = totals
        return (
            (weights / weights.sum()).tolist(),
            sum(counts),
            math.fsum(totals) / sum(counts),
        )

    def _growing_weight(
        self,
        shares: Sequence[float],
        label: Column,
        weight: Column,
        true_probability: Column,
    ) -> Column:
        """Return the sample weight for growing trees, which offsets the current predictions.

        Wherever the model is correct, the weighted classes follow one target distribution, so a split
        has no gain. The target is the class priors with the two largest made equal: MLlib merges sibling
        leaves with the same majority class, so an always-dominant class would collapse the trees.
        """
        capped_shares = np.minimum(shares, sorted(shares)[-2])
        target_share = F.get(
            array_literal((capped_shares / capped_shares.sum()).tolist(), "double"),
            label,
        )
        multiplier = F.try_divide(target_share, true_probability)
        return weight * F.least(multiplier, F.lit(self.settings.max_surprise))

    def _with_growing_weights(
        self, blocks: DataFrame, shares: Sequence[float], mean_weight: float
    ) -> DataFrame:
        def compute_loan_weight(true_probs: Column, index: Column) -> Column:
            loan_cols = (
                F.get("label", index),
                F.get("weight", index),
                F.element_at(true_probs, -1),
            )
            return self._growing_weight(shares, *loan_cols) / mean_weight

        return blocks.withColumn(
            "growing_weight", F.transform("true_probs", compute_loan_weight)
        )

    def _advance_sparse(
        self,
        bins: Bins,
        shares: Sequence[float],
        mean_weight: float,
        blocks: DataFrame,
        trees: Sequence[Tree],
    ) -> DataFrame:
        blocks = growing.update_probabilities(
            blocks.drop("growing_weight"), bins, trees
        )
        return self._with_growing_weights(blocks, shares, mean_weight)

    def _grow_dense(
        self, shares: Sequence[float], df: DataFrame, num_trees: int, seed: int
    ) -> tuple[list[Tree], np.ndarray]:
        """Grow one stage's trees with MLlib and return them with their leaf totals."""
        settings = self.settings
        df = df.filter(_TRAINING_FILTER)
        loan_cols = F.col("label"), F.col("weight"), F.expr("probs[label]")
        weight = self._growing_weight(shares, *loan_cols).alias("weight")
        classifier = RandomForestClassifier(
            weightCol="weight",
            numTrees=num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            impurity="entropy",
            minInstancesPerNode=settings.min_leaf_rows,
            bootstrap=False,
            subsamplingRate=settings.row_sample,
            featureSubsetStrategy=str(float(settings.column_sample)),
            seed=seed,
        )
        forest = classifier.fit(
            df.select("features", class_label("label", self.classes), weight)
        )
        trees = read_trees(forest, settings.max_depth)
        return trees, leaf_totals(df, forest, trees, self.classes)

    def _grow_sparse(
        self, bins: Bins, blocks: DataFrame, num_trees: int, seed: int
    ) -> tuple[list[Tree], np.ndarray]:
        """Grow one stage's trees on binned blocks and return them with their leaf totals."""
        settings = self.settings
        blocks = blocks.filter("fitted")
        weighted_blocks = blocks.selectExpr(
            "bins", "label", "draw", "growing_weight AS weight"
        )
        tree_settings = growing.Growth(
            settings.max_depth,
            settings.min_leaf_rows,
            settings.row_sample,
            settings.column_sample,
        )
        trees = growing.grow_trees_on_blocks(
            weighted_blocks, bins, self.classes, tree_settings, num_trees, seed
        )
        return trees, growing.compute_leaf_totals(blocks, bins, trees, self.classes)

    def _weigh(self, trees: Sequence[Tree], totals: np.ndarray) -> list[Tree]:
        """Set leaf factors to the observed/expected weight ratio, with smoothing and shrinkage."""
        settings = self.settings
        observed, expected = totals + settings.smoothing
        factors = (observed / expected) ** settings.learning_rate
        return [
            tree._replace(factors=leaf_factors.tolist())
            for tree, leaf_factors in zip(trees, factors)
        ]

    def _scores(self, df: DataFrame, num_rounds: int) -> list[RoundScore]:
        """Score a stage's rounds. The result is empty if there were too few loans to hold any out."""
        metrics = F.array(
            *(self.metric(f"true_probs[{index}]") for index in range(num_rounds))
        )
        scores_by_split = dict(df.groupBy("held_out").agg(metrics).collect())
        return [
            RoundScore(*pair)
            for pair in zip(scores_by_split[False], scores_by_split.get(True, ()))
        ]


def _select_training_columns(dataset: DataFrame) -> DataFrame:
    """Select the columns used for boosting, with defaults for missing optional columns."""
    weight = F.col("weight") if "weight" in dataset.columns else F.lit(1)
    held_out = F.col("held_out") if "held_out" in dataset.columns else F.lit(False)
    return dataset.select(
        *(c for c in ("listing_id", "features", "due_amt") if c in dataset.columns),
        F.col("label").cast("int"),
        weight.cast("double").alias("weight"),
        held_out.alias("held_out"),
    )
