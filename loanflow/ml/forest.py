"""Random forest classifier for the repayment classes.

MLlib trains the forest when its dense copy of the data is small, or when the trees have too many
nodes to build a full histogram for each. Otherwise, trees are grown on non-zero entries only.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.repayment import CLASS_COUNT
from loanflow.ml.bins import fit_bins
from loanflow.ml.growing import Growth, bin_loans, gini, grow_trees
from loanflow.ml.trees import Ensemble, Tree, with_probabilities
from loanflow.ml.vectors import class_label
from loanflow.operators.folds import SEED
from loanflow.sources.storage import (
    is_write_complete,
    publishing,
    read_json_document,
    write_json_document,
)

# Approximate size limit per task. MLlib stores four bytes per feature per row, including zeros.
TASK_BYTES = 400 << 20
# Maximum tree depth for the sparse implementation.
MAX_SPARSE_DEPTH = 8


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters as in boosting, except ``column_sample`` is MLlib's ``featureSubsetStrategy``."""

    trees: int = 100
    max_depth: int = 12
    min_leaf_rows: int = 10
    max_bins: int = 32
    column_sample: str = "sqrt"
    seed: int = SEED

    def columns_per_split(self, num_features: int) -> int:
        """Resolve ``column_sample`` to the number of features considered at each split."""
        strategies = {
            "all": num_features,
            "onethird": num_features / 3,
            "sqrt": num_features**0.5,
            "log2": math.log2(num_features),
        }
        strategies["auto"] = strategies["all" if self.trees == 1 else "sqrt"]
        strategy = self.column_sample.lower()
        if strategy in strategies:
            return max(math.ceil(strategies[strategy]), 1)
        return min(
            (
                int(strategy)
                if strategy.isdigit()
                else math.ceil(float(strategy) * num_features)
            ),
            num_features,
        )


class ForestModel(Model):
    """Fitted random forest that adds a ``probs`` column computed from ``features``."""

    def __init__(self, forest: RandomForestClassificationModel | Sequence[Tree]):
        super().__init__()
        self.forest = forest

    @property
    def ensemble(self) -> Ensemble | None:
        """The trees as an ``Ensemble``, or ``None`` if the forest is an MLlib model."""
        return Ensemble(self.forest) if isinstance(self.forest, Sequence) else None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.ensemble:
            return with_probabilities(dataset, {"probs": self.ensemble})
        scored_df = self.forest.transform(dataset)
        return scored_df.select(
            *dataset.columns, vector_to_array("probability").alias("probs")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        with publishing(spark, folder, "forest") as path:
            if isinstance(self.forest, Sequence):
                write_json_document(spark, path, "trees", {"trees": self.forest})
            else:
                self.forest.save(path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        path = f"{folder}/forest"
        if is_write_complete(spark, f"{path}/trees.json"):
            return cls(
                [
                    Tree(*tree)
                    for tree in read_json_document(spark, path, "trees")["trees"]
                ]
            )
        return cls(RandomForestClassificationModel.load(path))


class Forest(Estimator):
    """Fits a forest to ``features`` and ``label``. The model always outputs 33 class probabilities."""

    def __init__(self, settings: ForestSettings = ForestSettings()):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> ForestModel:
        settings = self.settings
        train_df = dataset.select("features", class_label("label", CLASS_COUNT))
        partition_sizes = [
            size
            for _, size in train_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        if not partition_sizes:
            raise ValueError("There are no loans to fit")
        num_features = len(train_df.first().features)
        max_task_rows = max(TASK_BYTES // (4 * num_features), 1)
        if (
            sum(partition_sizes) > max_task_rows
            and 0 < settings.max_depth <= MAX_SPARSE_DEPTH
        ):
            return ForestModel(
                self._grow_sparse(dataset, sum(partition_sizes), num_features)
            )
        if max(partition_sizes) > max_task_rows:
            train_df = _repartition_evenly(
                train_df, sum(partition_sizes), max_task_rows
            )
        classifier = RandomForestClassifier(
            predictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=settings.column_sample,
            seed=settings.seed,
        )
        return ForestModel(classifier.fit(train_df))

    def _grow_sparse(
        self, dataset: DataFrame, row_count: int, num_features: int
    ) -> list[Tree]:
        settings = self.settings
        label_expr = f"""IF(label BETWEEN 0 AND {CLASS_COUNT - 1} AND label % 1 = 0, int(label),
                       raise_error('Labels must run from 0 to {CLASS_COUNT - 1}')) AS label"""
        input_cols = [c for c in ("listing_id", "features") if c in dataset.columns]
        bins = fit_bins(dataset, row_count, settings.max_bins, settings.seed)
        binned_df = bin_loans(
            dataset.selectExpr(*input_cols, label_expr, "1D AS weight"), bins
        )
        feature_fraction = settings.columns_per_split(num_features) / num_features
        tree_settings = Growth(
            settings.max_depth,
            settings.min_leaf_rows,
            1,
            feature_fraction,
            gini,
            bootstrap=True,
        )
        return grow_trees(
            binned_df, bins, CLASS_COUNT, tree_settings, settings.trees, settings.seed
        )


def _repartition_evenly(df: DataFrame, row_count: int, max_task_rows: int) -> DataFrame:
    """Repartition ``row_count`` rows evenly, with at most ``max_task_rows`` per partition."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = df.repartition(
        cores * math.ceil(row_count / (cores * max_task_rows))
    )
    # MLlib's per-tree sampling depends on row order, which is nondeterministic after a shuffle.
    return repartitioned_df.sortWithinPartitions(F.xxhash64("features", "label"))
