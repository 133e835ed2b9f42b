"""Export an MLlib binary random forest to NumPy arrays for scoring in Python workers."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from loanflow.sources.storage import create_scratch_folder


@dataclass(frozen=True)
class PortableForest:
    """Random forest stored as flat node arrays. A leaf's child indices both point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, forest: RandomForestClassificationModel) -> Self:
        """Convert an MLlib model by saving it and reading back its node table."""
        model_path = f"{create_scratch_folder(spark, 'forest')}/model"
        forest.save(model_path)
        nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
        table = nodes.selectExpr(
            "treeID",
            "id",
            "greatest(split.featureIndex, 0) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "IF(leftChild < 0, 0, leftChild - id) AS to_left",
            "IF(rightChild < 0, 0, rightChild - id) AS to_right",
            "impurityStats[1] / (impurityStats[0] + impurityStats[1]) AS share",
        ).toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, ids, feature, threshold, left_offset, right_offset, positive_share = (
            c.to_numpy() for c in table.columns
        )
        indices = np.arange(len(ids))
        return cls(
            indices[ids == 0],
            feature,
            threshold,
            indices + left_offset,
            indices + right_offset,
            positive_share,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.positive_share[nodes].mean(axis=1)
