"""Random forest tests on inputs too large to fit in one task as a dense matrix."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanflow.ml import forest
from loanflow.ml.forest import Forest, ForestSettings


@pytest.fixture
def loans(spark, monkeypatch):
    """Create 600 loans in one partition and cap tasks at 100. Feature 0 determines the label."""
    monkeypatch.setattr(forest, "TASK_BYTES", 100 * 2 * 4, raising=False)
    df = spark.range(600, numPartitions=1).selectExpr("id", "int(id % 3 * 16) AS label")
    return df.withColumn(
        "features", array_to_vector(F.expr("array(id % 3 - 1D, id % 7)"))
    )


def test_deep_trees_train_with_bounded_partition_sizes(loans, monkeypatch):
    original_fit = RandomForestClassifier.fit
    partition_sizes = []

    def spy_fit(classifier, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    scored = Forest(ForestSettings(trees=2)).fit(loans).transform(loans).collect()
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 100
    assert all(np.argmax(row.probs) == row.label for row in scored)


def test_shallow_trees_need_no_dense_copy_and_can_be_saved(
    spark, loans, monkeypatch, tmp_path
):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    Forest(ForestSettings(trees=3, max_depth=3)).fit(loans).save(spark, str(tmp_path))
    scored = forest.ForestModel.load(spark, str(tmp_path)).transform(loans)
    assert scored.columns == [*loans.columns, "probs"]
    assert all(row.probs == np.eye(33)[row.label].tolist() for row in scored.collect())
