"""Tests for scoring loans from the non-zero entries of their feature vectors."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.linalg import Vectors
from pytest import approx

from loanflow.ml import trees
from loanflow.ml.boosting import BoostedTreesModel
from loanflow.ml.ensembles import AveragedModel
from loanflow.ml.forest import ForestModel
from loanflow.ml.trees import Tree
from tests.test_growing import make_loans

TREES = [
    Tree([1], [-0.5], [[0.2, 0.8], [0.5, 0.5]]),
    Tree([3], [1.0], [[0.4, 0.6], [0.9, 0.1]]),
]
FOREST = ForestModel(TREES)
BOOSTED = BoostedTreesModel([0.5, 0.5], TREES)
BY_FOREST = np.array([0.55, 0.45, 0.7])
BY_BOOSTING = np.array([9 / 13, 0.4, 0.9])


@pytest.fixture(scope="module")
def loans(spark):
    sparse_vectors = [
        Vectors.sparse(6, entries) for entries in ({}, {0: -4, 3: 2, 5: -1})
    ]
    return make_loans(
        spark, [Vectors.dense(7, -1, 0, 2, 0, 9), *sparse_vectors], [0, 1, 0]
    )


def predict_first_class_probs(model, loans) -> list[float]:
    scored_df = model.transform(loans)
    assert scored_df.columns == [*loans.columns, "probs"]
    return [loan.probs[0] for loan in scored_df.orderBy("listing_id").collect()]


@pytest.mark.parametrize(
    ("model", "expected"), [(FOREST, BY_FOREST), (BOOSTED, BY_BOOSTING)]
)
def test_scores_are_correct_and_buffered(spark, loans, model, expected, monkeypatch):
    original_buffer_fn = trees.held_back_arrays
    buffered_count = spark.sparkContext.accumulator(0)

    def count_and_buffer(arrays):
        return original_buffer_fn(
            buffered_count.add(len(array)) or array for array in arrays
        )

    monkeypatch.setattr(trees, "held_back_arrays", count_and_buffer)
    assert predict_first_class_probs(model, loans) == approx(expected)
    assert buffered_count.value >= 3


def test_rejects_vectors_with_too_few_features(spark):
    short_vector_df = make_loans(spark, [Vectors.sparse(3, {1: 1.0})], [0])
    with pytest.raises(PythonException, match="at least 4 features"):
        FOREST.transform(short_vector_df).collect()


def test_ensemble_scores_in_a_single_udf_call(loans, capsys):
    model = AveragedModel([FOREST, BOOSTED, BoostedTreesModel([0.3, 0.7], [])])
    assert predict_first_class_probs(model, loans) == approx(
        (BY_FOREST + BY_BOOSTING + 0.3) / 3
    )
    model.transform(loans).explain()
    (udf_node,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "ArrowEvalPython" in line
    )
    assert udf_node.count("scored(") == 1
