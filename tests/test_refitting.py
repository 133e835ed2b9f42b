"""Tests for refitting a model on the same loans with different class weights."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from loanflow.ml import boosting
from loanflow.ml.boosting import BoostedTrees
from loanflow.ml.weights import with_class_weights
from tests.test_growing import SETTINGS, make_loans


@pytest.fixture(autouse=True)
def too_large_for_a_dense_copy(monkeypatch):
    monkeypatch.setattr(boosting, "DENSE_BYTES", 0)


@pytest.fixture(scope="module")
def loans(spark):
    values = np.random.default_rng(9).normal(size=(400, 3))
    return make_loans(
        spark, list(map(Vectors.dense, values)), values.argmax(axis=1).tolist()
    )


def test_refit_matches_training_from_scratch(loans):
    booster = BoostedTrees(SETTINGS, classes=3)
    refit = booster.refitter(loans)
    for weights in ([0.5, 3.0, 1.0], [0.0, 1.0, 2.0], [2.0, 1.0, 0.25]):
        assert (
            refit(weights).ensemble
            == booster.fit(with_class_weights(loans, weights)).ensemble
        )
