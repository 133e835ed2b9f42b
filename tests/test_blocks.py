"""Tests for packing loans into blocks and the tree training passes that read them."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pytest import approx

from loanflow.functions.probabilities import amount_error
from loanflow.ml import boosting, forest, growing
from loanflow.ml.blocks import pack_blocks, unpack_blocks
from loanflow.ml.boosting import BoostedTrees, BoostedTreesModel
from loanflow.ml.forest import Forest, ForestSettings
from tests.test_growing import SETTINGS, make_loans


@pytest.fixture(autouse=True)
def too_large_for_a_dense_copy(monkeypatch):
    monkeypatch.setattr(boosting, "DENSE_BYTES", 0)
    monkeypatch.setattr(forest, "TASK_BYTES", 0)


@pytest.fixture(scope="module")
def loans(spark):
    features = np.random.default_rng(5).integers(-2, 3, (600, 3))
    return make_loans(
        spark, list(map(Vectors.dense, features)), features.argmax(axis=1).tolist()
    )


def test_blocks_preserve_all_loans_and_separate_training_rows(spark):
    rows = [
        (1, True, Decimal("1.25"), b"a"),
        (2, None, None, b""),
        (None, False, None, None),
    ] * 2
    loans = spark.createDataFrame(
        rows, "id long, known boolean, due decimal(8, 2), bins binary"
    )
    blocks = pack_blocks(loans.repartition(4, "id"), "known")
    assert sorted(map(tuple, unpack_blocks(blocks).collect()), key=str) == sorted(
        rows, key=str
    )
    assert [loan.id for loan in unpack_blocks(blocks.filter("fitted")).collect()] == [
        1,
        1,
    ]


@pytest.mark.parametrize(
    "estimator", [BoostedTrees(SETTINGS), Forest(ForestSettings(2, 2))]
)
def test_training_passes_read_blocks_instead_of_individual_loans(
    loans, estimator, monkeypatch
):
    original_summed, row_counts = growing._summed, []

    def summed_spy(rows, *args):
        row_counts.append(rows.count())
        return original_summed(rows, *args)

    monkeypatch.setattr(growing, "_summed", summed_spy)
    estimator.fit(loans)
    assert set(row_counts) == {1}


def test_weighted_model_is_independent_of_block_size_and_reports_correct_amount_error(
    spark, loans
):
    loans = loans.selectExpr(
        "*",
        "listing_id % 5 = 0 AS held_out",
        "listing_id % 3 AS weight",
        "nullif(listing_id % 7, 0) * 10D AS due_amt",
    )
    booster = BoostedTrees(SETTINGS, metric=amount_error)
    model = booster.fit(loans)
    spark.conf.set(batch_size_key := "spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        assert booster.fit(loans).trees == model.trees
    finally:
        spark.conf.unset(batch_size_key)
    scored = BoostedTreesModel(model.shares, model.trees).transform(loans)
    errors = dict(scored.groupBy("held_out").agg(amount_error()).collect())
    assert tuple(model.curve[model.rounds - 1]) == approx((errors[False], errors[True]))
