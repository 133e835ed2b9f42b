"""Tests for tree training on sparse, binned loan features."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pytest import approx

from loanflow.functions.probabilities import log_loss
from loanflow.ml import bins as bins_module
from loanflow.ml import boosting, growing
from loanflow.ml.bins import Bins, fit_bins, to_binary
from loanflow.ml.boosting import BoostedTrees, BoostedTreesModel, BoostingSettings
from loanflow.ml.growing import Growth, bin_loans, grow_trees
from loanflow.ml.trees import Tree, read_trees
from loanflow.ml.vectors import sized_vector

SETTINGS = BoostingSettings(
    learning_rate=0.5, max_rounds=2, stage_rounds=2, max_depth=2
)


@pytest.fixture(autouse=True)
def too_large_for_a_dense_copy(monkeypatch):
    monkeypatch.setattr(boosting, "DENSE_BYTES", 0)


def make_loans(spark, vectors: list, labels: list[int]):
    rows = list(zip(range(len(labels)), vectors, labels))
    loans = spark.createDataFrame(rows, ["listing_id", "features", "label"]).coalesce(2)
    return loans.withColumn(
        "features", sized_vector("features", len(vectors[0]))
    ).cache()


@pytest.fixture(scope="module")
def mixed(spark):
    """Create loans with positive and negative feature values in both dense and sparse vectors."""
    rng = np.random.default_rng(4)
    values = rng.integers(-3, 4, (800, 5)) * (rng.random((800, 5)) < 0.7)
    labels = (values[:, :4] * [1, -1, 2, -2] + rng.normal(size=(800, 4))).argmax(axis=1)
    sparse_vectors = [
        Vectors.sparse(5, np.flatnonzero(row), row[row != 0]) for row in values[400:]
    ]
    vectors = [*map(Vectors.dense, values[:400]), *sparse_vectors]
    return make_loans(spark, vectors, labels.tolist()), values, labels


@pytest.mark.parametrize("impurity", [growing.entropy, growing.gini])
def test_splits_match_mllib_without_sampling(mixed, impurity):
    loans, values, labels = mixed
    loans = loans.selectExpr("*", "1D + listing_id % 3 AS weight")
    weights = 1 + np.arange(800) % 3
    bins = fit_bins(loans, 800, 32, seed=1)
    (tree,) = grow_trees(
        bin_loans(loans, bins), bins, 4, Growth(4, 20, 1, 1, impurity), 1, 1
    )
    classifier = RandomForestClassifier(
        numTrees=1, bootstrap=False, impurity=impurity.__name__
    )
    classifier.setParams(weightCol="weight", maxDepth=4, minInstancesPerNode=20)
    (expected,) = read_trees(classifier.fit(loans), depth=4)
    # MLlib prunes splits whose children predict the same class.
    split_nodes = [
        node for node, column in enumerate(expected.columns) if column is not None
    ]
    assert len(split_nodes) >= 5
    for actual_field, expected_field in zip(tree[:2], expected):
        assert [actual_field[node] for node in split_nodes] == [
            expected_field[node] for node in split_nodes
        ]
    for leaf in tree.reachable_leaves():
        class_totals = np.bincount(labels, weights * (tree.leaves(values) == leaf))
        assert tree.factors[leaf] == approx(class_totals / class_totals.sum())


def test_task_size_limits_apply_without_changing_model(mixed, monkeypatch):
    loans = mixed[0]
    baseline_model = BoostedTrees(SETTINGS).fit(loans)
    for name, value in {
        "MIN_TASK_ROWS": 10,
        "MAX_TASK_ROWS": 100,
        "PASS_BYTES": 1,
    }.items():
        monkeypatch.setattr(growing, name, value)
    binned_df = bin_loans(loans, fit_bins(loans, 800, 32, seed=1))
    assert (
        max(
            size
            for _, size in binned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 140
    )
    for tree, expected in zip(
        BoostedTrees(SETTINGS).fit(loans).trees, baseline_model.trees, strict=True
    ):
        assert tree[:2] == expected[:2]
        assert np.array(tree.factors) == approx(np.array(expected.factors))


def test_wide_matrix_stays_sparse_and_unsampled_columns_can_split(spark, monkeypatch):
    monkeypatch.setattr(bins_module, "QUANTILE_ROWS", 1)
    vectors = [Vectors.sparse(1_000_000, {i % 50 * 20_000: 1.0}) for i in range(1000)]
    loans = make_loans(spark, vectors, [int(i % 50 == 49) for i in range(1000)])
    bins = fit_bins(loans, 1000, 2, seed=1)
    assert bins.thresholds.tolist() == [0.5] * 50
    assert bin_loans(loans, bins).agg(F.sum(F.length("bins"))).first()[0] == 1000
    model = BoostedTrees(
        replace(SETTINGS, max_bins=2, min_leaf_rows=5, column_sample=1)
    ).fit(loans)
    assert model.split_counts() == {980_000: 2}


def test_binned_loss_curve_matches_loss_on_raw_features(mixed, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    monkeypatch.setattr(boosting, "CHECKPOINT_STAGES", 1)
    loans = mixed[0].selectExpr("*", "listing_id % 5 = 0 AS held_out")
    model = BoostedTrees(replace(SETTINGS, max_rounds=4)).fit(loans)
    assert model.curve[3].held_out < model.curve[0].held_out
    for rounds, score in enumerate(model.curve, start=1):
        scored = BoostedTreesModel(model.shares, model.trees[:rounds]).transform(loans)
        losses = dict(scored.groupBy("held_out").agg(log_loss()).collect())
        assert tuple(score) == approx((losses[False], losses[True]))


def test_constant_features_predict_class_priors(spark):
    loans = make_loans(spark, [Vectors.dense(0, 2)] * 100, [0, 1, 1, 1] * 25)
    model = BoostedTrees(SETTINGS, classes=2).fit(loans)
    assert not model.split_counts()
    assert model.transform(loans).first().probs == approx([0.25, 0.75])


@pytest.mark.parametrize(
    ("share", "bootstrap", "visits"),
    [(0.8, False, 2), (1, False, 1), (0.3, False, 1.5), (1, True, 5)],
)
def test_root_histograms_are_exact_with_few_row_visits(
    share, bootstrap, visits, monkeypatch
):
    rng = np.random.default_rng(6)
    settings = Growth(2, 1, share, 1, bootstrap=bootstrap)
    is_set, (labels, weights) = rng.random((2000, 4)) < 0.4, rng.integers(
        3, size=(2, 2000)
    )
    row_seeds, salts = (
        rng.integers(2**64, size=size, dtype=np.uint64) | 1 for size in (2000, 5)
    )
    bin_codes = to_binary(
        is_set.nonzero()[1].astype(np.uint8), is_set.sum(axis=1).cumsum()
    )
    loans = pa.record_batch(
        {"bins": bin_codes, "label": labels, "draw": row_seeds, "weight": weights}
    )
    original_add = growing._add_loans
    visit_counts = []
    monkeypatch.setattr(
        growing,
        "_add_loans",
        lambda *args: original_add(*args) or visit_counts.append(args[-1]),
    )
    bins = Bins(np.arange(4), np.full(4, 0.5))
    roots = [(tree_index, 0) for tree_index in range(5)]
    batches = [loans[:1500], loans[1500:]]
    histograms = growing._node_sums(
        bins, 3, settings, [Tree([], [])] * 5, salts, roots, batches
    )
    bin_indicators = np.column_stack([is_set, np.ones(2000, int)])
    row_stats = np.vstack(
        [np.equal.outer(range(3), labels) * weights * 2**16, np.ones(2000, int)]
    )
    for histogram, salt in zip(histograms, salts, strict=True):
        assert (
            histogram
            == row_stats
            * settings.times_drawn(row_seeds * salt / 2.0**64)
            @ bin_indicators
        ).all()
    assert np.concatenate(visit_counts).sum() == approx(2000 * visits, rel=0.05)
