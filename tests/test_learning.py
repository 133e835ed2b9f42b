"""Estimator tests on small datasets with known expected results."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pytest import approx

from loanflow.functions.probabilities import log_loss
from loanflow.ml import boosting, preparation
from loanflow.ml.boosting import BoostedTrees, BoostedTreesModel, BoostingSettings
from loanflow.ml.ensembles import OutOfFoldModels
from loanflow.ml.forest import Forest, ForestModel, ForestSettings
from loanflow.ml.missing import encode_missing_values
from loanflow.ml.preparation import Preparation, TagLimits
from loanflow.ml.recipes import THOROUGH, default_budget
from loanflow.ml.selection import FeatureSelectionEstimator, rank_features
from loanflow.ml.trees import read_trees
from loanflow.ml.vectors import sized_vector
from loanflow.session import create_small_dataframe
from tests.support import collect_by_key

SETTINGS = BoostingSettings(
    learning_rate=0.5, max_rounds=4, stage_rounds=2, max_depth=2, column_sample=1.0
)


def make_matrix(spark, rows: list[tuple]):
    schema = "listing_id long, features array<double>, label int, held_out boolean"
    df = create_small_dataframe(spark, rows, schema).withColumn(
        "features", array_to_vector("features")
    )
    return df.withColumn(
        "features", sized_vector("features", len(rows[0][1]))
    ).repartition(2)


@pytest.fixture(scope="module")
def loans(spark):
    """Feature 1 separates labels 0 and 7, rare feature 3 implies label 32, the rest are noise."""
    rng = random.Random(11)
    rows = []
    for i in range(900):
        x = [
            rng.random(),
            rng.choice([-2.0, 3.0]),
            float(rng.random() < 0.1),
            i % 7 == 0,
            1,
        ]
        label = 32 if x[3] else 7 if x[1] > 0 else 0
        rows.append((i, [float(value) for value in x], label, i % 5 == 0))
    return make_matrix(spark, rows).cache()


@pytest.fixture(scope="module")
def boosted(loans):
    return BoostedTrees(SETTINGS).fit(loans)


def collect_predictions(model, loans) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(
        model.transform(loans).select("listing_id", "label", "probs").collect()
    )
    return np.array([row.probs for row in rows]), np.array([row.label for row in rows])


def test_boosting_predicts_labels_and_gives_unseen_classes_nonzero_probability(
    boosted, loans
):
    probs, labels = collect_predictions(boosted, loans.filter("held_out"))
    assert probs.shape[1] == 33 and (probs > 0).all()
    assert probs.sum(axis=1) == approx(1)
    assert (probs.argmax(axis=1) == labels).all()
    assert {1, 3} <= set(boosted.split_counts()) <= {0, 1, 2, 3}


def test_loss_curve_matches_model_loss_after_each_round(boosted, loans):
    assert len(boosted.curve) == 4
    for rounds, score in enumerate(boosted.curve, start=1):
        scored = BoostedTreesModel(boosted.shares, boosted.trees[:rounds]).transform(
            loans
        )
        losses = dict(scored.groupBy("held_out").agg(log_loss()).collect())
        assert tuple(score) == approx((losses[False], losses[True]))


def test_holdout_labels_only_affect_early_stopping(boosted, loans):
    mislabeled_df = loans.withColumn(
        "label", F.expr("IF(held_out, IF(label = 0, 7, 0), label)")
    )
    model = BoostedTrees(replace(SETTINGS, max_rounds=50, patience=2)).fit(
        mislabeled_df
    )
    assert (model.rounds, len(model.curve)) == (1, 3)
    assert [score.fit for score in model.curve] == approx(
        [s.fit for s in boosted.curve[:3]]
    )


def test_sample_weights_shift_predicted_probabilities(loans):
    noise_df = loans.drop("held_out").withColumn("label", F.expr("int(listing_id % 2)"))
    weighted_df = noise_df.withColumn(
        "weight", F.expr("IF(listing_id < 10, 0D, 1 + 2D * label)")
    )
    model = BoostedTrees(replace(SETTINGS, max_rounds=2), classes=2).fit(weighted_df)
    assert collect_predictions(model, noise_df)[0].mean(axis=0) == approx(
        [0.25, 0.75], abs=0.02
    )


def test_checkpointing_preserves_loss_curve_and_leaks_no_cached_rdds(
    spark, boosted, loans, monkeypatch
):
    monkeypatch.setattr(boosting, "CHECKPOINT_STAGES", 1)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert np.array(BoostedTrees(SETTINGS).fit(loans).curve) == approx(
        np.array(boosted.curve)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_rejects_total_stage_learning_rate_above_one():
    with pytest.raises(ValueError, match="at most 1"):
        BoostingSettings(learning_rate=0.5, stage_rounds=3)


def test_save_and_load_preserves_predictions(spark, boosted, loans, tmp_path):
    forest = Forest(ForestSettings(trees=3, max_depth=3)).fit(
        loans.filter("label < 32")
    )
    for model, model_class in ((boosted, BoostedTreesModel), (forest, ForestModel)):
        model.save(spark, str(tmp_path))
        probs, _ = collect_predictions(model_class.load(spark, str(tmp_path)), loans)
        assert probs.shape == (900, 33)
        assert (probs == collect_predictions(model, loans)[0]).all()


def test_single_stage_splits_on_all_informative_rare_features(spark):
    """Features are one-hot over 60 columns; each of the first 24 maps to a distinct label."""
    rows = [
        (i, np.eye(60)[i % 60].tolist(), min(i % 60, 24), False) for i in range(1800)
    ]
    settings = BoostingSettings(
        max_rounds=20, stage_rounds=20, min_leaf_rows=5, column_sample=0.2
    )
    model = BoostedTrees(settings).fit(make_matrix(spark, rows).drop("held_out"))
    assert set(range(24)) <= set(model.split_counts())


def test_extracted_trees_match_mllib_leaf_assignments(loans):
    forest = RandomForestClassifier(
        numTrees=4, maxDepth=4, leafCol="leaves", seed=1
    ).fit(loans)
    rows = forest.transform(loans).select("features", "leaves").collect()
    values = np.array([row.features.toArray() for row in rows])
    for tree_index, tree in enumerate(read_trees(forest, depth=4)):
        leaf_indices = list(tree.reachable_leaves())
        assert tree.leaves(values).tolist() == [
            leaf_indices[int(row.leaves[tree_index])] for row in rows
        ]


def test_selection_keeps_informative_rare_feature_at_lowest_index(spark):
    flags = np.random.default_rng(0).random((1000, 80)) < 0.06
    rows = [
        (i, row.astype(float).tolist(), int(row[0]), False)
        for i, row in enumerate(flags)
    ]
    selector = FeatureSelectionEstimator(MeanLabelEstimator(), SETTINGS, keep=3)
    assert selector.fit(make_matrix(spark, rows).drop("held_out")).positions[0] == 0


def test_trees_distinguish_missing_values_from_mean_and_zero(spark):
    values = [np.nan, -1.0, 0.0, 1.0]
    rows = [(i, [values[i % 4], 1.0], 32 * (i % 4 == 0), False) for i in range(400)]
    encoded_df = encode_missing_values(
        make_matrix(spark, rows).drop("held_out"), numbers=1
    )
    assert collect_by_key(encoded_df, "label", "missing_features") == {0: 0, 32: 1}
    probs, labels = collect_predictions(
        BoostedTrees(SETTINGS).fit(encoded_df), encoded_df
    )
    assert (probs.argmax(axis=1) == labels).all()


def test_default_training_budget_is_thorough(monkeypatch):
    monkeypatch.delenv("LOANFLOW_BUDGET")
    assert default_budget() is THOROUGH
    assert (THOROUGH.stopped.learning_rate, THOROUGH.stopped.max_rounds) == (
        0.05,
        10_000,
    )
    assert (THOROUGH.stopped.patience, THOROUGH.bagged.patience) == (20, 100)


def test_thorough_budget_stops_early_on_random_labels(loans):
    noise_df = loans.withColumn("label", F.expr("pmod(hash(listing_id), 3)"))
    model = BoostedTrees(THOROUGH.stopped).fit(noise_df)
    assert len(model.curve) == model.rounds + 20


class MeanLabelEstimator(Estimator):
    def _fit(self, dataset):
        mean = dataset.agg(F.avg("label")).first()[0]
        return SQLTransformer(
            statement=f"SELECT *, array({mean}D) AS probs FROM __THIS__"
        )


def test_out_of_fold_scoring_excludes_own_fold_and_averages_models_for_new_loans(spark):
    loans = spark.range(5).selectExpr("int(id) AS fold", "4 * id * id AS label")
    models = OutOfFoldModels({"mean": MeanLabelEstimator()}, loans)
    expected = {fold: [30 - fold * fold] for fold in range(5)}
    assert collect_by_key(models.score_training(loans), "fold", "mean") == expected
    assert models.score_new(spark.range(1)).first().mean == [24]


def test_feature_ranking_breaks_ties_by_higher_index(spark):
    rows = enumerate([0.0, 2.0, 0.0, 2.0])
    importances = create_small_dataframe(
        spark, rows, "feature_index int, importance double"
    )
    ranking = collect_by_key(
        rank_features(importances, keep=3),
        "feature_index",
        "importance_rank",
        "selected",
    )
    assert ranking == {3: (1, True), 1: (2, True), 2: (3, True), 0: (4, False)}


@pytest.fixture
def feature_rows(spark):
    rows = [
        (1, 2, 0.0, "b", "7|12|305|12"),
        (2, None, 0.0, "a", None),
        (3, -4, None, None, "12"),
    ]
    schema = "listing_id long, age int, rate double, gender string, taglist string"
    placeholder_columns = {
        name: F.lit(0) for name in preparation.LOAN_COLUMNS if name != "listing_id"
    }
    return create_small_dataframe(spark, rows, schema).withColumns(placeholder_columns)


@pytest.mark.parametrize("fill, age, rate", [(True, -0.25, 0), (False, np.nan, np.nan)])
def test_preparation_produces_expected_vectors(feature_rows, fill, age, rate):
    limits = TagLimits(min_loans=1, size=2)
    model = Preparation(fill, ["age", "rate"], [], ["gender"], limits).fit(feature_rows)
    assert model.feature_names == [
        "age",
        "rate",
        "gender=a",
        "gender=b",
        "tag=12",
        "tag=305",
    ]
    vectors = collect_by_key(model.transform(feature_rows), "listing_id", "features")
    np.testing.assert_array_equal(
        [vectors[i].toArray() for i in (1, 2, 3)],
        [[0.5, 0, 0, 1, 2, 1], [age, 0, 1, 0, 0, 0], [-1, rate, 0, 0, 1, 0]],
    )


def test_preparation_rejects_too_many_categories(feature_rows, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_INDICATORS", 2)
    with pytest.raises(ValueError, match="categories"):
        Preparation(scaled=["age"], unscaled=[], categorical=["listing_id"]).fit(
            feature_rows
        )
