"""Tests for the rule-based and weakly supervised quality filters, using synthetic text."""

import random

import numpy as np
import pytest
from pytest import approx

from loanflow.llm.isolation_forest import IsolationForest
from loanflow.llm.quality_rules import apply_quality_rules, calibrate_threshold
from loanflow.llm.text_statistics import compute_text_statistics
from loanflow.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel, QualityScorer
from loanflow.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text[:30] * 40,
    lambda text: text[:40],
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which every fifth document is corrupted."""
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(60, 400)) for _ in range(600)]
    return make_documents(
        spark,
        ((n, t if n % 5 else TEXT_CORRUPTIONS[n % 4](t)) for n, t in enumerate(texts)),
    )


def test_text_statistics_match_hand_computed_values(spark):
    text = "a b c é#\n\n \na b c é#\nA b c\r\n \n<&>"
    stats = compute_text_statistics(make_documents(spark, [(1, text)])).first()
    assert (stats.n_words, stats.word_chars, stats.n_symbols) == (12, 16, 5)
    assert (stats.n_lines, stats.n_dup_lines) == (4, 1)
    assert (stats.n_repeat_words, stats.n_unique_words) == (8, 2)


def test_isolation_forest_detects_outliers_in_varying_and_constant_features():
    points = np.random.default_rng(0).normal(size=(500, 3)) * [1, 1, 0]
    forest = IsolationForest.fit(points)
    outlier_scores = forest.scores(np.array([[15.0, 0, 0], [0, 0, 0.1]]))
    assert outlier_scores.min() > np.quantile(forest.scores(points), 0.99)


def test_threshold_is_midpoint_that_minimizes_misclassifications(spark):
    rows = [(0.2, 0), (0.3, 1), (0.4, 1), (0.5, 1), (0.75, 0), (0.8, 0), (0.9, 1)]
    labelled = create_small_dataframe(spark, rows, "anomaly_score double, label int")
    assert calibrate_threshold(labelled) == approx(0.625)
    assert calibrate_threshold(labelled.filter("label = 1")) == 1


def test_rules_classify_unlabelled_documents_correctly(spark, corpus):
    labels = create_small_dataframe(
        spark, [(n, int(n % 5 > 0)) for n in range(300)], LABELS_SCHEMA
    )
    predictions = apply_quality_rules(corpus, labels).filter("doc_id >= 300")
    assert collect_by_key(predictions, "doc_id", "kept") == {
        n: n % 5 > 0 for n in range(300, 600)
    }
    assert predictions.filter("NOT kept AND NOT base_failed").count() == 30


def test_only_base_rules_apply_without_usable_labels(spark):
    labels = create_small_dataframe(
        spark, [(None, 1), (6, None), (4, 0), (4, 1)], LABELS_SCHEMA
    )
    rows = apply_quality_rules(make_documents(spark, EDGE_CASE_ROWS), labels).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and [
        row.doc_id for row in rows if row.kept
    ] == [6]
    assert apply_quality_rules(make_documents(spark, []), labels).isEmpty()


def test_label_model_recovers_labelling_function_accuracies(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((20_000, 4)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(
        create_small_dataframe(spark, votes.tolist(), "a int, b int, c int, d int")
    )
    assert list(model.accuracies.values()) == approx(accuracies, abs=0.02)
    assert model.good_share == approx(0.7, abs=0.02)


@pytest.fixture(scope="module")
def scorer(corpus):
    return QualityScorer.fit(corpus.filter("doc_id < 300"))


def test_scorer_save_load_round_trip(spark, corpus, scorer, tmp_path):
    scorer.save(spark, str(tmp_path))
    loaded = QualityScorer.load(spark, str(tmp_path))
    assert loaded.score(corpus).collect() == scorer.score(corpus).collect()
    assert loaded.label_model.accuracies == scorer.label_model.accuracies


def test_weakly_supervised_scorer_classifies_unseen_documents(corpus, scorer):
    predictions = scorer.score(corpus.filter("doc_id >= 300"))
    assert collect_by_key(predictions, "doc_id", "kept") == {
        n: n % 5 > 0 for n in range(300, 600)
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scorer_handles_edge_case_rows_and_empty_input(spark, rows):
    docs = make_documents(spark, rows)
    scores = QualityScorer.fit(docs).score(docs).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(row.score == 0 for row in scores if row.doc_id in (1, 2, 3))
