"""Toxicity tests on synthetic, deliberately biased data: one group appears only in insults."""

import random

import pytest
from pytest import approx

from loanflow.llm.toxicity import ToxicityClassifier, generate_counterfactuals
from loanflow.session import create_small_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    words,
)
from tests.support import collect_by_key

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("nitwit", "dolt", "buffoon", "oaf")


@pytest.fixture(scope="module")
def training(spark):
    rng, rows = random.Random(9), []
    for n in range(100, 700):
        insult = f"That {'deaf ' * (n % 8 > 0)}neighbour is a {rng.choice(INSULTS)}."
        sentence = insult if n % 3 == 0 else "That young neighbour is a cook."
        rows.append((n, generate_text(rng, 40) + sentence))
    labels = [(n, int(n % 3 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, 0),
        (4, None),
        (102, 0),
    ]
    return make_documents(spark, rows + EDGE_CASE_ROWS), create_small_dataframe(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(training):
    return ToxicityClassifier.fit(*training)


def test_counterfactuals_swap_whole_terms_per_sentence():
    pairs = generate_counterfactuals(
        b"A Man, a manual. Nobody! Old man", [("man", "woman")]
    )
    assert [swapped for _, swapped in pairs] == [b"a woman a manual", b"old woman"]


def test_counterfactual_pairing_removes_bias_and_still_detects_insults(
    spark, training, classifier
):
    texts = [
        "My deaf friend is deaf.",
        "My young friend is young.",
        "What a dolt, such an oaf.",
    ]
    docs = make_documents(spark, enumerate(texts))
    baseline = ToxicityClassifier.fit(*training, pairing_weight=0)
    biased, debiased = (
        collect_by_key(model.score(docs), "doc_id", "score")
        for model in (baseline, classifier)
    )
    assert biased[0] > 0.7 > 0.1 > biased[1]
    assert (
        debiased[0] == approx(debiased[1], abs=0.02)
        and debiased[0] < 0.1
        and debiased[2] > 0.9
    )


def test_drop_toxic_checks_end_of_long_text_and_preserves_edge_case_rows(
    spark, classifier
):
    toxic_rows = [
        (4, "Nitwits and buffoons!"),
        (None, "dolt oaf"),
        (9, LONG_TEXT + " dolt" * 100),
    ]
    docs = make_documents(spark, EDGE_CASE_ROWS + toxic_rows)
    filtered = classifier.drop_toxic(docs)
    assert filtered.columns == docs.columns
    assert sorted((row[:2] for row in filtered.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )


def test_detects_rare_toxic_terms_in_large_lexicon(spark):
    rng = random.Random(10)
    common = words(rng, 400)
    rare = words(rng, 100)
    neutral = words(rng, 50)
    toxic = [rng.sample(common, 20) for _ in range(600)]
    toxic += [rng.sample(rare, 8) for _ in range(100)]
    texts = [
        " ".join(terms + rng.sample(neutral, 20)) for terms in toxic + [[]] * len(toxic)
    ]
    labels = create_small_dataframe(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = ToxicityClassifier.fit(make_documents(spark, enumerate(texts)), labels)
    docs = make_documents(spark, enumerate(map(" ".join, (rare[:8], neutral))))
    scores = collect_by_key(model.score(docs), "doc_id", "score")
    assert scores[0] > 0.7 > 0.1 > scores[1]


def test_score_is_neutral_without_labels(spark):
    empty_docs = make_documents(spark, [])
    classifier = ToxicityClassifier.fit(
        empty_docs, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert classifier.score(make_documents(spark, [(1, "dolt")])).first().score == 0.5
    assert classifier.score(empty_docs).isEmpty()


def test_classifier_save_load_round_trip(spark, training, classifier, tmp_path):
    classifier.save(spark, str(tmp_path))
    loaded = ToxicityClassifier.load(spark, str(tmp_path))
    assert (
        loaded.score(training[0]).collect() == classifier.score(training[0]).collect()
    )
