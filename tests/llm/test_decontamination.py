import random

import pytest
from pytest import approx

from loanflow.llm import decontamination
from loanflow.llm.decontamination import drop_contaminated, find_benchmark_items
from loanflow.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, apply_random_edits, words

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: list[str]) -> set[tuple]:
    return {tuple(text[i : i + 5]) for i in range(len(text) - 4)}


@pytest.mark.parametrize("index_bytes, threshold", [(64 << 20, 0.75), (20_000, 0.5)])
def test_search_matches_brute_force(spark, monkeypatch, index_bytes, threshold):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(6)
    items = [
        words(rng, length) for length in (5, 6, 12, 13, 20, 21, 37, 60, 150, 700) * 2
    ]
    texts = [
        words(rng, rng.choice([0, 3, 200, 5000]))
        + apply_random_edits(rng, rng.choice(items), rng.choice([0, 0, 1, 2, 5]))
        + words(rng, rng.choice([0, 1, 300]))
        for _ in range(150)
    ]
    item_shingle_sets = list(map(shingles, items))
    doc_shingle_sets = list(map(shingles, texts))
    expected = {
        (doc_id, item_id): containment
        for doc_id, doc_shingles in enumerate(doc_shingle_sets)
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    }
    docs_df = make_documents(
        spark, enumerate(", ".join(text).upper() for text in texts)
    )
    benchmark_df = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    matches = find_benchmark_items(docs_df, benchmark_df, threshold=threshold).collect()
    assert 60 < len(expected) < 150
    assert {row[:2]: row.containment for row in matches} == approx(expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_text = "what is the capital of this country"
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, leaked_text),
        (5, leaked_text),
        (5, leaked_text),
    ]
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (None, f"Q: {leaked_text}?"), (4, leaked_text)]
    )
    clean_df = drop_contaminated(
        docs_df, create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )


def test_empty_tables(spark):
    benchmark_df = create_small_dataframe(spark, [(1, "a b c d e f")], ITEMS_SCHEMA)
    assert find_benchmark_items(make_documents(spark, []), benchmark_df).isEmpty()
    assert find_benchmark_items(
        make_documents(spark, EDGE_CASE_ROWS), benchmark_df.limit(0)
    ).isEmpty()
