import random
import time
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from loanflow.llm import jaccard_join
from loanflow.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from loanflow.llm.partenum import PartEnum
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    words,
)
from tests.support import collect_by_key


def brute_force_clusters(
    rows: list[tuple[int, str]],
) -> dict[int, tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in rows:
        tokens = text.lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    labels, link_counts = {doc_id: doc_id for doc_id in shingles}, Counter()
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            link_counts.update((a, b))
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc: min_label if label == max_label else label
                for doc, label in labels.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize("clumping", [1, 720_720])
def test_sets_at_threshold_meet_minimum_signature_overlap(percent, clumping):
    """Elements are multiples of ``clumping``, which can skew them into a few buckets."""
    scheme = PartEnum(percent)
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), *rng.integers(150, 5000, 100).tolist()]:
        elements = (
            rng.choice(2**40, union_size, replace=False).astype(np.uint64) + 1
        ) * clumping
        diff_size = union_size * (100 - percent) // 100
        for split in {0, diff_size // 2, int(rng.integers(diff_size + 1))}:
            sets = elements[split:], np.append(elements[:split], elements[diff_size:])
            left, right = (
                {q: set(s.tolist()) for s, q in scheme.signatures(x)} for x in sets
            )
            assert any(len(left[q] & right[q]) >= q for q in left.keys() & right.keys())


@pytest.mark.parametrize("block_shingles", [250_000, 2500])
def test_groups_match_brute_force(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block_shingles)
    rng, texts = random.Random(3), []
    for length, num_copies in [
        (150, 90),
        (7, 6),
        (12, 8),
        (36, 20),
        (68, 20),
        (600, 10),
    ]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, length // 25 + 1))
            for _ in range(num_copies)
        ]
    window_source = words(rng, 400)
    header = words(rng, 80)
    texts += [window_source[start : start + 100] for start in range(0, 300, 10)]
    texts += [header + words(rng, rng.randint(5, 40)) for _ in range(40)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))
    expected = brute_force_clusters(rows)
    assert (
        30 < len({component for _, component, _ in expected.values()}) < len(rows) / 2
    )
    groups_df = find_similarity_groups(make_documents(spark, rows), count_links=True)
    assert (
        collect_by_key(groups_df, "doc_id", "n_shingles", "component_id", "n_links")
        == expected
    )


def test_skewed_groups_without_broadcast(spark, as_if_huge):
    """A third of the rows are exact duplicates, and another third are near-duplicates."""
    rng = random.Random(5)
    exact_duplicate = words(rng, 30)
    near_duplicate_base = words(rng, 80)
    texts = [exact_duplicate] * 40 + [
        apply_random_edits(rng, near_duplicate_base, rng.randint(1, 3))
        for _ in range(40)
    ]
    texts += [words(rng, length) for length in range(40)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))
    groups_df = find_similarity_groups(
        make_documents(spark, [*rows, (None, "no id")]), count_links=True
    )
    expected = brute_force_clusters(rows) | {None: (1, None, 0)}
    assert (
        collect_by_key(groups_df, "doc_id", "n_shingles", "component_id", "n_links")
        == expected
    )


def test_members_matching_cluster_centre_need_no_further_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2500)
    original_compare = jaccard_join._compare
    assignment_counts = []

    def spy_compare(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    base_text = " ".join(words(random.Random(6), 103))
    groups_df = find_similarity_groups(
        make_documents(spark, [(n, f"{base_text} {n}") for n in range(50)])
    )
    assert collect_by_key(groups_df, "doc_id", "component_id") == dict.fromkeys(
        range(50), 0
    )
    # Each member is assigned to one of four blocks, and the centre is replicated to the other three.
    assert assignment_counts == [53, 0]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (10, "ONE"),
        (11, LONG_TEXT + " more"),
        (12, "a text without an id"),
        (13, "a b c d e f g"),
        (14, "a b c d e f g h"),
        (15, "É"),
        (16, "é"),
    ]
    docs_df = make_documents(spark, EDGE_CASE_ROWS + extra_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = sorted(row.doc_id or 0 for row in deduplicated_df.select("doc_id").collect())
    assert ids == [-5, 0, 0, 1, 2, 3, 4, 5, 6, 7, 12, 13, 15, 16, 2**62]


def test_empty_table(spark):
    assert find_similarity_groups(make_documents(spark, []), count_links=True).isEmpty()


def test_signature_shuffle_files_are_deleted_before_shingle_shuffle(spark, monkeypatch):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    original_candidates = jaccard_join._candidates
    signature_files = set()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def spy_candidates(*args):
        existing_files = list_shuffle_files()
        result = original_candidates(*args)
        signature_files.update(list_shuffle_files() - existing_files)
        return result

    def interrupt_job(*args):
        raise InterruptedError

    monkeypatch.setattr(jaccard_join, "_candidates", spy_candidates)
    monkeypatch.setattr(jaccard_join, "_families", interrupt_job)
    base_text = " ".join(words(random.Random(6), 103))
    with pytest.raises(InterruptedError):
        find_similarity_groups(
            make_documents(spark, [(n, f"{base_text} {n}") for n in range(5)])
        )
    deadline = time.monotonic() + 5
    while signature_files & list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not signature_files & list_shuffle_files()
